"""End-to-end daily job, from landing the day's files to running the data tests."""

from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from viewloom.models.graph import LAYERS
from viewloom.operators.joins import union_all
from viewloom.operators.snapshots import filter_by_delivery_date
from viewloom.plans import build, ingest
from viewloom.quality.rules import TEST_KEY
from viewloom.quality.suites import run_suite
from viewloom.session import run_in_parallel
from viewloom.social.terms import top_terms
from viewloom.sources.feeds import FEEDS
from viewloom.sources.lake import Lake
from viewloom.storage.warehouse import Warehouse

PASSED = "passed"
TESTS_FAILED = "tests_failed"
FEED_MISSING = "feed_missing"


@dataclass(frozen=True)
class RunResult:
    """Status, failure details and per-model row counts of a daily run."""

    status: str
    missing_feeds: list[str] = field(default_factory=list)
    rejected_lines: int = 0
    test_count: int = 0
    failed_tests: list[str] = field(default_factory=list)
    failing_rows: int = 0
    model_rows: dict[str, int] = field(default_factory=dict)

    def rows_in(self, layer: str) -> int:
        """Return the total row count across all models in a layer."""
        return sum(self.model_rows.get(name, 0) for name in LAYERS[layer])


def run_day(
    lake: Lake,
    warehouse: Warehouse,
    run_date: date,
    stop_words_df: DataFrame,
    received_df: DataFrame | None = None,
    run_id: str | None = None,
) -> RunResult:
    """Ingest the lake, rebuild all models and the word-cloud table, and run every data test.

    The day's files are landed from ``received_df`` if given, and must otherwise be in the lake.
    If a feed is missing, nothing is landed or built. Test failures fail the run but do not roll
    back the new tables. The result is logged, and test results go to a table partitioned by date.
    Rerunning a day is idempotent. Pass the ``run_id`` of an interrupted run to resume it.
    """
    log = warehouse.run_log("daily", run_id)
    if missing := _land_if_complete(lake, run_date, received_df):
        run_result = RunResult(FEED_MISSING, missing)
    else:
        run_in_parallel(
            lake.spark, lambda feed: ingest.ingest_feed(lake, warehouse, feed), FEEDS
        )
        models = ingest.load_ingested_models(warehouse, run_date, as_of=run_date)
        build.register_views(warehouse, models)
        if warehouse.use_catalog:
            ingest.register_persistent_views(warehouse, run_date)
        build.build_tables(warehouse, models, log)
        terms_df = top_terms(
            models.base_social_media, models.base_contents, stop_words_df
        )
        terms_df = warehouse.publish("kpis", "top_terms", terms_df)
        results_df = run_suite(warehouse, models, "all", log)
        history_df = results_df.selectExpr("*", f"DATE '{run_date}' AS run_date")
        warehouse.table("audit", "test_history", "run_date").replace_partitions(
            history_df, [run_date]
        )
        rejected_dfs = (
            ingest.quarantine_table(warehouse, feed).read([run_date]) for feed in FEEDS
        )
        run_result = _build_run_result(
            results_df, union_all(rejected_dfs).count(), terms_df.count()
        )
    log.finish(
        run_result.status == PASSED, run_date=run_date, outcome=asdict(run_result)
    )
    return run_result


def _land_if_complete(
    lake: Lake, day: date, received_df: DataFrame | None
) -> list[str]:
    """Land the day's lines, if given and complete, and return the file names of missing feeds."""
    if received_df is None:
        return lake.missing_feeds(day)
    lines_df = filter_by_delivery_date(received_df, day)
    names = [feed.file_name for feed in FEEDS]
    counts = lines_df.selectExpr(
        *(f"count_if(file_name = '{name}')" for name in names)
    ).first()
    missing = [name for name, count in zip(names, counts, strict=True) if not count]
    if not missing:
        lake.land_lines(lines_df)
    return missing


def _build_run_result(
    results_df: DataFrame, rejected_count: int, term_count: int
) -> RunResult:
    tests = results_df.collect()
    failed = sorted(
        ".".join(test[name] for name in TEST_KEY) for test in tests if not test.passed
    )
    return RunResult(
        TESTS_FAILED if failed else PASSED,
        rejected_lines=rejected_count,
        test_count=len(tests),
        failed_tests=failed,
        failing_rows=sum(test.failing_rows for test in tests),
        model_rows={test.model: test.tested_rows for test in tests}
        | {"top_terms": term_count},
    )
