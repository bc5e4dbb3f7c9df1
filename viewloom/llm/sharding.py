"""Hilbert curve sharding on metadata columns, using only DataFrame operations.

A contiguous range of the curve stays within a compact bounding box, so each shard covers a narrow
range of every dimension, and a filter on any of them can skip most files.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    crc32,
    format_string,
    from_json,
    get,
    getbit,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from viewloom.llm.frames import (
    left_join_results,
    unique_column_name,
    prefix_sums,
    stored,
    to_utf8_bytes,
)
from viewloom.session import run_in_parallel

ROW_OVERHEAD = 8
MAX_DIMENSIONS = 5
MAX_BITS = 12
ROWS_PER_FILE = 100_000
DIMENSIONS = ("source", "lang", "size")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    balance: str = "rows",
    bits: int = 8,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Sort ``docs`` by Hilbert index and split them into ``num_shards`` contiguous ranges.

    Each of the ``dimensions`` is quantised to ``2 ** bits`` cells by its exact quantiles, nulls
    first. With ``balance="rows"``, shard row counts differ by at most one. With ``"bytes"``, each
    shard's size differs from the mean by at most the size of the largest document. Ties are broken
    by text checksum and then id, so duplicates are adjacent but may span a shard boundary.

    The result keeps the columns in ``carry`` (all by default); omit ``text`` to plan shards without
    shuffling it. It adds ``size`` (the text's UTF-8 length plus 8), ``text_crc32``,
    ``curve_index``, ``shard`` and ``slot`` (zero-based within each shard), overwriting any columns
    of the same name. The first two can be used as dimensions. Null text is treated as empty. Null
    ids and duplicate rows get slots as usual, and small inputs may leave some shards empty.
    """
    if num_shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError("shards must be positive, and balance 'rows' or 'bytes'")
    if not (1 <= len(dimensions) <= MAX_DIMENSIONS and 1 <= bits <= MAX_BITS):
        raise ValueError(
            f"use 1 to {MAX_DIMENSIONS} dimensions of 1 to {MAX_BITS} bits"
        )
    size = length(to_utf8_bytes("text")).cast("long") + ROW_OVERHEAD
    text_stats = {"size": size, "text_crc32": crc32(to_utf8_bytes("text"))}
    payload = (
        struct("*") if carry is None else struct(*dict.fromkeys([*carry, *text_stats]))
    )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    df = docs.withColumns(text_stats).select(
        payload, "doc_id", *text_stats, *dimensions
    )
    df = stored(df.toDF("row", "doc_id", *text_stats, *axes))

    cells = run_in_parallel(
        docs.sparkSession, lambda axis: _quantise(df, axis, bits), axes
    )
    df = df.withColumns(dict(zip(axes, cells, strict=True)))
    df = df.withColumn("curve_index", hilbert_index(axes, bits)).drop(*axes)
    # The last sort key lets range partitioning split heavily duplicated rows, avoiding skew.
    sort_keys = ["curve_index", "text_crc32", "doc_id", "serial"]
    df = prefix_sums(
        df.withColumn("serial", monotonically_increasing_id()), sort_keys, lit(1)
    )
    df = df.withColumn("position", col("before"))
    if balance == "bytes":
        df = prefix_sums(df, ["position"], col("size"))
    df = df.withColumn(
        "shard", F.expr(f"int(cast(before AS decimal(20)) * {num_shards} div total)")
    )

    if balance == "bytes":
        shard_starts = df.groupBy("shard").agg(F.min("position").alias("first"))
        df = left_join_results(df, shard_starts, shard=col("shard"))
    else:
        df = df.withColumn(
            "first", F.expr(f"(shard * total + {num_shards - 1}) div {num_shards}")
        )
    added_fields = {
        "curve_index": "curve_index",
        "shard": "shard",
        "slot": "position - first",
    }
    row = col("row")
    for name, expr in added_fields.items():
        row = row.withField(name, F.expr(expr))
    return df.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame,
    path: str,
    dimensions: Sequence[str] = DIMENSIONS,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write the output of ``assign_shards`` to a new directory, with per-file min/max statistics.

    Shards are split into files of ``rows_per_file`` consecutive slots, so large shards are written
    in parallel. Each file covers a contiguous range of the curve and can be skipped independently.
    Partition directories sort by shard and then by slot.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    partition_col = unique_column_name("part", sharded)
    partition_value = format_string(
        "%05d-%07d", "shard", F.expr(f"slot div {rows_per_file}")
    )
    df = (
        sharded.withColumn(partition_col, partition_value)
        .repartition(partition_col)
        .sortWithinPartitions(partition_col, "slot")
    )
    df.write.partitionBy(partition_col).parquet(f"{path}/data")
    sharded.limit(0).write.parquet(f"{path}/schema")

    written_df = sharded.sparkSession.read.schema(df.schema).parquet(f"{path}/data")
    partition_dir = concat(lit(f"{partition_col}="), partition_col).alias("folder")
    min_values = struct(*(F.min(name).alias(name) for name in dimensions)).alias("low")
    max_values = struct(*(F.max(name).alias(name) for name in dimensions)).alias("high")
    written_df.groupBy(partition_dir).agg(min_values, max_values).write.parquet(
        f"{path}/bounds"
    )


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read rows within the inclusive per-dimension ``ranges``, skipping files outside them."""
    bounds = spark.read.parquet(f"{path}/bounds")
    schema = spark.read.parquet(f"{path}/schema").schema
    for name, (low, high) in ranges.items():
        bounds = bounds.filter((col("low")[name] <= high) & (col("high")[name] >= low))
    partition_paths = [
        f"{path}/data/{folder}" for (folder,) in bounds.select("folder").collect()
    ]
    df = spark.read.schema(schema).parquet(*partition_paths)
    for name, (low, high) in ranges.items():
        df = df.filter(col(name).between(low, high))
    return df


def hilbert_index(coord_cols: Sequence[str], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are below ``2 ** bits``."""
    num_corners = 1 << len(coord_cols)
    transitions = from_json(
        lit(str(_hilbert_transitions(len(coord_cols)))), "array<long>"
    )

    def encode_level(acc: Column, level: Column) -> Column:
        corner = sum(
            getbit(coord, level) * (1 << axis) for axis, coord in enumerate(coord_cols)
        )
        transition = get(
            transitions, (acc["step"] - acc["step"] % num_corners + corner).cast("int")
        )
        return struct(
            (acc["index"] * num_corners + transition % num_corners).alias("index"),
            transition.alias("step"),
        )

    initial = F.expr("struct(0L AS index, 0L AS step)")
    return aggregate(sequence(lit(bits - 1), lit(0)), initial, encode_level)["index"]


@cache
def _hilbert_transitions(num_dims: int) -> list[int]:
    """Build the state transition table, following Hamilton's "Compact Hilbert indices" (2006).

    A state encodes the curve's entry corner and exit axis in a cube. The table entry for a state
    and sub-cube holds the sub-cube's state, with its rank in traversal order in the low bits.
    """
    num_corners = 1 << num_dims

    def gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> num_dims - shift) % num_corners

    transitions = [0] * (num_dims * num_corners * num_corners)
    for state in range(num_dims * num_corners):
        axis, entry = divmod(state, num_corners)
        for rank in range(num_corners):
            corner = rotate_left(gray_code(rank), axis + 1) ^ entry
            subcube_entry = gray_code((rank - 1) & ~1) if rank else 0
            even_rank = (rank + 1) & ~1
            subcube_axis = (even_rank & -even_rank).bit_length() - 1 if rank else 0
            next_axis = (axis + subcube_axis + 1) % num_dims
            next_state = next_axis * num_corners + (
                entry ^ rotate_left(subcube_entry, axis + 1)
            )
            transitions[state * num_corners + corner] = next_state * num_corners + rank
    return transitions


def _quantise(df: DataFrame, axis: str, bits: int) -> Column:
    """Map each value to the quantile cell containing the midpoint of its rows in sorted order.

    Only each cell's lower bound is collected to the driver; cells are assigned by binary search.
    """
    counts = df.groupBy(col(axis).alias("value")).count()
    midpoint_cell = F.expr(f"(2 * before + count) * {1 << bits} div (2 * total)")
    ranked = prefix_sums(counts, ["value"], col("count")).filter("value IS NOT NULL")
    cell_minima = sorted(
        ranked.groupBy(midpoint_cell.alias("cell"))
        .agg(F.min("value").alias("low"))
        .collect()
    )
    if not cell_minima:
        return lit(0)
    lower_bounds = array(*(lit(row.low) for row in cell_minima))

    def bisect_step(position: Column, step: Column) -> Column:
        can_advance = get(lower_bounds, position + step - 1) <= col(axis)
        return when(can_advance, position + step).otherwise(position)

    position = aggregate(
        lit([1 << bit for bit in range(bits, -1, -1)]), lit(0), bisect_step
    )
    return get(
        from_json(lit(str([0, *(row.cell for row in cell_minima)])), "array<int>"),
        position,
    )
