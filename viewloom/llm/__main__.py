"""Run one ready-made corpus query, and store its result as Parquet."""

import argparse

from viewloom.llm import queries
from viewloom.session import start_session


def main() -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in queries.READY_MADE}
    parser = argparse.ArgumentParser(prog="viewloom.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data-dir", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.name](start_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
