"""Run one corpus query and save its result: ``python -m tillworks.llm QUERY TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from tillworks.llm import queries
from tillworks.session import get_session, local_settings
from tillworks.storage.scratch import clear_scratch

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillworks.llm", description="Run one query."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("tables", help="the folder of documents, labels and embeddings")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--cores", type=int, help="run on so many cores of this machine"
    )
    args = parser.parse_args(argv)
    spark = get_session(args.query, local_settings(args.cores) if args.cores else None)
    try:
        QUERIES[args.query](spark, args.tables).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
