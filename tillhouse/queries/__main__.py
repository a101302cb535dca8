"""CLI for running a single query: `python -m tillhouse.queries [NAME DATA_DIR [--output FOLDER]]`."""

import argparse
from collections.abc import Sequence

from tillhouse.queries.registry import all_queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = all_queries()
    parser = argparse.ArgumentParser(
        "tillhouse.queries", description="Run a query, or without a name list them."
    )
    parser.add_argument("name", nargs="?", choices=queries, metavar="NAME")
    parser.add_argument(
        "data_dir", nargs="?", help="folder with the Bronze tables and the upload log"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder, as Parquet",
    )
    args = parser.parse_args(argv)
    if args.name is None:
        for name, query in queries.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    if args.data_dir is None:
        parser.error("a query needs a data folder")
    result = queries[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
