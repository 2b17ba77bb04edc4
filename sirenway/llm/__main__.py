"""CLI for running a single corpus operator: `python -m sirenway.llm NAME --data FOLDER [--save-as FOLDER]`."""

import argparse
from collections.abc import Sequence

from sirenway.catalog import load_package_queries
from sirenway.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="sirenway.llm", description="Prepare text corpora for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in load_package_queries("llm").items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder that holds the input as <table>.parquet",
        )
        subparser.add_argument(
            "--save-as",
            help="new Parquet folder for all rows; without it the first are shown",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
