"""Run a corpus query over a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from starcast.llm import queries
from starcast.session import get_spark_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir", help="folder with the corpus tables")
            subparser.add_argument(
                "output", help="new folder for the result as Parquet"
            )
    options = parser.parse_args(argv)
    options.query(get_spark_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
