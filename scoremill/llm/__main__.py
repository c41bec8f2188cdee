"""Run a built-in corpus query and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from scoremill.llm import queries
from scoremill.session import start_session
from scoremill.sources.scratch import removing_staged


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write the result to a new Parquet table."""
    parser = argparse.ArgumentParser("scoremill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--data-dir", required=True, help="the folder of input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a folder that does not exist yet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with removing_staged():
        args.query(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
