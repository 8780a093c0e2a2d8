"""Run one corpus query on a directory of ``NAME.parquet`` tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from sproutcast.llm.queries import QUERIES
from sproutcast.runtime.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m sproutcast.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
