"""Run one plan on a folder of tables and write its result: `python -m aneroid.llm PLAN TABLES OUTPUT`."""

import argparse
from collections.abc import Sequence

from aneroid.llm.plans import PLANS
from aneroid.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the plan."""
    parser = argparse.ArgumentParser(
        prog="python -m aneroid.llm", description="Prepare documents as training data."
    )
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument(
        "tables",
        help="the folder that holds documents.parquet and the other input tables",
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    PLANS[args.plan](build_session(f"aneroid {args.plan}"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
