"""Command line: write one of the corpus reports as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallyweir.llm.queries import REPORTS
from tallyweir.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="tallyweir.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{inspect.getdoc(report)}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=reports, metavar="REPORT")
    parser.add_argument(
        "--tables", required=True, help="folder or URI of the corpus tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"tallyweir {args.name}")
    reports[args.name](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
