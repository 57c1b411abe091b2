"""Command-line entry point: ``python -m stockflow.llm JOB --data FOLDER --out FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from stockflow.llm.jobs import JOBS
from stockflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="stockflow.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the job's tables as Parquet"
        )
        subparser.add_argument(
            "--out", required=True, help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
