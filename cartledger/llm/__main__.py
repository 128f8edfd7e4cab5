"""Command-line interface for running a corpus job on a source directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cartledger.llm import queries
from cartledger.registry import get_module_jobs
from cartledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, job in get_module_jobs(queries).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("source", help="folder of the source tables")
        subparser.add_argument(
            "--output", help="new folder for the result; default: print some"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(build_session(), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
