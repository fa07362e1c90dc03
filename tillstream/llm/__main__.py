"""Command-line interface: `python -m tillstream.llm JOB --data-dir FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillstream.llm import jobs
from tillstream.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tillstream.llm", description="Score, de-duplicate and mix a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        is_public_in_module = job.__module__ == jobs.__name__ and not name.startswith(
            "_"
        )
        if is_public_in_module and list(inspect.signature(job).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            job_parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            job_parser.add_argument(
                "--data-dir", required=True, help="folder with the corpus's tables"
            )
            job_parser.add_argument(
                "--output",
                required=True,
                help="new folder to save the result in, as Parquet",
            )
            job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
