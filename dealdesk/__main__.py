"""Run a job from the command line: ``python -m dealdesk JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from dealdesk.catalog import jobs
from dealdesk.operators.columns import SchemaError
from dealdesk.session import build_session


def _build_parser(available_jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dealdesk", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in available_jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if param.default is None else type(param.default)
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    available_jobs: Mapping[str, Callable] | None = None,
) -> None:
    """Run one of ``available_jobs`` (default: the pricing jobs), exposing its optional parameters as CLI options."""
    options = vars(_build_parser(available_jobs or jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealdesk").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"dealdesk: {error}") from error
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
