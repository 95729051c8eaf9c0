"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from tillwork.jobs import Job, all_jobs
from tillwork.rules import ENGLISH, RUSSIAN
from tillwork.session import build_session
from tillwork.sources.database import Database

_VOCABULARIES = {"english": ENGLISH, "russian": RUSSIAN}
_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    result_path = options.pop("result")
    spark = build_session()
    db = Database.from_folders(
        spark, *options.pop("data"), rules=_VOCABULARIES[options.pop("vocabulary")]
    )
    result_df = job(spark, db, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwork", description="Point-of-sale data processing on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data",
            nargs="+",
            help="folders of <table>.parquet; later ones override earlier ones",
        )
        subparser.add_argument(
            "--result", help="a new folder in which to save the result as Parquet"
        )
        subparser.add_argument(
            "--vocabulary",
            choices=_VOCABULARIES,
            default="english",
            help="of statuses and titles",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        kwargs = (
            {"action": BooleanOptionalAction}
            if arg_type is bool
            else {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        # Require an explicit date: a default that suits one dataset would silently give misleading results on another.
        if arg_type in _ARGUMENT_PARSERS and parameter.default is not None:
            subparser.add_argument(flag, required=True, help="as YYYY-MM-DD", **kwargs)
        else:
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
