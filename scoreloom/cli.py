"""Run any job from the command line: ``python -m scoreloom <job> --data-dir <folder>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from scoreloom.plans import (
    binning,
    development,
    features,
    modelling,
    monitoring,
    preparation,
    profiling,
    scorecards,
)
from scoreloom.session import build_session
from scoreloom.sources.store import MissingInputError, Store
from scoreloom.stages.development import STAGES
from scoreloom.stages.training import TrainingSettings
from scoreloom.streaming import applications, transactions

log = logging.getLogger(__name__)

_BATCH_MODULES = (
    development,
    features,
    profiling,
    preparation,
    binning,
    scorecards,
    modelling,
    monitoring,
)
JOB_MODULES = (*_BATCH_MODULES, transactions, applications)


def _training_settings(text: str) -> TrainingSettings:
    try:
        return TrainingSettings(**json.loads(text))
    except (TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


# argparse option definitions, keyed by job parameter name.
_OPTIONS = {
    "categorical": {
        "nargs": "*",
        "help": "bin these columns by category, even if they hold numbers",
    },
    "columns": {
        "nargs": "+",
        "help": "keep exactly these features, and fail if one is missing or was pruned",
    },
    "csv_dir": {"help": "take the transactions from this folder of CSV exports"},
    "cut_off": {"help": "develop on the quarters that start before this date"},
    "deliveries": {
        "type": int,
        "help": "the number of parts in which the backlog is applied",
    },
    "method": {
        "choices": ("drop", "median"),
        "help": "what to do with mostly empty columns",
    },
    "model": {"help": "the name under which the model is saved in the output folder"},
    "month": {"help": "replace only this month, given by its first day"},
    "refit": {
        "action": argparse.BooleanOptionalAction,
        "help": "develop the card anew, or use the stored one",
    },
    "settings": {
        "type": _training_settings,
        "help": 'training settings as JSON, such as {"sampling": "adasyn"}',
    },
    "stage": {"choices": STAGES, "help": "run only this stage"},
    "trigger": {
        "type": lambda period: {"processingTime": period},
        "help": "keep running, such as every '1 minute'",
    },
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser(
    jobs: Mapping[str, Callable], options: Mapping[str, dict]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoreloom", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            help="store the result, under the job's name, and other outputs here",
        )
        subparser.add_argument(
            "--export-csv",
            nargs="*",
            metavar="OUTPUT",
            help="copy the result and these to CSV",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        for parameter in sorted(
            inspect.signature(job).parameters.keys() & options.keys()
        ):
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **options[parameter]
            )
    return parser


def _publish(
    result_df: DataFrame, store: Store, job_name: str, csv_outputs: Sequence[str] | None
) -> DataFrame:
    stored_df = store.write(f"results/{job_name}", result_df)
    if csv_outputs is not None:
        for name in (f"results/{job_name}", *csv_outputs):
            log.info("Exported %s to %s", name, store.export_csv(name))
    return stored_df


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    options: Mapping = _OPTIONS,
) -> int:
    """Run a job and show the first rows of its result. Return 1 if an input is missing or empty."""
    parser = _build_parser(discover_jobs(modules), options)
    args = parser.parse_args(argv)
    if args.export_csv is not None and not args.output_dir:
        parser.error("--export-csv needs --output-dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = discover_jobs(modules)[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value is not None
    }
    try:
        result_df = job(spark, **job_kwargs)
        if args.output_dir:
            result_df = _publish(
                result_df, Store(spark, args.output_dir), args.job, args.export_csv
            )
    except MissingInputError as exc:
        log.error("%s", exc)
        return 1
    result_df.show()
    return 0
