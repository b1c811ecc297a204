"""Command-line interface: ``python -m riskloom JOB DATA_DIR [--out-dir DIR] ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException

from riskloom.jobs import Job, all_jobs
from riskloom.profiles import Profile, load_profile
from riskloom.session import build_session
from riskloom.sources.storage import resolve_output_dir

MAX_DISPLAY_ROWS = 20

_OPTION_HELP = {
    "cost_fn": "the cost of a missed positive",
    "cost_fp": "the cost of a false alarm",
    "csv_dir": "read the CSV files in this folder instead of the table of lines",
    "current_from": "the first UTC day or time step of current rows; earlier ones are the drift reference",
    "error": "the allowed absolute error",
    "expected_files": "the names of files that must have arrived, separated by commas",
    "fast": "fit only the main model",
    "last_train_step": "the last time step of the training period",
    "lateness": "how far behind the newest row a row may arrive and still count",
    "margin": "how much higher the challenger's F1 must be",
    "max_alert_ratio": "the highest acceptable alert rate, as a multiple of the main version's",
    "min_recall": "the share of positives that must be caught",
    "model_name": "the registered name of the model",
    "model_stage": "the registry stage whose highest version scores",
    "n_features": "how many features to give per row",
    "rank_error": "the allowed error, as a share of a feature's values",
    "raw_csv": "train on the CSV files at this path, such as an acquisition job's raw folder",
    "refresh": "draw and save the reference anew although one is saved",
    "registry_dir": "take the models from this registry",
    "seed": "the seed of the draw",
    "share": "the share of each class to draw",
    "size": "how many rows to draw",
    "stage": "the stage to run",
    "strict": "stop at any faulty row instead of setting it aside",
    "table_path": "take the Parquet table at this path as the current rows",
    "window": "the length of a time window",
}

log = logging.getLogger("riskloom")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword argument of the job function."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Binary risk scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job.run)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--out-dir",
            help="where to write; by default a new folder in spark.checkpoint.dir",
        )
        for param in list(inspect.signature(job.run).parameters.values())[2:]:
            _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    if param.name == "profile":
        parser.add_argument(flag, help="the name of a built-in or declared profile")
        parser.add_argument(
            "--config", help="a TOML file that changes or declares profiles"
        )
    elif param.default is False:
        parser.add_argument(flag, action="store_true", help=_OPTION_HELP[param.name])
    elif param.name != "out_dir":
        arg_type = str if param.default is None else type(param.default)
        help_suffix = "" if param.default in (None, "") else " (default: %(default)s)"
        parser.add_argument(
            flag,
            type=arg_type,
            default=param.default,
            help=_OPTION_HELP[param.name] + help_suffix,
        )


def _resolve_profile(
    name: str | None, config_file: str | None, default: Profile | None
) -> Profile | None:
    if name is None and default is None:
        if config_file:
            raise ValueError("--config needs --profile for this job")
        return None
    return load_profile(name or default, config_file)


def _run_job(job: Job, options: dict[str, Any]) -> bool:
    """Run a job, write and display its result, and return whether it passed its quality gate."""
    parameters = inspect.signature(job.run).parameters
    if "profile" in options:
        options["profile"] = _resolve_profile(
            options["profile"], options.pop("config"), parameters["profile"].default
        )
    spark = build_session()
    output_root = resolve_output_dir(spark, options.pop("out_dir"))
    if "out_dir" in parameters:
        options["out_dir"] = output_root.path
    result_df = (output_root / "results" / job.run.__name__).write_table(
        job.run(spark, **options)
    )
    result_df.show(MAX_DISPLAY_ROWS, truncate=60)
    log.info("outputs are in %s", output_root.path)
    return not job.fails_when or result_df.filter(job.fails_when).isEmpty()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 1 if a quality gate fails (after writing all reports), or 2 for invalid options or input."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    job = all_jobs()[job_name]
    try:
        passed = _run_job(job, options)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        LookupError,
        ValueError,
    ) as error:
        log.error("%s could not run: %s: %s", job_name, type(error).__name__, error)
        return 2
    if not passed:
        log.error("%s failed: its result has rows where %s", job_name, job.fails_when)
    return int(not passed)
