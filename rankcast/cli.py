"""Command-line interface: ``python -m rankcast JOB --data-dir FEEDS [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from rankcast.jobs import JOBS
from rankcast.plans.tree_models import single_model
from rankcast.racing import SeasonSplit
from rankcast.session import session_builder
from rankcast.sources.sinks import store_csv, store_parquet
from rankcast.streaming.runner import TriggerConfig


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_season_split(text: str) -> SeasonSplit:
    weights = {
        int(season): float(w)
        for season, w in (part.split("=") for part in text.split(","))
    }
    return SeasonSplit(weights, validation=max(weights), test=max(weights) + 1)


def _parse_pace(text: str) -> TriggerConfig:
    return TriggerConfig(**json.loads(text))


_SINKS = {"parquet": store_parquet, "csv": store_csv}
_INPUTS = {
    "data_dir",
    "feature_table",
    "collected_dir",
    "merged_results",
    "results_csv",
    "report",
}

# argparse settings for each job parameter.
_OPTIONS = {
    "data_dir": {"help": "folder of the feeds"},
    "output_dir": {"help": "folder for what the job stores"},
    "feature_table": {"help": "stored feature table to use instead of the feeds"},
    "collected_dir": {
        "help": "folder with cleaned results, qualifying gaps and race weather"
    },
    "merged_results": {
        "help": "stored table of merged results to use instead of the archive"
    },
    "results_csv": {"help": "file with the series' raw results"},
    "qualifying_csv": {"help": "file with the series' gaps to pole"},
    "weather_csv": {"help": "file with the series' race weather"},
    "report": {"help": "stored report of best parameters"},
    "seasons": {"type": int, "nargs": "+", "help": "seasons to collect"},
    "split": {
        "type": _parse_season_split,
        "help": "training seasons with weights, like 2023=0.5,2024=1; the next season is the test",
    },
    "since": {
        "type": _parse_timestamp,
        "help": "results published from this time on are new",
    },
    "point_in_time": {
        "action": "store_true",
        "help": "use the leak-free forms of the features",
    },
    "league": {"type": int},
    "season": {"type": int},
    "round_number": {"type": int},
    "rows": {"type": int, "help": "rows per league"},
    "model": {},
    "models": {"nargs": "+"},
    "alphas": {"type": int, "nargs": "+", "help": "ridge penalties"},
    "candidates": {"nargs": "+", "help": "features to try, in order"},
    "grid": {
        "type": json.loads,
        "help": 'JSON like {"trees": [50, 100], "max_depth": [4, 6]}',
    },
    "grids": {"type": json.loads, "help": "JSON with one grid per model"},
    "part": {
        "type": int,
        "help": "which part of the fits this application does, from 1",
    },
    "parts": {"type": int, "help": "how many applications share the fits"},
    "ranges": {
        "type": json.loads,
        "help": 'JSON like {"boost_slow": {"trees": [100, 300]}}',
    },
    "trials": {"type": int, "help": "trials per model"},
    "families": {
        "type": int,
        "help": "fits per model, each of which serves several trials",
    },
    "seed": {"type": int},
    "search": {
        "help": "stored trials of a holdout search to take the tuned settings from"
    },
    "save_model": {"help": "new folder for the fitted ensemble"},
    "saved_model": {
        "help": "folder of a saved ensemble to score with instead of fitting one"
    },
    "splittable": {"action": "store_true", "help": "have many tasks read each file"},
    "pace": {
        "type": _parse_pace,
        "help": 'JSON like {"files_per_batch": 100, "every": "1 minute"}',
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rankcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for param in _get_job_parameters(job):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=param.kind is param.KEYWORD_ONLY
                and param.default is param.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[param.name],
            )
        subparser.add_argument(
            "--save", help="store the returned rows in a folder inside this one"
        )
        subparser.add_argument("--save-as", choices=_SINKS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    save_dir = options.pop("save")
    sink = _SINKS[options.pop("save_as")]
    if options.keys().isdisjoint(_INPUTS):
        parser.error(f"{name} needs an input, such as --data-dir")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rankcast").setLevel(logging.INFO)

    spark = session_builder(f"rankcast {name}").getOrCreate()
    if "data_dir" in inspect.signature(JOBS[name]).parameters:
        options.setdefault("data_dir", None)
    result = JOBS[name](spark, **options)
    if save_dir:
        result = sink(result, f"{save_dir}/{name}_result")
    result.show(truncate=40)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    if "options" in parameters:
        return [
            param
            for param in _get_job_parameters(single_model)
            if param.name != "model"
        ]
    return list(parameters.values())[1:]
