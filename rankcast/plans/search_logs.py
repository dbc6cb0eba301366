"""Reports on the hyperparameter searches recorded in the trial log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankcast.functions.labels import format_list_label, parse_list_label
from rankcast.operators.trials import (
    error_range,
    parameter_report,
    ranked_models,
    scored_trials,
)
from rankcast.session import resolve_output_dir
from rankcast.sources.csv_files import read_csv
from rankcast.sources.feeds import read_feed
from rankcast.sources.schemas import TUNING_REPORT_SCHEMA
from rankcast.sources.sinks import store_csv

__all__ = ["search_summary", "best_params_report", "tuning_leaderboard"]

_SEARCH_MODEL_KEYS = ("search_id", "model")


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best, mean and worst error per search and model, in long format for charting."""
    return error_range(
        scored_trials(read_feed(spark, data_dir, "search_trials")), _SEARCH_MODEL_KEYS
    )


def best_params_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the values tried and the best value of each hyperparameter to ``best_params``."""
    trials_df = scored_trials(read_feed(spark, data_dir, "search_trials"))
    path = f"{resolve_output_dir(spark, output_dir)}/best_params"
    return write_tuning_report(parameter_report(trials_df, _SEARCH_MODEL_KEYS), path)


def tuning_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    report: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Rank each search's models by lowest error, or list the hyperparameters of one ``model``.

    ``report`` is a directory written by ``best_params_report``. If omitted, that job runs first.
    """
    if report is None:
        report_df = best_params_report(spark, data_dir)
    else:
        report_df = _parse_values_tried(read_csv(spark, report, TUNING_REPORT_SCHEMA))
    return (
        ranked_models(report_df)
        if model is None
        else report_df.filter(col("model") == model)
    )


def write_tuning_report(report: DataFrame, path: str) -> DataFrame:
    """Write a hyperparameter report as CSV, formatting arrays as ``[a, b, c]``."""
    formatted_df = report.withColumn("values_tried", format_list_label("values_tried"))
    return _parse_values_tried(store_csv(formatted_df, path))


def _parse_values_tried(report_df: DataFrame) -> DataFrame:
    return report_df.withColumn("values_tried", parse_list_label("values_tried"))
