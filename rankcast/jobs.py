"""Job registry, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rankcast.plans import (
    archive,
    audits,
    baselines,
    collection,
    comparison,
    ensembles,
    exploration,
    feature_store,
    forecasters,
    form,
    full_run,
    linear_models,
    model_checks,
    search_logs,
    series_import,
    tree_models,
    tuning,
    upcoming,
)
from rankcast.streaming import forecasts, live, results, sessions

JOB_MODULES = (
    full_run,
    collection,
    archive,
    series_import,
    feature_store,
    form,
    audits,
    exploration,
    baselines,
    linear_models,
    tree_models,
    upcoming,
    ensembles,
    tuning,
    search_logs,
    comparison,
    model_checks,
    forecasters,
    sessions,
    results,
    forecasts,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
