"""Assertion helpers and naive reference implementations of the library's calculations."""

import csv
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from rankcast.models.presets import HOLDOUT_RANGES, ParamRange
from rankcast.racing import LABEL, RACE_KEYS
from rankcast.sources.schemas import FEED_SCHEMAS
from rankcast.sql_definitions import load_sql_definition

# Holdout search ranges with few trees and a high learning rate.
SHORT_RANGES = {
    model: ranges
    | {"trees": ParamRange(15, 30), "learning_rate": ParamRange(0.12, 0.2, log=True)}
    for model, ranges in HOLDOUT_RANGES.items()
}


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_rows(csv_dir: Path, delimiter: str = ",") -> list[dict]:
    rows = []
    for path in csv_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, delimiter=delimiter)
    return rows


def count_parquet_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def run_sql_definition(name: str, data_dir: str, tables=FEED_SCHEMAS) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in tables:
            path = Path(data_dir, f"{feed}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {feed} AS SELECT * FROM '{files}'")
        relation = connection.sql(load_sql_definition(name))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert equal rows and column order, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(map(_is_close, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )


def _sort_key(row: dict) -> tuple:
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def fit_least_squares(
    pdf, features, label=LABEL, alpha=0.0, weighted=True
) -> np.ndarray:
    """Return the intercept and minimum-norm coefficients, using an SVD of the design matrix."""
    x = pdf[list(features)].to_numpy(float)
    y = pdf[label].to_numpy(float)
    weights = pdf["weight"].to_numpy() if weighted else np.ones(len(pdf))
    x_mean = np.average(x, 0, weights)
    y_mean = np.average(y, 0, weights)
    sqrt_weights = np.sqrt(weights)
    design_matrix = np.vstack(
        [(x - x_mean) * sqrt_weights[:, None], math.sqrt(alpha) * np.eye(len(x_mean))]
    )
    targets = np.concatenate([(y - y_mean) * sqrt_weights, np.zeros(len(x_mean))])
    slopes = np.linalg.lstsq(design_matrix, targets, rcond=1e-10)[0]
    return np.array([y_mean - x_mean @ slopes, *slopes])


def predict_linear(pdf, features, coefficients) -> np.ndarray:
    return coefficients[0] + pdf[list(features)].to_numpy(float) @ coefficients[1:]


def compute_mae(pdf, prediction) -> float:
    prediction = pdf[prediction] if isinstance(prediction, str) else prediction
    return float(np.abs(prediction - pdf[LABEL]).mean())


def compute_linear_mae(train_pdf, eval_pdf, features) -> float:
    coefficients = fit_least_squares(train_pdf, features)
    return compute_mae(eval_pdf, predict_linear(eval_pdf, features, coefficients))


def rank_within_race(pdf, score_col):
    """Rank rows within each race by ascending score, breaking ties by driver."""
    return (
        pdf.sort_values([score_col, "driver"]).groupby(list(RACE_KEYS)).cumcount() + 1
    ).loc[pdf.index]
