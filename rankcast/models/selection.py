"""Forward feature selection for the linear model."""

from collections.abc import Sequence
from itertools import batched, combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count_if, isnull, when

from rankcast.models.linear import LinearModel
from rankcast.models.moments import Moments, compute_moments_by_group
from rankcast.operators.evaluation import mae

# All feature sets reachable in this many steps are evaluated in one pass over the validation data.
_STEPS_PER_PASS = 4
_MIN_IMPROVEMENT = 1e-9


class SelectionStep(NamedTuple):
    step: int
    feature: str
    rows_lost: int
    mae: float | None
    previous_mae: float | None
    kept: bool


def select_forward(
    train_df: DataFrame, validation_df: DataFrame, candidates: Sequence[str], label: str
) -> list[SelectionStep]:
    """Evaluate candidates in order, selecting those that lower validation MAE and drop no rows.

    The first candidate is always selected. Each step excludes rows where its candidate is null.
    The training data is scanned once, grouped by which candidates are null.
    """
    columns = (*candidates, label)
    null_pattern = concat_ws(",", *(when(isnull(name), name) for name in candidates))
    moments_by_pattern = {
        frozenset(pattern.split(",")): moments
        for pattern, moments in compute_moments_by_group(
            train_df, columns, null_pattern
        ).items()
    }
    null_counts = validation_df.agg(
        *(count_if(isnull(name)).alias(name) for name in candidates)
    ).first()

    def build_mae_expr(features: tuple[str, ...]):
        complete_moments = [
            moments
            for null_cols, moments in moments_by_pattern.items()
            if null_cols.isdisjoint(features)
        ]
        model = LinearModel.solved(
            Moments.combined(columns, complete_moments), features, label
        )
        return mae(model.prediction(), label)

    steps, selected, best_mae = [], (), None
    for batch in batched(candidates, _STEPS_PER_PASS):
        feature_sets = [
            (*selected, *subset, candidate)
            for i, candidate in enumerate(batch)
            for size in range(i + 1)
            for subset in combinations(batch[:i], size)
        ]
        mae_by_features = dict(
            zip(
                feature_sets,
                validation_df.agg(*map(build_mae_expr, feature_sets)).first(),
            )
        )
        for candidate in batch:
            candidate_mae = mae_by_features[(*selected, candidate)]
            rows_lost = null_counts[candidate]
            rows_lost += sum(
                moments.rows
                for null_cols, moments in moments_by_pattern.items()
                if candidate in null_cols
            )
            improves_mae = (
                None not in (candidate_mae, best_mae)
                and candidate_mae < best_mae - _MIN_IMPROVEMENT
            )
            is_selected = not steps or (improves_mae and rows_lost == 0)
            steps.append(
                SelectionStep(
                    len(steps) + 1,
                    candidate,
                    rows_lost,
                    candidate_mae,
                    best_mae,
                    is_selected,
                )
            )
            if is_selected:
                selected, best_mae = (*selected, candidate), candidate_mae
    return steps
