"""Resolving feeds in which a row can be published several times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def get_latest_records(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per key, the row with the highest ``version``. Rows of equal version must be copies.

    This is an aggregate rather than a window, so a flood of copies shrinks before the shuffle.
    Each column has an aggregate of its own, so the ones that go unused aren't read.
    """
    values = [name for name in rows.columns if name not in keys]
    newest = [expr(f"max_by(`{name}`, `{version}`) AS `{name}`") for name in values]
    return rows.groupBy(*keys).agg(*newest).select(*rows.columns)
