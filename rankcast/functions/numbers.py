"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null. The feeds use both for missing numbers; the library uses only null."""
    return nanvl(value, lit(None))


def snap_to_zero(value: Column | str, tolerance: float = 1e-9) -> Column:
    """Replace near-zero values with exactly 0 to remove floating-point cancellation error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def millis_to_seconds(milliseconds: Column | str) -> Column:
    return as_column(milliseconds) / 1000


def percent_change(value: Column | str, baseline: Column | str) -> Column:
    """Return the percentage change from ``baseline``, or null if the baseline is 0."""
    return 100 * (try_divide(value, baseline) - 1)


def places_gained(
    grid_col: str = "grid_position", finish_col: str = "finish_position"
) -> Column:
    """Return grid position minus finish position; positive if the car gained places."""
    return col(grid_col) - col(finish_col)


def position_after_gain(gain_col: str, grid_col: str = "grid_position") -> Column:
    """Return grid position minus places gained, without clamping to the field size."""
    return col(grid_col) - col(gain_col)
