"""Label formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, format_string, from_json

from rankcast.functions.numbers import as_column


def format_race_title(
    name_col: str = "event_name", venue_col: str = "circuit", round_col: str = "round"
) -> Column:
    """Return the event name, falling back to the venue and then to ``Round N``."""
    return coalesce(name_col, venue_col, format_string("Round %d", round_col))


def format_decimal(value: Column | str, decimals: int) -> Column:
    """Format a number to exactly ``decimals`` places, rounding half away from zero."""
    return format_string(f"%.{decimals}f", F.round(value, decimals))


def format_list_label(values: Column | str) -> Column:
    """Format an array as ``[a, b, c]``."""
    return format_string(
        "[%s]", array_join(as_column(values).cast("array<string>"), ", ")
    )


def parse_list_label(label: Column | str) -> Column:
    """Parse the output of ``format_list_label`` into an array of doubles."""
    return from_json(label, "array<double>")
