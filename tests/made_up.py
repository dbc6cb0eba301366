"""Small test feeds with many edge cases. All names, results and corrupted files are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from rankcast.sources.schemas import FEED_SCHEMAS

# Includes driver codes that differ only in case or whitespace, and two that sort differently by
# code point than by UTF-16 code unit.
_DRIVERS = [
    "AAA",
    "aaa",
    "AAA ",
    "BBB",
    "CCC",
    "DDD",
    "ÉLO",
    "ＡX",
    "\U0001f3ceX",
    "ZED",
]
_TEAMS = [
    "Alpha",
    "Alpha",
    "Alpha",
    'Beta, "B" Ltd.',
    'Beta, "B" Ltd.',
    "Gamma\\",
    "",
    "",
    "δ",
    "δ",
]
_EDGE_CASE_STATUSES = [
    None,
    "",
    "finished",
    "Finished ",
    "+6 Laps",
    "Engine\r\nfire",
    "Did not start",
]


def write_feed(base_dir: Path, name: str, rows: list[dict], part: int = 0) -> None:
    feed_dir = base_dir / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMAS[name]))
    pq.write_table(table, feed_dir / f"part-{part}.parquet")


def write_feeds(base_dir: Path, feeds: dict[str, list[dict]]) -> str:
    for name in FEED_SCHEMAS:
        write_feed(base_dir, name, feeds.get(name, []))
    return str(base_dir)


def result(result_id: int, driver: str = "AAA", **overrides) -> dict:
    """Build a default result row with status "Finished", applying any field overrides."""
    defaults = {
        "league_id": 1,
        "season": 2024,
        "round": 1,
        "team_name": "Alpha",
        "status": "Finished",
    }
    metrics = {"grid_position": 1.0, "finish_position": 1.0, "points": 1.0}
    published = {"published_at": datetime(2024, 1, 1, tzinfo=UTC)}
    return (
        {"result_id": result_id, "abbreviation": driver}
        | defaults
        | metrics
        | published
        | overrides
    )
