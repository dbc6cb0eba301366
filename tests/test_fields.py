import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, spark_partition_id

from rankcast.operators.blocks import draw_landmarks
from rankcast.operators.fields import Fields
from rankcast.operators.joins import join_summary
from rankcast.session import create_local_df
from tests.helpers import assert_same_rows, collect_rows


def make_skewed_races():
    rng = random.Random(9)
    sizes = {
        "odd": 301,
        "even": 40,
        None: 30,
        "without values": 20,
        "pair": 2,
        "solo": 1,
    }
    values = [None, 0.0, -0.0, -1.5, *(rng.random() for _ in range(50))]
    return [
        (race, f"D{car}", None if race == "without values" else rng.choice(values))
        for race, size in sizes.items()
        for car in range(size)
    ]


def compared(df, fields):
    df = fields.with_aggregates(df, mean=avg("value"), cars=count("*"))
    df = fields.with_median(df, "median", "value")
    df = fields.with_standing(df, "standing", -col("value"))
    return fields.with_order(df, "place", coalesce("value", lit(9.0)))


def reference_field_stats(rows):
    entries_by_race = defaultdict(list)
    for race, driver, value in rows:
        entries_by_race[race].append((9.0 if value is None else value, driver, value))
    for race, entries in entries_by_race.items():
        non_null_values = [value for *_, value in entries if value is not None]
        for position, (_, driver, value) in enumerate(sorted(entries), 1):
            yield {
                "race": race,
                "driver": driver,
                "value": value,
                "mean": statistics.mean(non_null_values) if non_null_values else None,
                "cars": len(entries),
                "median": (
                    statistics.median(non_null_values) if non_null_values else None
                ),
                "standing": (
                    None
                    if value is None
                    else 1 + sum(other > value for other in non_null_values)
                ),
                "place": position,
            }


@pytest.mark.parametrize("spacing", [1, 10, 10**9])
def test_field_stats_match_reference_with_and_without_skew_handling(spark, spacing):
    df = create_local_df(
        spark, make_skewed_races(), "race string, driver string, value double"
    )
    fields = Fields(draw_landmarks(df, ["race", "driver"], spacing=spacing), ["race"])
    assert_same_rows(
        collect_rows(compared(df, fields)),
        list(reference_field_stats(make_skewed_races())),
    )


def test_skewed_race_is_ranked_across_multiple_tasks(unmerged_spark):
    df = unmerged_spark.range(300_000).selectExpr(
        "if(id % 10 = 0, id, -1) AS race", "id AS driver", "-id / 7 AS score"
    )
    ranked_df = Fields.of(df, ["race"]).with_order(df, "place", "score")
    partition_stats = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("place"))
        .collect()
    )
    assert sum(row[2] for row in partition_stats) == 30_000 + 270_000 * 270_001 // 2
    assert max(row[1] for row in partition_stats) < 180_000


def test_non_broadcast_summary_join_splits_skewed_key_across_tasks(unmerged_spark):
    unmerged_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unmerged_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    unmerged_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = unmerged_spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, -1) race", "id"
    )
    joined_df = join_summary(df, df.groupBy("race").count(), ["race"])
    partition_stats_df = joined_df.groupBy("race", spark_partition_id()).agg(
        count("*"), F.sum("id")
    )
    sizes = [row[2] for row in partition_stats_df.collect()]
    assert sum(sizes) == 200_000
    assert max(sizes) < 60_000
