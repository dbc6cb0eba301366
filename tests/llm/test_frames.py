from pyspark.sql.functions import count, spark_partition_id

from rankcast.llm import frames
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    make_documents_df,
    get_executed_plan,
    make_text,
)


def test_join_group_totals_spreads_skewed_key_across_partitions(unmerged_spark):
    unmerged_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = unmerged_spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = frames.join_group_totals(
        skewed_df, ["key"], spread_by="id", having="n > 1", n=count("*")
    )
    partition_counts = joined_df.groupBy(spark_partition_id(), "n").count().collect()
    assert (
        {row.n for row in partition_counts}
        == {sum(row["count"] for row in partition_counts)}
        == {10_000}
    )
    assert len(partition_counts) >= 4


def test_filter_by_ids_broadcasts_only_up_to_threshold(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(frames, "BROADCAST_IDS", 5)
    for num_ids in (5, 6):
        filtered_df = frames.filter_by_ids(
            session.range(10), session.range(num_ids), "id", "anti"
        )
        assert ("Broadcast" in get_executed_plan(filtered_df), filtered_df.count()) == (
            num_ids == 5,
            10 - num_ids,
        )


def test_select_unambiguous_texts_keeps_only_ids_with_one_distinct_text(spark):
    texts_df = frames.select_unambiguous_texts(
        make_documents_df(spark, EDGE_CASE_IDS), "doc_id", "text"
    )
    assert texts_df.collect() == [(70_001, make_text(70_001))]
