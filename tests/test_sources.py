import math
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rankcast.session import materialize, get_shared_dir, create_local_df
from rankcast.sources.folders import Folder
from rankcast.sources.schemas import BIGINT, INT, STRING, schema
from rankcast.sources.sinks import store_csv, store_parquet
from rankcast.sources.tables import StoredTable
from tests.helpers import collect_rows


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    rng = random.Random(11)
    tokens = [*"\",\\\n\r \t#'aé\ufeff\U0001f3ce", "\r\n", '""', "null", "NaN", "\0"]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)),
    ]
    numbers = [None, 0.1 + 0.2, -1e-300, 1.7976931348623157e308, 5e-324, 12345678.5]
    rows = [
        (text, i, rng.choice(numbers), rng.choice(texts))
        for i, text in enumerate(texts)
    ]
    df = create_local_df(
        spark, rows, "first string, id int, number double, last string"
    )
    assert collect_rows(store_csv(df, f"{tmp_path}/out").orderBy("id")) == collect_rows(
        df
    )


@pytest.mark.parametrize("store", [store_csv, store_parquet])
def test_sinks_do_not_overwrite_unrelated_files(spark, tmp_path, store):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for target in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            store(spark.range(1), str(target))
    assert notes.read_text() == "keep"


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


COUNTS_SCHEMA = schema(season=INT, name=STRING, count=BIGINT)


def open_table(spark, path):
    return StoredTable(spark, str(path), COUNTS_SCHEMA, ("season", "name"))


def counts(spark, *rows):
    return create_local_df(spark, rows, COUNTS_SCHEMA.toDDL())


def added_up(rows):
    return rows.groupBy("season", "name").agg(F.sum("count").alias("count"))


def content(rows):
    return sorted(map(tuple, rows.collect()))


def test_merge_does_not_rewrite_existing_files(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.overwrite(counts(spark, (2023, "a", 1), (2024, "a", 1), (2024, "b", 1)))
    initial_files = set(table.read().inputFiles())
    table.merge(counts(spark, (2024, "a", 5), (2025, "c", 2)), added_up)
    assert content(table.read()) == [
        (2023, "a", 1),
        (2024, "a", 6),
        (2024, "b", 1),
        (2025, "c", 2),
    ]
    assert initial_files and initial_files < set(table.read().inputFiles())
    assert content(table.read(version=1)) == [
        (2023, "a", 1),
        (2024, "a", 1),
        (2024, "b", 1),
    ]


def test_replace_can_delete_some_or_all_keys(spark, tmp_path):
    table = open_table(spark, tmp_path)
    initial_df = counts(spark, (2023, "a", 1), (2024, "a", 1), (2024, "a", 2))
    table.overwrite(initial_df)
    table.replace(initial_df.select("season", "name"), counts(spark, (2024, "a", 9)))
    assert content(table.read()) == [(2024, "a", 9)]
    table.replace(initial_df.select("season", "name"), counts(spark))
    assert content(open_table(spark, tmp_path).read()) == []


def test_compaction_merges_only_small_segments_and_preserves_deletes(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.overwrite(
        spark.range(20_000).selectExpr("2024 season", "string(id) name", "id count")
    )
    large_segment_files = set(table.read().inputFiles())
    table.replace(counts(spark, (2024, "7", 0)), counts(spark))
    for _ in range(5):
        table.merge(counts(spark, (2024, "8", 1)), added_up)
    assert content(
        table.lookup(counts(spark, (2024, "7", 0), (2024, "8", 0)).drop("count"))
    ) == [(2024, "8", 13)]
    assert table.read().count() == 19_999 and large_segment_files < set(
        table.read().inputFiles()
    )
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True] * 4


def test_merge_skips_replayed_batch(spark, tmp_path):
    for batch_id in (0, 0, 1, 1):
        open_table(spark, tmp_path).merge(
            counts(spark, (2024, "a", 1)), added_up, batch_id
        )
    assert content(open_table(spark, tmp_path).read()) == [(2024, "a", 2)]


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    open_table(spark, tmp_path).overwrite(counts(spark, (2024, "a", 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_json", fail_commit)
        open_table(spark, tmp_path).merge(counts(spark, (2024, "a", 1)), added_up, 0)
    assert content(open_table(spark, tmp_path).read()) == [(2024, "a", 1)]
    open_table(spark, tmp_path).merge(counts(spark, (2024, "a", 1)), added_up, 0)
    assert content(open_table(spark, tmp_path).read()) == [(2024, "a", 2)]


def test_stale_writer_is_rejected(spark, tmp_path):
    writer = open_table(spark, tmp_path)
    stale_writer = open_table(spark, tmp_path)
    writer.overwrite(counts(spark, (2024, "a", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(counts(spark, (2024, "b", 1)))
