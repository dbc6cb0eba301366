import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from rankcast.llm import prefix_filter, queries
from rankcast.llm.components import connected_components, with_roots
from rankcast.llm.darts import (
    WeightedSets,
    compute_dart_signatures,
    compute_weighted_jaccard,
)
from rankcast.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from rankcast.llm.prefix_filter import find_candidate_pairs
from rankcast.llm.words import mix64
from rankcast.session import create_local_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    make_documents,
    make_text,
    make_words,
    split_words,
    write_tables,
)


def count_shingles(text: str | None) -> Counter:
    words = split_words(ascii_lower(text))
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (left.total() + right.total() - intersection)


def reference_duplicate_pairs(docs: list[dict]) -> set[tuple[int, int]]:
    shingles = {doc["doc_id"]: count_shingles(doc["text"]) for doc in docs}
    return {
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if weighted_jaccard(shingles[a], shingles[b]) >= 0.8
    }


def find_connected_components(ids, edges) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id in ids}
    for edge in edges:
        new_root, old_root = sorted(roots[node] for node in edge)
        roots = {
            doc_id: new_root if root == old_root else root
            for doc_id, root in roots.items()
        }
    return roots


def apply_random_edits(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_docs() -> list[dict]:
    """Build exact duplicates, a chain of edits, near-threshold variants and texts sharing a long passage."""
    rng = random.Random(6)
    chain_words = make_words(1, 200)
    texts = [make_text(2)] * 30 + [
        "Two words",
        "two\nWORDS",
        "two words more",
        "ha " * 50,
        "ha " * 90,
    ]
    texts += [make_text(3, 104), make_text(3, 84), make_text(4, 104), make_text(4, 83)]
    for seed in range(100, 150):
        chain_words = apply_random_edits(chain_words, rng, 3)
        texts.append(" ".join(chain_words))
        texts.append(
            " ".join(apply_random_edits(make_words(5, 150), rng, rng.randint(1, 5)))
        )
        texts.append(
            f"{make_text(6, 100)} {make_text(seed, rng.choice((8, 14, 25, 40)))}"
        )
    rng.shuffle(texts)
    return make_documents(texts)


def make_weighted_sets(*sets: dict[int, float]) -> WeightedSets:
    rows = [
        (set_id, *entry)
        for set_id, weighted_set in enumerate(sets)
        for entry in weighted_set.items()
    ]
    set_ids, elements, weights = map(np.array, zip(*rows))
    return WeightedSets(len(sets), set_ids, mix64(elements.astype(np.uint64)), weights)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 4}),
        ({1: 0.3, 2: 2.5, 3: 1}, {1: 0.9, 2: 2.25, 4: 0.5}),
        (dict.fromkeys(range(1, 90_001), 1), dict.fromkeys(range(10_001, 100_001), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    signatures = compute_dart_signatures(make_weighted_sets(left, right), 4000)
    match_rate = (signatures[0] == signatures[1]).mean()
    assert match_rate == pytest.approx(
        weighted_jaccard(Counter(left), Counter(right)), abs=0.025
    )
    assert (
        compute_dart_signatures(make_weighted_sets(right), 4000) == signatures[1]
    ).all()


def test_weighted_jaccard_matches_reference():
    texts = [
        doc["text"] or ""
        for doc in make_near_duplicate_docs()[:25] + EDGE_CASE_TEXTS[:4]
    ]
    left, right = zip(*combinations(texts, 2))
    actual = compute_weighted_jaccard(
        [*map(str.encode, left)], [*map(str.encode, right)], 5
    )
    assert list(actual) == [
        weighted_jaccard(count_shingles(a), count_shingles(b))
        for a, b in zip(left, right)
    ]


def test_query_clusters_match_all_pairs_reference(spark, tmp_path):
    docs = make_near_duplicate_docs() + EDGE_CASE_TEXTS
    actual = queries.minhash_near_dedup(spark, write_tables(tmp_path, docs)).collect()
    expected = find_connected_components(
        [doc["doc_id"] for doc in docs], reference_duplicate_pairs(docs)
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_prefix_filter_has_no_false_negatives_and_ignores_shared_boilerplate(spark):
    boilerplate_docs = make_documents(
        (f"{make_text(7, 100)} {make_text(seed, 30)}" for seed in range(500, 600)), 1000
    )
    docs = make_near_duplicate_docs() + boilerplate_docs
    rows = [(doc["doc_id"], doc["doc_id"] // 3, doc["text"]) for doc in docs]
    candidates = find_candidate_pairs(
        create_local_df(spark, rows, "id long, root long, text string"), 5, 0.8
    )
    candidates = {tuple(sorted(pair)) for pair in candidates.collect()}
    assert candidates >= {
        (a, b) for a, b in reference_duplicate_pairs(docs) if a // 3 != b // 3
    }
    assert all(a // 3 != b // 3 and b < 1000 for a, b in candidates)


def test_prefix_filter_has_few_false_positives_just_below_threshold(spark):
    rng = random.Random(8)
    docs = make_documents(
        " ".join(apply_random_edits(make_words(8, 150), rng, 2)) for _ in range(200)
    )
    rows = [(doc["doc_id"], doc["doc_id"], doc["text"]) for doc in docs]
    candidates = find_candidate_pairs(
        create_local_df(spark, rows, "id long, root long, text string"), 5, 0.8
    )
    candidates, true_pairs = {
        tuple(sorted(pair)) for pair in candidates.collect()
    }, reference_duplicate_pairs(docs)
    assert true_pairs <= candidates and len(candidates - true_pairs) < 0.1 * (
        200 * 199 / 2 - len(true_pairs)
    )


def test_block_size_does_not_change_candidate_pairs(spark, monkeypatch):
    rows = [
        (doc["doc_id"], doc["doc_id"] // 3, doc["text"])
        for doc in make_near_duplicate_docs()
    ]
    docs_df = create_local_df(spark, rows, "id long, root long, text string")
    expected = sorted(find_candidate_pairs(docs_df, 5, 0.8).collect())
    monkeypatch.setattr(prefix_filter, "BLOCK_ROWS", 2)
    assert (
        expected and sorted(find_candidate_pairs(docs_df, 5, 0.8).collect()) == expected
    )


def test_with_roots_spreads_skewed_cluster_across_partitions(unmerged_spark):
    unmerged_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = unmerged_spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS root"
    )
    components_df = create_local_df(
        unmerged_spark, [(-1, -2)], "id bigint, root bigint"
    )
    resolved_df = with_roots(skewed_df, components_df, "root", "root", spread_by="id")
    rows = resolved_df.withColumn("task", spark_partition_id()).toPandas()
    hot_key_rows = rows[rows["root"] != rows["id"]]
    assert (len(rows), len(hot_key_rows), set(hot_key_rows["root"])) == (
        30_000,
        10_000,
        {-2},
    )
    assert hot_key_rows["task"].nunique() >= 4


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((node, node + 1) for node in range(100, 130)),
        (77, 77),
    ]
    edges += [(900, leaf) for leaf in range(800, 1000)]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_with_auto_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges_df = create_local_df(
        session, [(9, leaf) for leaf in range(1, 20)], "a bigint, b bigint"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(2, 20), 1
    )


def test_keeps_one_row_per_cluster_and_rows_with_invalid_ids(spark):
    docs = (
        EDGE_CASE_IDS
        + EDGE_CASE_TEXTS[:3]
        + make_documents([make_text(70_001)], 80_000)
    )
    assert_same_rows(
        collect_rows(drop_near_duplicates(make_documents_df(spark, docs))),
        EDGE_CASE_IDS[1:] + EDGE_CASE_TEXTS[:1],
    )


def test_empty_input_has_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []
