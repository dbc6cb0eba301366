import random

import numpy as np
import pyarrow as pa
import pytest

from rankcast.llm.bloom import build_cascade
from rankcast.llm.url_filter import apply_url_rules
from rankcast.session import create_local_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_URLS, ascii_lower, get_executed_plan

RULE_SCHEMA = "verdict string, host string, path string"

# All hosts and paths are synthetic test data.
RULES = [
    ("allow", "com", "/"),
    ("block", "Example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "ads.example.org", None),
    ("allow", "a.test", "/"),
    ("block", "test", "/ab"),
    *[("allow", "both.test", "/"), ("block", "both.test", "/")] * 2,
    ("block", "é.test", "/ü"),
    ("block", "co", "m/"),
    ("block", "example.com/de", "/"),
    ("block", None, "/"),
    ("block", "", ""),
    (None, "example.net", "/"),
]


def make_pages_df(spark, urls):
    conflicting_columns = dict.fromkeys(
        ("best_fit", "key", "Verdict"), pa.repeat("mine", len(urls))
    )
    table = pa.table({"url": pa.array(urls, pa.string()), **conflicting_columns})
    return spark.createDataFrame(table).coalesce(2)


def reference_url_filter(url, rules, default="allow"):
    host_and_path = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matches = [
        (
            len(rule_host + (prefix or "")),
            len(rule_host),
            verdict,
            ascii_lower(rule_host) + (prefix or ""),
        )
        for verdict, rule_host, prefix in rules
        if verdict and rule_host and f".{host}".endswith(f".{ascii_lower(rule_host)}")
        if path.startswith(prefix or "")
    ]
    *_, verdict, rule = max(matches, default=(default, None))
    passthrough_columns = {"url": url, "best_fit": "mine", "key": "mine"}
    return passthrough_columns | {
        "verdict": verdict,
        "host": host,
        "path": path,
        "rule": rule,
    }


def test_edge_case_urls_and_rules_match_brute_force_without_join_or_shuffle(spark):
    verdicts_df = apply_url_rules(
        make_pages_df(spark, EDGE_CASE_URLS), create_local_df(spark, RULES, RULE_SCHEMA)
    )
    rows = collect_rows(verdicts_df)
    assert_same_rows(rows, [reference_url_filter(url, RULES) for url in EDGE_CASE_URLS])
    outcomes = {row["url"]: (row["rule"], row["verdict"]) for row in rows}
    assert outcomes["http://a.test/abc"] == ("a.test/", "allow")
    assert outcomes["http://both.test/"] == ("both.test/", "block")
    assert outcomes["http://example.com"] == (None, "allow")
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_large_rule_set_in_multiple_passes_matches_brute_force(spark):
    rng = random.Random(3)

    def make_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_path_chars)))

    rules = [
        (rng.choice(("allow", "block")), *make_host_and_path(3, 3)) for _ in range(300)
    ]
    urls = ["http://" + "".join(make_host_and_path(4, 6)) for _ in range(1500)]
    rules_df = create_local_df(spark, rules, RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls), rules_df, default="block", rules_per_pass=200
    )
    assert_same_rows(
        collect_rows(verdicts_df),
        [reference_url_filter(url, rules, "block") for url in urls],
    )


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    keys_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id", "binary(string(id)) AS key"
    )
    members_df = keys_df.filter("id % 30 = 0").select("key")
    cascade = build_cascade(members_df, keys_df.union(keys_df).select("key"), 60_000)
    all_keys = np.array([str(i).encode() for i in range(60_000)], object)
    expected = np.arange(60_000) % 30 == 0
    first_level_only = cascade._replace(levels=cascade.levels[:1])
    assert (first_level_only.contains(all_keys) != expected).sum() > 500
    assert (cascade.contains(all_keys) == expected).all()
    assert len(cascade.levels) > 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * expected.sum()


def test_handles_empty_pages_or_rules(spark):
    rules_df = create_local_df(spark, RULES, RULE_SCHEMA)
    assert apply_url_rules(make_pages_df(spark, []), rules_df).collect() == []
    verdicts_df = apply_url_rules(
        make_pages_df(spark, EDGE_CASE_URLS), rules_df.limit(0)
    )
    assert_same_rows(
        collect_rows(verdicts_df),
        [reference_url_filter(url, []) for url in EDGE_CASE_URLS],
    )


def test_rejects_invalid_verdict(spark):
    with pytest.raises(Exception, match="allow or block, not deny"):
        apply_url_rules(
            make_pages_df(spark, []),
            create_local_df(spark, [("deny", "com", "/")], RULE_SCHEMA),
        )
