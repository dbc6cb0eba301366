"""Filter pages by host and path allowlists and blocklists, without joining the pages to the lists.

A rule's key is its host concatenated with its path. A URL's candidate keys combine its host
suffixes with its path prefixes, and the candidates of all URLs form the key universe. One Bloom
filter cascade identifies the keys in that universe that are rules, and a second identifies the
block rules. Both are exact.
"""

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    bool_or,
    call_function,
    col,
    concat,
    explode,
    from_json,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from rankcast.llm.bloom import build_cascade
from rankcast.llm.frames import text_or_empty, get_unused_column_name
from rankcast.llm.shipping import broadcast_value
from rankcast.llm.words import to_list_array, sizes_to_offsets
from rankcast.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Field order defines precedence: the maximum struct among a URL's matching rules wins.
_RULE_MATCH_SCHEMA = "struct<size: int, host_size: int, rule: string, blocks: boolean>"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    rules_per_pass: int = 8_000_000,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (or null) and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased, and
    the path from there to ``?``, ``#`` or the end. ``rules`` has ``host``, ``path`` and a
    ``verdict`` of ``allow`` or ``block``. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest match wins, with ties going to the longer host and then
    to ``block``. Unmatched URLs get the ``default`` verdict.

    Pages are never shuffled. The cascades use under 10 bytes per rule and are broadcast for at most
    ``rules_per_pass`` rules at a time. Pages are materialized between passes.

    A URL that is null or lacks ``://`` has an empty host and path, and no rule. URLs are never
    truncated, duplicate rows get the same result, and existing columns with the output names are
    overwritten. A rule without a path covers its whole host. Rules that lack a host or verdict, or
    that could never match a URL, are ignored. Either DataFrame may be empty.
    """
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    match_col = get_unused_column_name(pages, "best_fit")
    result_df = pages.withColumns(
        {
            "host": _lower_ascii(host),
            "path": path,
            match_col: lit(None).cast(_RULE_MATCH_SCHEMA),
        }
    )

    rule_keys_df = materialize(_build_rule_keys(rules))
    num_passes = math.ceil(rule_keys_df.count() / rules_per_pass)
    for pass_idx in range(num_passes):
        result_df = materialize(result_df) if pass_idx else result_df
        pass_rules_df = rule_keys_df.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_idx
        )
        result_df = result_df.withColumn(
            match_col,
            greatest(match_col, _find_best_matching_rule(result_df, pass_rules_df)),
        )

    best_match = col(match_col)
    verdict = (
        when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return result_df.withColumns({"rule": best_match["rule"], "verdict": verdict}).drop(
        match_col
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each distinct ``key``, its label count, path length and whether any rule ``blocks``."""
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("a verdict must be allow or block, not "), verdict)
    )
    is_block = when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        verdict_error
    )
    return (
        rules.filter(
            isnotnull(verdict) & host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
        )
        .groupBy(
            concat(host, path).cast("binary").alias("key"),
            _count_host_labels(host).alias("labels"),
            length(path).alias("characters"),
        )
        .agg(bool_or(is_block).alias("blocks"))
    )


def _build_url_keys(key_shapes: Sequence[Row]) -> Column:
    """Build a URL's candidate keys for the given (host label count, path length) pairs.

    Using only the pairs that occur in the rules keeps the number of keys small for long URLs.
    """
    host, path = col("host"), col("path")
    shapes_array = from_json(
        lit(str([list(shape) for shape in key_shapes])), "array<array<int>>"
    )

    def build_key(shape: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -shape[0])
        return concat(host_suffix, left(path, shape[1]))

    applicable_shapes = F.filter(
        shapes_array, lambda shape: shape[1] <= octet_length(path)
    )
    return array_distinct(transform(applicable_shapes, build_key)).cast("array<binary>")


def _find_best_matching_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """Return an expression for the best matching rule, valid only for the rows of ``urls``."""
    key_shapes = sorted(rules.select("labels", "characters").distinct().collect())
    url_keys = _build_url_keys(key_shapes)
    rule_keys_df = rules.select("key")
    cascades = (
        build_cascade(
            rule_keys_df, urls.select(explode(url_keys)), urls.count() * len(key_shapes)
        ),
        build_cascade(
            rules.filter("blocks").select("key"), rule_keys_df, rule_keys_df.count()
        ),
    )
    broadcast_cascades = broadcast_value(urls.sparkSession, cascades)

    @arrow_udf("array<struct<key: binary, blocks: boolean>>")
    def find_matching_rules(candidates: pa.Array) -> pa.Array:
        rule_cascade, block_cascade = broadcast_cascades.value
        flat_keys = candidates.flatten()
        key_values = flat_keys.to_numpy(zero_copy_only=False)
        match_indices = np.flatnonzero(rule_cascade.contains(key_values))
        fields = [
            flat_keys.take(match_indices),
            pa.array(block_cascade.contains(key_values[match_indices])),
        ]
        offsets = np.searchsorted(
            match_indices, sizes_to_offsets(pc.list_value_length(candidates).to_numpy())
        )
        return to_list_array(
            offsets, pa.StructArray.from_arrays(fields, ["key", "blocks"])
        )

    def to_sortable_match(rule_match: Column) -> Column:
        rule = rule_match["key"].cast("string")
        lengths = (length(rule), length(substring_index(rule, "/", 1)))
        return struct(*lengths, rule, rule_match["blocks"]).cast(_RULE_MATCH_SCHEMA)

    return array_max(transform(find_matching_rules(url_keys), to_sortable_match))
