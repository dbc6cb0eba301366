"""Detect credentials and use their ownership to distinguish copied examples from live secrets.

A value shared by many owners almost certainly comes from documentation or a template. A
random-looking value with a single owner may be live, however many of their repositories contain
it. Only hashes of the values are stored or shuffled, and only DataFrame functions are used.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_distinct,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rankcast.llm.frames import join_group_totals, text_or_empty
from rankcast.session import materialize


class Detector(NamedTuple):
    """A regex detector. ``group`` captures the secret and must extend to the end of the match."""

    pattern: str
    group: int = 0
    min_length: int = 1


# Patterns flagged regardless of ownership: credential assignments, access key ids, hex strings.
BASE_DETECTORS = {
    "assign": Detector(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    "access": Detector("AKIA[A-Z0-9]{14,}"),
    "hex": Detector("[0-9a-f]{16,}"),
}

# Long mixed-case tokens containing digits are also candidates, to be classified by ownership.
DETECTORS = BASE_DETECTORS | {
    "opaque": Detector(
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+"
    )
}

# Common placeholders for real secrets.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|changeme|placeholder|dummy|redacted|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 7


def scan_secrets(
    docs: DataFrame,
    *,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Mapping[str, Detector] = DETECTORS,
    copied_owners: int = 3,
    copied_repositories: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan documents for secrets and return one row per candidate.

    Each row has the id, ``kind``, ``start``, ``end`` (in code points, exclusive), the value's
    SHA-256 ``digest``, counts of the ``repositories`` and ``owners`` containing it, and a verdict.

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of the full match,
    which includes the variable name for assignments.

    The ``verdict`` is ``copied`` if the value has at least ``copied_owners`` owners, or multiple
    owners and at least ``copied_repositories`` repositories. Otherwise it is ``placeholder`` if the
    value doesn't look random, ``shared`` if it has multiple owners, and ``live`` in all other cases.

    Matches of one kind are leftmost and non-overlapping; different kinds may overlap. Texts are
    scanned in full, in linear time. Null texts, empty texts and empty input produce no rows, and
    duplicate rows count once. Null owners and repositories aren't counted, null ids are returned
    as null, and other columns are ignored.
    """
    input_df = docs.select(
        col(id_col).alias("id"),
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
        text_or_empty(text_col).alias("text"),
    )
    candidates_df = join_group_totals(
        materialize(_find_candidates(input_df, detectors)),
        ["digest"],
        spread_by="id",
        repositories=count_distinct("repository"),
        owners=count_distinct("owner"),
    )
    num_owners = col("owners")
    num_repositories = col("repositories")
    is_copied = (num_owners >= copied_owners) | (num_owners > 1) & (
        num_repositories >= copied_repositories
    )
    verdict = (
        when(is_copied, "copied")
        .when(~col("looks_random"), "placeholder")
        .when(num_owners > 1, "shared")
        .otherwise("live")
    )
    output_cols = ("kind", "start", "end", "digest", "repositories", "owners")
    return candidates_df.select(
        col("id").alias(id_col), *output_cols, verdict.alias("verdict"), "match_start"
    )


def _find_candidates(docs: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Return the offsets and digest of each candidate secret.

    Spark doesn't report match positions, so offsets are running sums of match and gap lengths.
    """
    match_cols = {
        f"found_{i}": regexp_extract_all("text", lit(detector.pattern), 0)
        for i, detector in enumerate(detectors.values())
    }
    matches = concat(*map(_extract_matches, match_cols, detectors, detectors.values()))
    key_cols = ("id", "repository", "owner", "checksum")
    running_window = Window.partitionBy(*key_cols, "kind").orderBy("number")
    value = col("match.value")
    num_distinct_chars = size(array_distinct(split(value, "")))
    looks_random = (num_distinct_chars >= _MIN_DISTINCT_CHARACTERS) & ~value.rlike(
        _PLACEHOLDER_PATTERN
    )
    return (
        docs.withColumns(match_cols | {"checksum": xxhash64("text")})
        .select(*key_cols, posexplode(matches).alias("number", "match"))
        .select(
            *key_cols,
            *(
                "number",
                "match.kind",
                "match.advance",
                "match.match_length",
                "match.passes",
            ),
            length(value).alias("length"),
            unhex(sha2(value, 256)).alias("digest"),
            looks_random.alias("looks_random"),
        )
        .repartition(*key_cols)
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
        .filter("passes")
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .drop("number", "advance", "passes", "length", "match_length")
    )


def _extract_matches(found: str, kind: str, detector: Detector) -> Column:
    """Build a struct per match with its value and its end offset from the previous match's end."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, *detector[:2]) if detector.group else match
        return struct(
            lit(kind).alias("kind"),
            value.alias("value"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("match_length"),
            (length(value) >= detector.min_length).alias("passes"),
        )

    gaps = F.slice(split("text", detector.pattern), 1, size(found))
    return when(size(found) > 0, zip_with(found, gaps, build_match_struct)).otherwise(
        array()
    )
