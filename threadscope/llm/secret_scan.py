"""Detect credentials in text, using a trigram index to prefilter the candidate documents for each rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from threadscope.llm.batches import materialize_join_keys, row_key, text_or_empty
from threadscope.llm.trigrams import (
    MATCH_ALL,
    build_index,
    can_match_empty,
    search_index,
    build_trigram_query,
)
from threadscope.operators.columns import with_column_computed_once
from threadscope.operators.sizing import repartition_if_small


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Selects the leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if can_match_empty(self.pattern):
            raise ValueError(f"The pattern for {self.kind} can match an empty text.")


# Credential assignments, cloud access keys and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*",
    ),
    SecretRule("bearer", r"\b[Bb]earer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: the ``kind``, ``start`` and ``end`` of every match.

    The full text is scanned. Offsets are in code points and ``end`` is exclusive. Matches are sorted by start, then by
    rule order. A rule with required trigrams runs only on documents that match its index query; other rules run on all
    documents. ``index`` may be a precomputed :func:`~threadscope.llm.trigrams.build_index` result for the same
    documents. If omitted, an index is built for the trigrams that the rules require.

    Null and empty texts have no secrets. Every input row produces an output row, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns no rows.
    """
    if len({rule.kind for rule in rules}) < max(len(rules), 1):
        raise ValueError(
            "There must be at least one rule, and each must have a kind of its own."
        )
    docs = repartition_if_small(docs.select("doc_id", text_or_empty().alias("text")))
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        if index is None:
            index = build_index(
                docs,
                {trigram for query in queries.values() for trigram in query.trigrams},
            )
        docs = docs.withColumn("row", row_key()).join(
            materialize_join_keys(search_index(index, queries)), "row", "left"
        )

    rule_matches = []
    for rank, rule in enumerate(rules):
        has_match = col("text").rlike(rule.pattern)
        if rule.kind in queries:
            has_match = (
                coalesce(array_contains("names", rule.kind), lit(False)) & has_match
            )
        rule_matches.append(
            when(has_match, _find_matches(rule, rank)).otherwise(array())
        )
    secrets = transform(sort_array(concat(*rule_matches)), lambda match: match["span"])
    return with_column_computed_once(docs, "secrets", secrets).select(
        "doc_id", "secrets"
    )


def _find_matches(rule: SecretRule, rank: int) -> Column:
    """Return a rule's match spans as an array of structs that sort by start offset, then by ``rank``.

    Spark does not report match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def group_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all("text", lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    deltas = zip_with(
        split("text", rule.pattern),
        group_lengths(0),
        lambda gap, length: F.length(gap) + length,
    )
    ends = _prefix_sums(array_compact(deltas))
    spans = arrays_zip(
        ends.alias("end"),
        group_lengths(0).alias("length"),
        group_lengths(rule.group).alias("counted"),
    )

    def with_sort_key(match: Column) -> Column:
        start = (match["end"] - match["length"]).alias("start")
        span = struct(lit(rule.kind).alias("kind"), start, match["end"].alias("end"))
        return struct(start, lit(rank).alias("rank"), span.alias("span"))

    return transform(
        F.filter(spans, lambda match: match["counted"] >= rule.min_length),
        with_sort_key,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, which scales to a million matches in one text."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        next_sums = transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )
        return when(stride < size(sums), next_sums).otherwise(sums)

    return aggregate(sequence(lit(0), lit(30)), values, scan_step)
