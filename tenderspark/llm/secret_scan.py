"""Detect credentials and classify them by ownership, using only native Spark functions.

Regex rules find candidate secrets. Each value is hashed, and distinct repositories and owners are
counted per hash across the corpus. A value with many owners is treated as an example copied from
documentation. A random-looking value with a single owner is likely a live credential.
Raw values are never shuffled, stored or returned, only their hashes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderspark.functions.arrays import let, coalesce_to_empty, struct_of
from tenderspark.llm import documents
from tenderspark.operators.joins import skew_safe_join
from tenderspark.storage import materialize


class SecretRule(NamedTuple):
    """A regex that captures a secret in ``value_group``. Values shorter than ``min_value_chars`` are dropped."""

    name: str
    pattern: str
    value_group: int = 0
    min_value_chars: int = 6


# Always reported, regardless of ownership.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Broader or commonly quoted patterns, reported only if the value looks live and is not classified as an example.
CUSTOM_RULES = (
    SecretRule(
        "vendor",
        r"(?<![\w-])(?=[\w-]{20})(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)-----END [A-Z ]{0,31}-----",
        1,
    ),
    SecretRule("url", r"://[^\s:/@]++:([^\s/@]++)@", 1),
    SecretRule(
        "random",
        r"(?<![\w+])(?=[\w+]{24})(?=[\w+]*\d)(?=[\w+]*[a-z])(?=[\w+]*[A-Z])[\w+]++={0,2}",
    ),
)
SECRET_RULES = BASE_RULES + CUSTOM_RULES

PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|redacted|password|123456|abcdef|(.)\1{5}"
# Unlike words and names, random values often switch between digits and letters, or from lowercase to uppercase.
CHAR_TRANSITION_PATTERN = (
    r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z][^a-z]|[A-Z][a-z]{1,2}[^a-z])"
)
MAX_CHARS_PER_TRANSITION = 8

MIN_EXAMPLE_OWNERS = 3
MIN_EXAMPLE_REPOSITORIES = 5
REDACTION = "[REDACTED]"


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    example_owners: int = MIN_EXAMPLE_OWNERS,
    example_repositories: int = MIN_EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return each document's ``findings``, sorted by ``start`` and then by rule order in ``SECRET_RULES``.

    ``repository`` and ``owner`` are column names in ``docs``; nulls in each count as one distinct value.
    A finding contains the span of the full match in code points (``end`` exclusive), its ``kind``,
    the value's ``n_repositories`` and ``n_owners``, and the first ``status`` that applies: *example*
    if both counts reach their thresholds, *placeholder* if the value does not look random, *live*
    if it has one owner, otherwise *shared*. Duplicate rows do not affect the counts. Null and empty
    texts have no findings.
    """
    findings = _build_findings(
        docs, repository, owner, example_owners, example_repositories
    )
    finding = F.struct(
        "start", "rank", "end", "kind", "status", "n_repositories", "n_owners"
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(finding)), lambda x: x.dropFields("rank")
    )
    docs_with_findings = documents.join_findings(
        docs, findings.groupBy("key").agg(sorted_findings.alias("findings"))
    )
    return docs_with_findings.withColumn("findings", coalesce_to_empty("findings"))


def redact_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return all documents, replacing each merged span of :func:`scan_secrets` findings with one ``REDACTION``."""
    findings = _build_findings(
        docs, repository, owner, MIN_EXAMPLE_OWNERS, MIN_EXAMPLE_REPOSITORIES
    )
    spans = documents.merge_spans(
        findings.selectExpr("key", "byte_start AS start", "byte_end AS end")
    )
    return documents.replace_document_spans(docs, spans, lambda span: F.lit(REDACTION))


def _build_findings(
    docs: DataFrame, repository: str, owner: str, min_owners: int, min_repositories: int
) -> DataFrame:
    candidates = materialize(_find_candidates(docs, repository, owner))
    ownership_counts = candidates.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"),
    )
    status = (
        F.when(
            (F.col("n_owners") >= min_owners)
            & (F.col("n_repositories") >= min_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    classified = skew_safe_join(
        candidates, ownership_counts, ["value_hash"]
    ).withColumn("status", status)
    return classified.filter(
        (F.col("rank") < len(BASE_RULES)) | F.col("status").isin("live", "shared")
    )


def _find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return candidate matches with their offsets, computed as a running sum of match and gap lengths."""
    keyed_docs = docs.select(
        documents.document_key(docs).alias("key"),
        F.xxhash64(docs[repository]).alias("repository"),
        F.xxhash64(docs[owner]).alias("owner"),
        documents.sanitize_text(docs).alias("text"),
    )
    matches = F.concat(*(_find_matches(F.col("text"), rule) for rule in SECRET_RULES))
    key_columns = ["key", "repository", "owner"]
    running_window = Window.partitionBy(*key_columns, "rank").orderBy("number")
    return (
        keyed_docs.select(*key_columns, F.inline_outer(matches))
        .filter("kind IS NOT NULL")
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap_chars") + F.col("chars")).over(running_window)
        )
        .withColumn(
            "byte_end", F.sum(F.col("gap_bytes") + F.col("bytes")).over(running_window)
        )
        .filter("long_enough")
        .selectExpr(
            *key_columns,
            *("kind", "rank", "value_hash", "looks_live"),
            *(
                "end - chars AS start",
                "end",
                "byte_end - bytes AS byte_start",
                "byte_end",
            ),
        )
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return a rule's leftmost non-overlapping matches, each with the length of the preceding gap."""

    def build_match_struct(match: Column, gap: Column, index: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.value_group)
            if rule.value_group
            else match
        )
        return struct_of(
            kind=F.lit(rule.name),
            rank=F.lit(SECRET_RULES.index(rule)),
            number=index,
            chars=F.length(match),
            bytes=F.octet_length(match),
            gap_chars=F.length(gap),
            gap_bytes=F.octet_length(gap),
            long_enough=F.length(value) >= rule.min_value_chars,
            value_hash=F.unhex(F.sha2(value, 256)),
            looks_live=_looks_live(value),
        )

    def attach_gaps(matches: Column) -> Column:
        def build_match_array(gaps: Column) -> Column:
            return F.transform(
                matches,
                lambda match, index: build_match_struct(
                    match, F.get(gaps, index), index
                ),
            )

        return coalesce_to_empty(
            F.when(
                F.size(matches) > 0, let(F.split(text, rule.pattern), build_match_array)
            )
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), attach_gaps)


def _looks_live(value: Column) -> Column:
    n_transitions = F.regexp_count(value, F.lit(CHAR_TRANSITION_PATTERN))
    return ~value.rlike(PLACEHOLDER_PATTERN) & (
        n_transitions * MAX_CHARS_PER_TRANSITION >= F.length(value)
    )
