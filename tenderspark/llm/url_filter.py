"""Filter URLs in native Spark, using a curated allow/block list and association rules mined from labels.

Frequent itemsets of URL tokens are counted level by level. Those with enough support and confidence
become rules, which are matched to URLs through an inverted index on each rule's rarest token.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.arrays import nested_literal, let
from tenderspark.operators.joins import (
    broadcast_if_result_small,
    skew_safe_join,
    filter_by_keys,
)
from tenderspark.storage import materialize

ALLOW, BLOCK = "allow", "block"
URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
URL_WORD = r"\p{L}{2,}"
# DNS limit on labels per hostname, so no listed host can have more.
MAX_HOST_LABELS = 127


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must be supported by at least a ``min_support`` fraction of the labelled URLs, and by at least
    ``min_count`` URLs. It consists of up to ``rule_tokens`` tokens, drawn from any of a URL's tokens.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.95
    rule_tokens: int = 3


def host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), or an empty string if absent.

    Only ASCII letters are lowercased.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or an empty string if absent."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, group)


def tokenize_url(url: Column) -> Column:
    """Return the distinct words of the host (excluding the TLD), path and query, prefixed with their component."""

    def tokenize_component(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(URL_WORD), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    host_without_tld = F.regexp_replace(host(url), r"\.[^.]*+$", "")
    return F.array_distinct(
        F.concat(
            tokenize_component("host", host_without_tld),
            tokenize_component("path", path(url)),
            tokenize_component("query", _extract_url_part(url, 3)),
        )
    )


def match_url_list(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` for each distinct ``url`` matching a ``(host, path, verdict)`` entry.

    An entry matches URLs on its host or any subdomain whose path starts with the entry's path. The
    longest match takes precedence, and ties resolve to block. Entries containing a null are ignored.
    """

    def get_domain_suffixes(labels: Column) -> Column:
        suffix_lengths = F.sequence(
            F.lit(1), F.least(F.size(labels), F.lit(MAX_HOST_LABELS))
        )
        return F.transform(
            suffix_lengths,
            lambda length: F.array_join(F.slice(labels, -length, length), "."),
        )

    url = F.col("url")
    entries = url_list.selectExpr(
        "host AS domain", "path AS prefix", "host || path AS rule", "verdict"
    ).dropna()
    domains = F.explode_outer(
        let(F.split(host(url), r"\."), get_domain_suffixes)
    ).alias("domain")
    return (
        urls.select("url", path(url).alias("path"), domains)
        .join(broadcast_if_result_small(entries), "domain")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine ``(tokens, verdict, support, confidence)`` rules from all ``(url, verdict)`` rows, rarest token first.

    A rule is pruned if a rule on a subset of its tokens has equal or higher confidence. Rows with a null
    URL or unknown verdict are ignored, duplicates are counted, and too few rows yield no rules.
    """
    valid_urls = labelled_urls.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    baskets = materialize(
        valid_urls.groupBy(F.sort_array(tokenize_url(F.col("url"))).alias("tokens"))
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
        .withColumn("basket", F.monotonically_increasing_id())
    )
    url_count = F.col(ALLOW) + F.col(BLOCK)
    min_count = max(
        config.min_count,
        config.min_support * (baskets.select(F.sum(url_count)).first()[0] or 0),
    )
    itemset_counts = _find_frequent_itemsets(
        baskets, min_count, config.rule_tokens
    ).withColumn("urls", url_count)
    rules = (
        itemset_counts.unpivot(["tokens", "urls"], [ALLOW, BLOCK], "verdict", "support")
        .selectExpr("tokens", "verdict", "support", "support / urls AS confidence")
        .filter(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= config.min_confidence)
        )
    )
    return materialize(
        _sort_tokens_by_frequency(
            _prune_redundant_rules(materialize(rules)), itemset_counts
        )
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: float, max_itemset_size: int
) -> DataFrame:
    """Return sorted ``tokens`` itemsets found in at least ``min_count`` URLs of one verdict, with counts per verdict.

    As in Apriori, each candidate joins two frequent itemsets that differ only in their last token. An itemset
    that always has the same verdict is not extended, because a longer rule cannot have higher confidence.
    """

    def count_frequent(occurrences: DataFrame) -> DataFrame:
        totals = occurrences.groupBy("tokens").agg(
            F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)
        )
        return materialize(totals.filter(F.greatest(ALLOW, BLOCK) >= min_count))

    basket_columns = ["basket", ALLOW, BLOCK]
    candidates = baskets.withColumn("tokens", F.explode("tokens")).withColumn(
        "tokens", F.array("tokens")
    )
    all_itemsets = current_itemsets = count_frequent(candidates)
    for size in range(1, max_itemset_size):
        candidates = (
            filter_by_keys(
                candidates,
                current_itemsets.filter(F.least(ALLOW, BLOCK) > 0).select("tokens"),
            )
            .groupBy(*basket_columns, F.slice("tokens", 1, size - 1).alias("stem"))
            .agg(F.sort_array(F.collect_list(F.element_at("tokens", -1))).alias("ends"))
            .select("*", F.posexplode("ends").alias("place", "first"))
            .withColumn(
                "second", F.explode(F.slice("ends", F.col("place") + 2, F.size("ends")))
            )
            .select(
                *basket_columns,
                F.concat("stem", F.array("first", "second")).alias("tokens"),
            )
        )
        current_itemsets = count_frequent(candidates)
        all_itemsets = all_itemsets.union(current_itemsets)
    return all_itemsets


def _sort_tokens_by_frequency(rules: DataFrame, itemset_counts: DataFrame) -> DataFrame:
    """Sort each rule's tokens by the number of URLs containing them, in ascending order."""
    token_counts = itemset_counts.filter(F.size("tokens") == 1).select(
        F.get("tokens", 0).alias("token"), "urls"
    )
    return (
        rules.withColumn("token", F.explode("tokens"))
        .join(broadcast_if_result_small(token_counts), "token")
        .groupBy(*rules.columns)
        .agg(F.sort_array(F.collect_list(F.struct("urls", "token"))).alias("ranked"))
        .select(
            F.col("ranked.token").alias("tokens"), "verdict", "support", "confidence"
        )
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with higher confidence than every same-verdict rule on a proper subset of their tokens."""
    subsets = "transform(sequence(0, shiftleft(1, size(tokens)) - 2), m -> filter(tokens, (t, i) -> getbit(m, i) = 1))"
    redundant_rules = (
        rules.selectExpr("*", f"explode({subsets}) AS part")
        .join(
            rules.selectExpr(
                "tokens AS part", "verdict", "confidence AS part_confidence"
            ),
            ["part", "verdict"],
        )
        .filter("part_confidence >= confidence")
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, tokens, confidence, verdict)`` for each distinct ``url`` containing all tokens of a mined rule.

    Matching rules are ranked by confidence, then support. Remaining ties resolve to block.
    """
    rule_index = rules.withColumn("token", F.get("tokens", 0))
    postings = urls.select("url", tokenize_url(F.col("url")).alias("own")).withColumn(
        "token", F.explode_outer("own")
    )
    return (
        postings.join(broadcast_if_result_small(rule_index), "token")
        .filter(F.forall("tokens", lambda token: F.array_contains("own", token)))
        .groupBy("url")
        .agg(
            F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("best")
        )
        .select("url", "best.tokens", "best.confidence", "best.verdict")
    )


def classify_urls(pages: DataFrame, url_list: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``host``, ``path``, ``verdict`` and matching rule for each ``(page_id, url)`` row.

    The curated list takes precedence, with the matching entry reported in ``rule``. Mined rules apply next
    and are reported in ``mined_rule`` and ``confidence``. Unmatched, null and malformed URLs are allowed.
    Duplicate rows get the same verdict, and other input columns are ignored.
    """
    pages = pages.select("page_id", "url")
    list_matches = match_url_list(pages, url_list).withColumnRenamed(
        "verdict", "listed_verdict"
    )
    joined = skew_safe_join(
        skew_safe_join(pages, list_matches, ["url"]), match_rules(pages, rules), ["url"]
    )
    is_unlisted = F.isnull("rule")
    return joined.select(
        "page_id",
        host(F.col("url")).alias("host"),
        path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("listed_verdict", "verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(is_unlisted, F.array_join(F.sort_array("tokens"), " ")).alias(
            "mined_rule"
        ),
        F.when(is_unlisted, F.col("confidence")).alias("confidence"),
    )
