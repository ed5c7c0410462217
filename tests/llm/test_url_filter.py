import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tenderspark.llm import queries, sql, url_filter
from tenderspark.llm.url_filter import ALLOW, BLOCK, RuleMiningConfig
from tests.comparing import collect_as_dicts, assert_same_rows
from tests.llm.corpus import run_sql, uses_python_udf

WORDS = "free bets news shop cheap pills garden blog".split()
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://a.net",
    "http://a.net?x=/",
    "HTTP://WWW.ÉXAMPLE.Example.NET/en/x#y",
    "http://example.net/EN/",
    "http://badexample.com/de/",
    "http://example.com:80/de/",
    "http://a.org/fr/?next=http://b.net/",
    "http://a.org/fr/?next=http://b.net/",
    "http://" + "a." * 20_000 + "net/\n" + "b/" * 20_000,
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate synthetic (url, verdict) rows where blocking requires a word pair, never a single word."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        first, second, section = *rng.sample(WORDS, 2), rng.choice(WORDS)
        is_blocked = (
            {first, second} == {"free", "bets"}
            or "cheap" in (first, second)
            and section == "pills"
        )
        rows.append(
            (
                f"https://{first}-{second}.com/{section}/{rng.randrange(99)}",
                BLOCK if is_blocked else ALLOW,
            )
        )
    return rows


def make_url_list_df(spark, *entries):
    return spark.createDataFrame(
        list(entries), "host string, path string, verdict string"
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [*generate_labelled_urls(0, 3000), (None, BLOCK), ("http://a.b/", None)]
    return spark.createDataFrame(rows, "url string, verdict string")


@pytest.fixture(scope="module")
def rules(training):
    return url_filter.mine_rules(training)


def test_listed_rules_match_sql_reference(spark, sample_folder, tmp_path):
    edge_case_df = spark.createDataFrame(
        enumerate(EDGE_CASE_URLS, 10**6), "page_id long, url string"
    )
    pages_df = (
        queries.read_table(spark, sample_folder, "pages")
        .select("page_id", "url")
        .union(edge_case_df)
    )
    pages_df.withColumns(
        dict.fromkeys(("host", "rule", "tokens"), F.lit(1))
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.url_verdicts(spark, str(tmp_path))
    rows = collect_as_dicts(result_df)
    expected = run_sql(sql.LISTED_URL_RULES_SQL, str(tmp_path), "pages")
    assert_same_rows(rows, expected, ("verdict", "mined_rule", "confidence"))
    verdicts = {
        entry["host"] + entry["path"]: entry["verdict"] for entry in queries.LISTED_URLS
    }
    assert all(
        row["verdict"] == verdicts.get(row["rule"], ALLOW)
        for row in rows
        if not row["mined_rule"]
    )
    assert any(row["mined_rule"] for row in rows) and not uses_python_udf(result_df)


def assert_rules_match_brute_force(training, rules):
    config, counts = RuleMiningConfig(), Counter()
    for tokens, verdict in (
        training.dropna()
        .select(url_filter.tokenize_url(F.col("url")), "verdict")
        .collect()
    ):
        counts.update(
            (frozenset(itemset), verdict)
            for size in (1, 2, 3)
            for itemset in combinations(tokens, size)
        )
    candidate_rules = {
        (tokens, verdict): confidence
        for (tokens, verdict), count in counts.items()
        if count >= config.min_count
        and (confidence := count / (counts[tokens, ALLOW] + counts[tokens, BLOCK]))
        >= config.min_confidence
    }
    expected = {
        (tokens, verdict, counts[tokens, verdict])
        for (tokens, verdict), confidence in candidate_rules.items()
        if not any(
            other_tokens < tokens
            and other_verdict == verdict
            and other_confidence >= confidence
            for (
                other_tokens,
                other_verdict,
            ), other_confidence in candidate_rules.items()
        )
    }
    assert {
        (frozenset(row.tokens), row.verdict, row.support) for row in rules.collect()
    } == expected


def test_mined_rules_match_brute_force(training, rules):
    assert_rules_match_brute_force(training, rules)


def test_rule_mining_counts_all_tokens_of_long_urls(spark):
    rng = random.Random(2)
    words = [first + second for first in WORDS[:2] for second in WORDS]
    paths = [rng.sample(words, 11) for _ in range(600)]
    rows = [
        (
            "http://a.com/" + "/".join(segments),
            BLOCK if set(words[:3]) <= set(segments) else ALLOW,
        )
        for segments in paths
    ]
    training_df = spark.createDataFrame(rows, ["url", "verdict"])
    assert_rules_match_brute_force(training_df, url_filter.mine_rules(training_df))


def test_every_frequent_token_can_produce_a_rule(spark):
    words = ["".join(parts) for parts in product(WORDS, repeat=4)][:2100]
    rows = [
        ("http://a.com/" + "/".join(words[start : start + 7]), BLOCK)
        for start in range(0, len(words), 7)
    ]
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(rows * 10, ["url", "verdict"])
    )
    assert rules_df.count() == len(words)


def test_mined_rules_classify_held_out_urls_and_url_list_takes_precedence(spark, rules):
    held_out = [
        *generate_labelled_urls(1, 500),
        ("http://free-bets.org/x", ALLOW),
        ("http://news.edu/", BLOCK),
        (None, ALLOW),
    ]
    pages_df = spark.createDataFrame(
        [(None, *row) for row in held_out], "page_id long, url string, verdict string"
    )
    url_list_df = make_url_list_df(
        spark,
        ("org", "/", ALLOW),
        ("edu", "/", ALLOW),
        ("edu", "/", BLOCK),
        ("com", None, BLOCK),
    )
    actual = (
        url_filter.classify_urls(pages_df, url_list_df, rules)
        .selectExpr("host || path", "verdict")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        ((url or "://").split("://")[1], verdict) for url, verdict in held_out
    )


def test_duplicate_long_urls_produce_one_rule_per_token(spark):
    long_url = "http://a.com/" + "/".join(
        first + second for first in WORDS for second in WORDS
    )
    training_df = spark.createDataFrame(
        [(long_url, BLOCK)] * 50 + [("http://news.com/", ALLOW)] * 100,
        ["url", "verdict"],
    )
    block_rules = [
        ([f"path:{first}{second}"], BLOCK, 50, 1.0)
        for first in WORDS
        for second in WORDS
    ]
    assert sorted(url_filter.mine_rules(training_df).collect()) == sorted(
        [*block_rules, (["host:news"], ALLOW, 100, 1.0)]
    )


def test_empty_pages_and_labels(spark):
    empty_df = spark.createDataFrame([], "page_id long, url string, verdict string")
    assert (
        url_filter.classify_urls(
            empty_df, make_url_list_df(spark), url_filter.mine_rules(empty_df)
        ).collect()
        == []
    )
