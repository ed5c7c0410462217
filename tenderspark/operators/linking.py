"""Link stored notices: match awards to tenders, build procurement chains and group duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark import codes
from tenderspark.functions.identity import extract_portal
from tenderspark.functions.text import cleaned
from tenderspark.operators.graph import connected_components, find_roots
from tenderspark.operators.joins import first_per_key, skew_safe_join
from tenderspark.sources.tables import NoticeTables

# Notices are duplicates if they match on all columns of any one of these keys.
DUPLICATE_KEYS = (["identifier"], ["script_name", "notice_no", "notice_type"])


def with_related_notice(
    notices_df: DataFrame, candidates_df: DataFrame, *columns: str
) -> DataFrame:
    """Add a ``related`` struct with the ``posting_id`` and ``columns`` of the candidate matching ``related_tender_id``.

    Notice numbers are matched within the same portal. Ties are broken by the lowest ``posting_id`` (earliest stored).
    """
    join_keys = ["portal", "number"]
    keyed_candidates_df = candidates_df.select(
        extract_portal("script_name").alias("portal"),
        cleaned("notice_no").alias("number"),
        F.struct("posting_id", *columns).alias("related"),
    )
    lookup_df = first_per_key(
        keyed_candidates_df.dropna(subset=join_keys), join_keys, ["related.posting_id"]
    )
    keyed_notices_df = notices_df.withColumns(
        {
            "portal": extract_portal("script_name"),
            "number": cleaned("related_tender_id"),
        }
    )
    return skew_safe_join(keyed_notices_df, lookup_df, join_keys).drop(*join_keys)


def link_awards_to_tenders(tables: NoticeTables) -> DataFrame:
    """Return each award notice's related tender, days to award, budget, winner count and total awarded value."""
    awards_df = tables.tender.filter(f"notice_type = {codes.AWARD}")
    tenders_df = tables.tender.filter(f"notice_type = {codes.TENDER}")
    award_totals_df = (
        tables.award_details.drop("posting_id")
        .join(tables.lot_details.select("lot_id", "posting_id"), "lot_id")
        .groupBy("posting_id")
        .agg(
            F.count_distinct(cleaned("bidder_name")).alias("winners"),
            F.sum("netawardvaluelc").alias("awarded_value"),
        )
    )
    return (
        with_related_notice(awards_df, tenders_df, "publish_date", "netbudgetlc")
        .join(award_totals_df, "posting_id", "left")
        .selectExpr(
            "posting_id",
            "related.posting_id AS tender_posting_id",
            "datediff(CAST(publish_date AS DATE), CAST(related.publish_date AS DATE)) AS days_to_award",
            "related.netbudgetlc AS budget",
            "CAST(coalesce(winners, 0) AS INT) AS winners",
            "awarded_value",
        )
    )


def build_notice_chains(tender_df: DataFrame) -> DataFrame:
    """Return each notice's parent, root and depth in its procurement chain, plus the chain's size and latest notice.

    A parent is always stored before its child, which rules out cycles.
    """
    parents_df = (
        with_related_notice(
            tender_df.filter("related_tender_id IS NOT NULL"), tender_df
        )
        .filter("related.posting_id < posting_id")
        .selectExpr("posting_id AS node", "related.posting_id AS parent")
    )
    descendants_df = find_roots(parents_df).selectExpr(
        "node AS posting_id", "parent AS parent_id", "root AS root_id", "depth"
    )
    chain_stats_df = descendants_df.groupBy("root_id").agg(
        F.expr("count(*) + 1 AS size"), F.max("posting_id").alias("latest")
    )
    notices_df = tender_df.select("posting_id").join(
        descendants_df, "posting_id", "left"
    )
    with_root_df = notices_df.withColumn("root_id", F.coalesce("root_id", "posting_id"))
    return skew_safe_join(with_root_df, chain_stats_df, ["root_id"]).selectExpr(
        "posting_id",
        "parent_id",
        "root_id",
        "CAST(coalesce(depth, 0) AS INT) AS depth",
        "coalesce(size, 1) AS family_size",
        "coalesce(latest, posting_id) AS latest_id",
    )


def build_notice_duplicate_edges(tender_df: DataFrame) -> DataFrame:
    """Build the edges ``(a, b)`` that connect duplicate notices.

    Each duplicate is linked only to the lowest ID for its key, so n duplicates produce n edges. A notice
    is also linked to the notice whose URL it references, unless several notices share that URL.
    """
    text_cols = (
        "identifier",
        "script_name",
        "notice_no",
        "notice_url",
        "additional_tender_url",
    )
    notices_df = tender_df.withColumns(
        {name: cleaned(name) for name in text_cols}
    ).withColumnRenamed("posting_id", "a")

    def build_edges(
        target_df: DataFrame,
        source_df: DataFrame,
        join_keys: list[str],
        count_filter: str,
    ) -> DataFrame:
        min_ids_df = (
            target_df.dropna(subset=join_keys)
            .groupBy(*join_keys)
            .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        )
        return skew_safe_join(
            source_df.dropna(subset=join_keys),
            min_ids_df.filter(count_filter),
            join_keys,
            "inner",
        ).select("a", "b")

    edges_df = build_edges(
        notices_df,
        notices_df.selectExpr("a", "additional_tender_url notice_url"),
        ["notice_url"],
        "holders = 1",
    )
    for join_keys in DUPLICATE_KEYS:
        edges_df = edges_df.union(
            build_edges(notices_df, notices_df, join_keys, "holders > 1")
        )
    return edges_df


def find_duplicate_groups(tender_df: DataFrame) -> DataFrame:
    """Return each notice's duplicate ``group_id`` (the lowest member ID), ``group_size`` and ``is_latest`` flag."""
    components_df = connected_components(build_notice_duplicate_edges(tender_df)).toDF(
        "posting_id", "group_id"
    )
    members_df = (
        tender_df.select("posting_id", "update_date")
        .join(components_df, "posting_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "posting_id"))
    )
    group_stats_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.expr("max(struct(update_date, posting_id)).posting_id AS latest_id"),
    )
    return skew_safe_join(
        members_df, group_stats_df.filter("group_size > 1"), ["group_id"]
    ).selectExpr(
        "posting_id",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(latest_id = posting_id, true) AS is_latest",
    )
