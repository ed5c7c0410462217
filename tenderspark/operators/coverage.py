"""Approximate coverage and capture delay per source. Aggregations shuffle fixed-size sketches, not raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.text import caseless
from tenderspark.operators.conform import union_sources
from tenderspark.sources.tables import NoticeTables

# 2^14 HLL registers give a standard error of 0.8%, and small counts are nearly exact.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_source_coverage(tables: NoticeTables) -> DataFrame:
    """Count published notices and estimate their distinct notices, buyers and winners, per source and overall."""
    notices = tables.tender.filter("is_published AND script_name IS NOT NULL")
    party_names = union_sources(
        tables.customer_details.select(
            "posting_id", caseless("org_name").alias("distinct_buyers")
        ),
        tables.award_details.select(
            "posting_id", caseless("bidder_name").alias("distinct_winners")
        ),
    )
    measure_inputs = union_sources(
        notices.select(
            "script_name",
            F.lit(1).alias("stored"),
            caseless("identifier").alias("distinct_notices"),
        ),
        party_names.join(notices.select("posting_id", "script_name"), "posting_id"),
    )
    measures = ("distinct_notices", "distinct_buyers", "distinct_winners")
    sketches = measure_inputs.groupBy("script_name").agg(
        F.count("stored").alias("stored"),
        *(F.hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in measures),
    )
    overall = sketches.agg(
        F.lit("").alias("script_name"),
        F.zeroifnull(F.sum("stored")).alias("stored"),
        *(F.hll_union_agg(name, True).alias(name) for name in measures),
    )
    estimates = [
        f"coalesce(hll_sketch_estimate({name}), 0) AS {name}" for name in measures
    ]
    return sketches.selectExpr(
        "'source' AS scope", "script_name", "stored", *estimates
    ).union(overall.selectExpr("'all' AS scope", "script_name", "stored", *estimates))


def compute_capture_delay(tender: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of publication-to-capture delay per source, in seconds."""
    delays = tender.selectExpr(
        "script_name",
        "double(CAST(crawled_at - publish_date AS DECIMAL(20, 6))) AS delay",
    )
    return (
        delays.dropna()
        .groupBy("script_name")
        .agg(
            F.count("*").alias("notices"),
            F.percentile_approx(
                "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "script_name",
            "notices",
            *(f"quantiles[{index}] {name}" for index, name in enumerate(QUANTILES)),
        )
    )
