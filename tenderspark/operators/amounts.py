"""Parse budgets and quantities from scraped rows. Input rows must include their source's ``profile`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderspark.functions.numbers import (
    GROUPED_NUMBER_PATTERN,
    extract_first_percentage,
    extract_max_amount,
    parse_numeric_literal,
    parse_grouped_number,
)
from tenderspark.functions.text import cleaned, first_match
from tenderspark.operators.lookups import LISTS, Lookups


def normalize_amounts(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``amount``: the parsed ``raw_amount`` times the ``factor`` of a magnitude word such as lakh or crore."""
    amount_columns = {
        "raw_amount": extract_max_amount("amount_text", F.col("profile.decimal_mark")),
        "factor": F.coalesce(
            parse_numeric_literal(lookups.first_rule("magnitude", "amount_text")),
            F.lit(1.0),
        ),
    }
    parsed = (
        lookups.with_lists(rows, "magnitude").withColumns(amount_columns).drop(LISTS)
    )
    return parsed.withColumn("amount", F.expr("raw_amount * factor"))


def assign_budgets(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Assign ``amount`` to the net or gross budget based on ``amount_text``, and add ``currency`` and ``vat``.

    The euro budget columns are populated only for amounts stated in euros. No exchange rate or tax is applied.
    """
    return (
        lookups.with_lists(rows, "currency", "net_wording")
        .withColumns(
            {
                "currency": F.coalesce(
                    lookups.first_rule("currency", "amount_text"), "profile.currency"
                ),
                "vat": extract_first_percentage("amount_text"),
                "_is_net": F.isnotnull(
                    lookups.first_rule("net_wording", "amount_text")
                ),
            }
        )
        .selectExpr(
            "*",
            "IF(_is_net, amount, NULL) AS netbudgetlc",
            "IF(NOT _is_net, amount, NULL) AS grossbudgetlc",
            "IF(currency = 'EUR' AND _is_net, amount, NULL) AS netbudgeteuro",
            "IF(currency = 'EUR' AND NOT _is_net, amount, NULL) AS grossbudgeteuro",
        )
        .drop("_is_net", LISTS)
    )


def normalize_quantities(rows: DataFrame) -> DataFrame:
    """Split ``quantity_text`` into ``quantity`` and ``quantity_uom``, and build ``contract_duration``."""
    quantity = parse_grouped_number(
        first_match("quantity_text", GROUPED_NUMBER_PATTERN, 0),
        F.col("profile.decimal_mark"),
    )
    unit = cleaned(
        F.regexp_extract("quantity_text", f"(?s){GROUPED_NUMBER_PATTERN}(.*)", 1)
    )
    duration = cleaned("duration_number")
    return rows.withColumn("quantity", quantity).withColumns(
        {
            "quantity_uom": F.when(F.isnotnull("quantity"), unit),
            "contract_duration": F.when(
                F.isnotnull(duration),
                F.concat_ws(" ", duration, cleaned("duration_unit")),
            ),
        }
    )
