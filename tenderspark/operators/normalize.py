"""Normalise scraped text from any source into nested notices, driven only by profiles and lookups."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tenderspark import schemas
from tenderspark.functions.arrays import compact_array, struct_of
from tenderspark.functions.attachments import parse_attachment_metadata
from tenderspark.functions.dates import truncate_to_day
from tenderspark.functions.text import cleaned, join_with_commas
from tenderspark.operators import amounts, classify, dates, fields
from tenderspark.operators.conform import as_notices, union_sources
from tenderspark.operators.cpv import codes_in
from tenderspark.operators.crawl_runs import add_identifier
from tenderspark.operators.lookups import Lookups
from tenderspark.operators.translate import translate_columns

Step = Callable[[DataFrame], DataFrame]

# Metadata columns added to each normalised notice.
ORIGIN = schemas.record(
    (schemas.BIGINT, "row_id"), (ArrayType(schemas.STRING), "field_errors")
)

# Fields that are reported as errors when their source text cannot be parsed.
CHECKED_FIELDS = {
    "publish_date": "published_text",
    "notice_deadline": "deadline_text",
    "opening_date": "opening_text",
    "notice_url": "link",
    "amount": "amount_text",
    "quantity": "quantity_text",
}

BUYER_MARKERS = tuple(
    rule for rule in fields.LISTING_MARKERS if rule.column == "contact_text"
)


def normalize_source(
    df: DataFrame, lookups: Lookups, extra_steps: Mapping[str, Step] | None = None
) -> DataFrame:
    """Build one nested notice per row using its source profile. Unparseable fields are null and listed in ``field_errors``.

    ``extra_steps`` maps a source name to a custom transform for logic that a profile cannot express.
    The output schema is the same regardless of which columns the transforms add or drop.
    """
    notices = as_notices(_to_nested_notices(_parse_fields(df, lookups)), ORIGIN)
    if not extra_steps:
        return notices
    source = F.col("script_name")
    transformed = [
        as_notices(step(notices.filter(source == name)), ORIGIN)
        for name, step in extra_steps.items()
    ]
    return union_sources(notices.filter(~source.isin(*extra_steps)), *transformed)


def build_scraped_text() -> Column:
    """Build a notice body from a scraped row by joining its title and text columns with newlines."""
    return F.concat_ws(
        "\n",
        "title",
        *(name for name in schemas.LISTING_ROWS.names if name.endswith("_text"))
    )


def _parse_fields(df: DataFrame, lookups: Lookups) -> DataFrame:
    return (
        df.transform(classify.list_countries, lookups)
        .transform(classify.apply_source_defaults)
        .transform(classify.map_lookup_values, lookups)
        .transform(classify.classify_by_keywords, lookups)
        .transform(translate_columns, lookups, {"notice_title": "local_title"})
        .transform(dates.with_notice_dates, lookups)
        .transform(amounts.normalize_amounts, lookups)
        .transform(amounts.assign_budgets, lookups)
        .transform(amounts.normalize_quantities)
        .transform(fields.derive_urls)
        .transform(fields.extract_contacts)
        .transform(fields.extract_text_fields, BUYER_MARKERS)
        .transform(fields.split_lots)
        .transform(fields.extract_criteria)
        .transform(add_identifier)
    )


def _build_lot_struct(lot: Column) -> Column:
    award = struct_of(
        bidder_name=lot.bidder_name,
        award_date=truncate_to_day(lot.award_date),
        grossawardvaluelc=lot.award_value,
    )
    return struct_of(
        lot_number=lot.lot_number,
        lot_actual_number=lot.lot_actual_number,
        lot_title=lot.lot_title,
        lot_quantity=lot.lot_quantity,
        contract_type="contract_type",
        lot_is_canceled="is_canceled",
        lot_cpvs=F.array(),
        lot_criteria=F.array(),
        award_details=compact_array(F.when(F.isnotnull(lot.bidder_name), award)),
    )


def _to_nested_notices(df: DataFrame) -> DataFrame:
    buyer = F.expr(
        "struct(buyer_name AS org_name, profile.country AS org_country, main_language AS org_language,"
        " org_state, org_city, org_address, postal_code, org_email, org_phone, contact_person)"
    )
    return df.withColumns(
        {
            "field_errors": dates.find_unparsed_fields(CHECKED_FIELDS),
            "notice_text": build_scraped_text(),
            "tender_is_canceled": F.col("is_canceled"),
            "document_opening_time": F.col("opening_date").cast("date"),
            "document_type_description": cleaned("type_text"),
            "type_of_procedure_actual": cleaned("procedure_text"),
            "notice_contract_type": F.col("contract_type"),
            "category": cleaned("category"),
            "tender_quantity": cleaned("quantity_text"),
            "tender_quantity_uom": F.col("quantity_uom"),
            "cpv_at_source": join_with_commas(codes_in("cpv_text")),
            "cpvs": F.transform(
                codes_in("cpv_text"), lambda code: struct_of(cpv_code=code)
            ),
            "lot_details": F.transform("lots", _build_lot_struct),
            "customer_details": F.array(buyer),
            "attachments": parse_attachment_metadata("documents"),
            "tender_criteria": F.col("criteria").cast(
                schemas.NOTICE["tender_criteria"].dataType
            ),
            "custom_tags": F.transform(
                compact_array("company_id"),
                lambda tag: struct_of(tender_custom_tag_company_id=tag),
            ),
            "funding_agencies": F.transform(
                compact_array("funding_agency"),
                lambda code: struct_of(funding_agency=code),
            ),
            "performance_country": F.transform(
                F.array_compact("countries.country"),
                lambda code: struct_of(performance_country=code),
            ),
        }
    )
