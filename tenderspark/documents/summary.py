"""Build the XML export's summary string, which holds the fields that have no dedicated element."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark import schemas

# Summary columns, in the order the downstream system expects.
SUMMARY_COLUMNS = """
    notice_summary_english crawled_at additional_source_name additional_source_id additional_tender_url
    dispatch_date local_title grossbudgeteuro netbudgeteuro grossbudgetlc netbudgetlc vat
    document_type_description type_of_procedure type_of_procedure_actual identifier contract_duration
    project_name document_cost earnest_money_deposit document_purchase_start_time document_purchase_end_time
    pre_bid_meeting_date document_opening_time notice_contract_type source_of_funds class_at_source
    class_codes_at_source class_title_at_source bidding_response_method category tender_cancellation_date
    tender_contract_end_date tender_contract_start_date tender_contract_number tender_is_canceled
    tender_award_date tender_min_quantity tender_max_quantity tender_quantity_uom
""".split()

# The downstream system expects a space before the colon in this label.
LABEL_OVERRIDES = {"crawled_at": "crawled_at "}

# SQL formatting templates by data type. Numbers use at most six decimal places and no scientific notation.
FORMAT_EXPRS_BY_TYPE = {
    schemas.BOOLEAN: "CASE {0} WHEN true THEN 't' WHEN false THEN 'f' END",
    schemas.TIMESTAMP: "substring_index(CAST({0} AS STRING), '.', 1)",
    schemas.DOUBLE: "regexp_replace(format_number({0}, '0.######'), '^-0$', '0')",
}


def build_summary() -> Column:
    """Concatenate a stored notice's ``label: value`` pairs. Nulls render as a label with an empty value."""

    def format_pair(name: str) -> str:
        value_expr = FORMAT_EXPRS_BY_TYPE.get(
            schemas.TENDER[name].dataType, "CAST({0} AS STRING)"
        ).format(name)
        return (
            f"concat('{LABEL_OVERRIDES.get(name, name)}: ', coalesce({value_expr}, ''))"
        )

    return F.expr(f"concat_ws(' ', {', '.join(map(format_pair, SUMMARY_COLUMNS))})")
