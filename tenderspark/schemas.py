"""Explicit schemas for all tables and the nested notice. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def record(*groups: tuple[DataType, str]) -> StructType:
    """Build a struct from (data type, space-separated field names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in groups
            for name in names.split()
        ]
    )


def record_array(*groups: tuple[DataType, str]) -> ArrayType:
    return ArrayType(record(*groups))


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


def concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


def scalar_fields(schema: StructType) -> StructType:
    """Return the schema without its array fields."""
    return StructType(
        [field for field in schema if not isinstance(field.dataType, ArrayType)]
    )


TENDER = record(
    (BIGINT, "posting_id creator_id notice_type procurement_method"),
    (
        BOOLEAN,
        "is_published is_lot_default is_publish_assumed is_deadline_assumed tender_is_canceled",
    ),
    (
        TIMESTAMP,
        "update_date crawled_at publish_date dispatch_date notice_deadline tender_award_date",
    ),
    (
        TIMESTAMP,
        "tender_cancellation_date tender_contract_start_date tender_contract_end_date",
    ),
    (
        DATE,
        "document_opening_time document_purchase_start_time document_purchase_end_time pre_bid_meeting_date",
    ),
    (
        DOUBLE,
        "est_amount document_cost grossbudgeteuro grossbudgetlc netbudgeteuro netbudgetlc vat",
    ),
    (DOUBLE, "tender_min_quantity tender_max_quantity"),
    (
        STRING,
        "script_name notice_no related_tender_id identifier completed_steps notice_title local_title",
    ),
    (
        STRING,
        "notice_summary_english local_description notice_text notice_url additional_tender_url",
    ),
    (
        STRING,
        "additional_source_id additional_source_name main_language currency cpv_at_source",
    ),
    (
        STRING,
        "document_type_description type_of_procedure type_of_procedure_actual notice_contract_type",
    ),
    (
        STRING,
        "contract_type_actual contract_duration tender_contract_number tender_quantity tender_quantity_uom",
    ),
    (
        STRING,
        "category class_at_source class_codes_at_source class_title_at_source bidding_response_method",
    ),
    (
        STRING,
        "document_fee earnest_money_deposit eligibility project_name source_of_funds tender_id",
    ),
    (record_array((STRING, "cpv_code"), (BOOLEAN, "is_primary")), "cpvs"),
    (
        record_array(
            (
                STRING,
                "tender_custom_tag_description tender_custom_tag_value tender_custom_tag_company_id",
            )
        ),
        "custom_tags",
    ),
    (
        record_array(
            (STRING, "tender_criteria_title"),
            (BIGINT, "tender_criteria_weight"),
            (BOOLEAN, "tender_is_price_related"),
        ),
        "tender_criteria",
    ),
    (ArrayType(BIGINT), "funding_agencies"),
    (ArrayType(STRING), "performance_country performance_state"),
)

CUSTOMER_DETAILS = record(
    (BIGINT, "address_id posting_id org_id org_parent_id org_type"),
    (
        STRING,
        "org_name org_country org_state org_city org_address postal_code org_email org_phone org_fax",
    ),
    (
        STRING,
        "org_website org_language org_description contact_person customer_nuts customer_main_activity",
    ),
    (STRING, "type_of_authority_code"),
    (TIMESTAMP, "created_time"),
)

LOT_DETAILS = record(
    (STRING, "lot_id"),
    (BIGINT, "posting_id lot_number"),
    (
        STRING,
        "lot_actual_number lot_title lot_title_english lot_description lot_quantity_uom lot_nuts",
    ),
    (
        STRING,
        "lot_cpv_at_source contract_number contract_duration contract_type lot_contract_type_actual",
    ),
    (
        DOUBLE,
        "lot_grossbudget lot_grossbudget_lc lot_netbudget lot_netbudget_lc lot_vat",
    ),
    (DOUBLE, "lot_quantity lot_min_quantity lot_max_quantity"),
    (BOOLEAN, "lot_is_canceled"),
    (
        TIMESTAMP,
        "contract_start_date contract_end_date lot_award_date lot_cancellation_date",
    ),
    (record_array((STRING, "lot_cpv_code"), (BOOLEAN, "is_primary")), "lot_cpvs"),
    (
        record_array(
            (STRING, "lot_criteria_title"),
            (BIGINT, "lot_criteria_weight"),
            (BOOLEAN, "lot_is_price_related"),
        ),
        "lot_criteria",
    ),
)

AWARD_DETAILS = record(
    (STRING, "id lot_id"),
    (BIGINT, "posting_id"),
    (
        STRING,
        "bidder_name winner_group_name bidder_country address bid_recieved contract_duration notes",
    ),
    (
        DOUBLE,
        "grossawardvalueeuro grossawardvaluelc netawardvalueeuro netawardvaluelc award_quantity",
    ),
    (DOUBLE, "initial_estimated_value final_estimated_value"),
    (TIMESTAMP, "award_date"),
)

ATTACHMENTS = record(
    (STRING, "id"),
    (BIGINT, "posting_id"),
    (STRING, "file_name file_type file_description external_url"),
    (DOUBLE, "file_size"),
    (TIMESTAMP, "created_time"),
)

LISTING_ROWS = record(
    (BIGINT, "row_id run_id"),
    (STRING, "script_name"),
    (TIMESTAMP, "crawled_at"),
    (
        STRING,
        "notice_no title link buyer_name type_text procedure_text category country_text",
    ),
    (
        STRING,
        "published_text deadline_text deadline_time_text opening_text amount_text quantity_text",
    ),
    (
        STRING,
        "duration_number duration_unit contact_text cpv_text criteria_text lots_text",
    ),
    (ArrayType(STRING), "criteria_titles criteria_weights lot_refs award_blocks"),
    (record_array((STRING, "file_name size_text")), "documents"),
)

PORTAL_PAGES = record(
    (BIGINT, "page_id"),
    (STRING, "script_name kind url"),
    (TIMESTAMP, "fetched_at"),
    (STRING, "html"),
)

INBOX_FILES = record(
    (BIGINT, "file_id"),
    (STRING, "folder file_name"),
    (TIMESTAMP, "modified"),
    (BinaryType(), "content"),
)

TABLE_CELLS = record(
    (BIGINT, "doc_id"),
    (INT, "page_no row_no col_no"),
    (STRING, "cell_text"),
    (INT, "row_span col_span"),
    (BOOLEAN, "open_bottom"),
)

LOG_LINES = record(
    (BIGINT, "line_id"),
    (STRING, "script_name"),
    (DATE, "log_date"),
    (STRING, "line_text"),
)

APP_SOURCES = record(
    (BIGINT, "appsource_dataid"),
    (STRING, "internal_code"),
    (INT, "status instance_name"),
    (STRING, "scheduled_time region"),
    (BOOLEAN, "is_live"),
    (STRING, "country main_language currency buyer_name"),
    (BIGINT, "notice_type procurement_method"),
    (STRING, "base_url url_template decimal_mark calendar weight_rounding"),
    (DATE, "backfill_from"),
    (ArrayType(STRING), "date_formats cell_fields"),
)

LOOKUPS = record((BIGINT, "entry_id"), (STRING, "lookup_name lookup_key lookup_value"))

TABLES = {
    "tender": TENDER,
    "customer_details": CUSTOMER_DETAILS,
    "lot_details": LOT_DETAILS,
    "award_details": AWARD_DETAILS,
    "attachments": ATTACHMENTS,
    "listing_rows": LISTING_ROWS,
    "portal_pages": PORTAL_PAGES,
    "inbox_files": INBOX_FILES,
    "table_cells": TABLE_CELLS,
    "log_lines": LOG_LINES,
    "app_sources": APP_SOURCES,
    "lookups": LOOKUPS,
}

# Arrays that hold scalars in the tender table and single-field structs in a nested notice.
VALUE_LISTS = {
    "funding_agencies": "funding_agency",
    "performance_country": "performance_country",
    "performance_state": "performance_state",
}

NESTED_LOT = concat_schemas(
    LOT_DETAILS, record((ArrayType(AWARD_DETAILS), "award_details"))
)

# A notice with all child records nested. Used for capture, landing and the full export.
NOTICE = concat_schemas(
    scalar_fields(TENDER),
    record(
        (ArrayType(NESTED_LOT), "lot_details"),
        (ArrayType(CUSTOMER_DETAILS), "customer_details"),
        (ArrayType(ATTACHMENTS), "attachments"),
    ),
    select_fields(TENDER, "cpvs", "custom_tags", "tender_criteria"),
    record(
        *(
            (record_array((TENDER[name].dataType.elementType, key)), name)
            for name, key in VALUE_LISTS.items()
        )
    ),
)

# Lineage of a notice produced by the library: its source type and its position in a saved page or landed file.
PROVENANCE = record(
    (
        record(
            (TIMESTAMP, "received"),
            (BIGINT, "input_id"),
            (STRING, "origin list_name"),
            (INT, "position"),
        ),
        "provenance",
    )
)
