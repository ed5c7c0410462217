"""Build the customer feed: one nested camelCase document per notice and buyer country."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tenderspark import codes, schemas
from tenderspark.functions.arrays import map_code
from tenderspark.functions.numbers import GROUPED_NUMBER_PATTERN, parse_grouped_number
from tenderspark.functions.text import first_match
from tenderspark.operators.joins import broadcast_if_files_small
from tenderspark.operators.nesting import nest_children
from tenderspark.operators.profiles import get_live_sources
from tenderspark.operators.publishing import (
    IS_COMPLETE,
    IS_COMPLETE_ATTACHMENT,
    select_without_orphans,
    select_exportable,
)
from tenderspark.sources.tables import NoticeTables

# Mappings from feed key to source column, one per nesting level of the document.
NOTICE_KEYS = {
    "additionalSourceId": "additional_source_id",
    "additionalSourceName": "additional_source_name",
    "additionalTenderURL": "additional_tender_url",
    "cancellationDate": "tender_cancellation_date",
    "contractDuration": "contract_duration",
    "contractEndDate": "tender_contract_end_date",
    "contractNumber": "tender_contract_number",
    "contractStartDate": "tender_contract_start_date",
    "contractType": "contract_type_actual",
    "crawledAt": "crawled_at",
    "currency": "currency",
    "description": "notice_summary_english",
    "dispatchDate": "dispatch_date",
    "documentTypeDescription": "document_type_description",
    "grossBudgetEuro": "grossbudgeteuro",
    "grossBudgetLC": "grossbudgetlc",
    "htmlBody": "notice_text",
    "isCanceled": "tender_is_canceled",
    "language": "main_language",
    "localDescription": "local_description",
    "localTitle": "local_title",
    "lotAwardDate": "tender_award_date",
    "maxQuantity": "tender_max_quantity",
    "minQuantity": "tender_min_quantity",
    "netBudgetEuro": "netbudgeteuro",
    "netBudgetLC": "netbudgetlc",
    "publicationDate": "publish_date",
    "quantityUOM": "tender_quantity_uom",
    "relatedTenderId": "related_tender_id",
    "sourceName": "script_name",
    "submissionDeadline": "notice_deadline",
    "tenderCPVCodes": "cpv_at_source",
    "tenderURL": "notice_url",
    "title": "notice_title",
    "typeOfProcedure": "type_of_procedure",
    "typeOfProcedureActual": "type_of_procedure_actual",
    "vat": "vat",
}
BUYER_KEYS = {
    "city": "org_city",
    "country": "org_country",
    "email": "org_email",
    "mainActivity": "customer_main_activity",
    "name": "org_name",
    "nuts": "customer_nuts",
    "phone": "org_phone",
    "postalCode": "postal_code",
    "street": "org_address",
    "typeOfAuthorityCode": "type_of_authority_code",
}
ATTACHMENT_KEYS = {
    "description": "file_description",
    "size": "file_size",
    "url": "external_url",
}
TAG_KEYS = {
    "description": "tender_custom_tag_description",
    "value": "tender_custom_tag_value",
    "companyId": "tender_custom_tag_company_id",
}
CRITERION_KEYS = {
    "title": "tender_criteria_title",
    "weight": "tender_criteria_weight",
    "isPriceRelated": "tender_is_price_related",
}
LOT_KEYS = {
    "actualNumber": "lot_actual_number",
    "awardCriteria": "criteria",
    "awardDetails": "awards",
    "cancellationDate": "lot_cancellation_date",
    "contractDuration": "contract_duration",
    "contractEndDate": "contract_end_date",
    "contractNumber": "contract_number",
    "contractStartDate": "contract_start_date",
    "contractType": "contract_type",
    "description": "lot_description",
    "grossBudgetEuro": "lot_grossbudget",
    "grossBudgetLC": "lot_grossbudget_lc",
    "isCanceled": "lot_is_canceled",
    "lotAwardDate": "lot_award_date",
    "lotCPVCodes": "lot_cpv_at_source",
    "lotNuts": "lot_nuts",
    "maxQuantity": "lot_max_quantity",
    "minQuantity": "lot_min_quantity",
    "netBudgetEuro": "lot_netbudget",
    "netBudgetLC": "lot_netbudget_lc",
    "number": "lot_number",
    "quantity": "lot_quantity",
    "quantityUOM": "lot_quantity_uom",
    "title": "lot_title",
    "vat": "lot_vat",
}
LOT_CRITERION_KEYS = {
    "title": "lot_criteria_title",
    "weight": "lot_criteria_weight",
    "isPriceRelated": "lot_is_price_related",
}
AWARD_KEYS = {
    "awardWinner": "bidder_name",
    "awardWinnerGroupName": "winner_group_name",
    "grossBudgetEuro": "grossawardvalueeuro",
    "netBudgetEuro": "netawardvalueeuro",
    "grossBudgetLC": "grossawardvaluelc",
    "netBudgetLC": "netawardvaluelc",
    "quantity": "award_quantity",
    "notes": "notes",
}

# Keys omitted from the top level when a document has lots, because they are set per lot.
PER_LOT_KEYS = (
    "quantity",
    "minQuantity",
    "maxQuantity",
    "quantityUOM",
    "contractNumber",
    "contractDuration",
    "contractStartDate",
    "contractEndDate",
    "isCanceled",
    "cancellationDate",
    "lotAwardDate",
    "contractType",
)

# Defaults that the legacy feed wrote in place of nulls, by data type.
DEFAULTS_BY_TYPE = {
    schemas.BIGINT: "0L",
    schemas.DOUBLE: "0D",
    schemas.BOOLEAN: "false",
}

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
DOCUMENT_SORT_COLUMNS = ("posting_id", "country", "copy")


def export_feed(
    tables: NoticeTables,
    profiles: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    compat: bool = False,
) -> DataFrame:
    """Build the feed of complete, exportable notices from live sources, last updated from ``start`` to ``end``."""
    return build_feed(
        select_without_orphans(
            tables, select_for_feed(tables.tender, profiles, start, end)
        ),
        profiles,
        compat,
    )


def select_for_feed(
    tender: DataFrame, profiles: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    eligible = select_exportable(tender, start, end).filter(
        f"notice_text IS NOT NULL AND {IS_COMPLETE}"
    )
    return eligible.join(
        broadcast_if_files_small(get_live_sources(profiles)), "script_name", "left_semi"
    )


def build_feed(
    tables: NoticeTables, profiles: DataFrame, compat: bool = False
) -> DataFrame:
    """Return one 47-column row per notice and distinct buyer country.

    ``lots`` is null if the notice has no lots or only a default lot.

    ``compat`` reproduces the legacy feed for customers who depend on it: null numbers and booleans
    default to zero and false, CPV codes and quantities are coerced through an integer, and each
    document is repeated once per performance country, numbered in an extra ``copy`` column.
    """
    if compat:
        tables = NoticeTables(*(fill_nulls_by_type(df) for _, df in tables.items()))
    attachments = tables.attachments.filter(IS_COMPLETE_ATTACHMENT)
    buyers = tables.customer_details
    decimal_marks = broadcast_if_files_small(
        profiles.select("script_name", "profile.decimal_mark")
    )
    notices = tables.tender.join(decimal_marks, "script_name", "left")
    notices = nest_children(
        notices, buyers, ["posting_id"], "customer", _build_struct(buyers, BUYER_KEYS)
    )
    notices = nest_children(
        notices,
        attachments,
        ["posting_id"],
        "attachments",
        _build_struct(attachments, ATTACHMENT_KEYS),
    )
    lots = with_lot_entry(tables.lot_details, tables.award_details, ["lot_id"])
    notices = explode_buyer_countries(
        nest_children(notices, lots, ["posting_id"], "lots", F.col("entry"))
    )

    derived_columns = {
        "awardCriteria": _build_struct_array("tender_criteria", CRITERION_KEYS),
        "customTags": _build_struct_array("custom_tags", TAG_KEYS),
        "documentType": map_code("notice_type", codes.FEED_DOCUMENT_TYPES, 0),
        "identifier": F.expr("CAST(posting_id AS STRING)"),
        "lots": F.expr("IF(is_lot_default OR size(lots) = 0, NULL, lots)"),
        "quantity": parse_grouped_number(
            first_match("tender_quantity", GROUPED_NUMBER_PATTERN, 0),
            F.col("decimal_mark"),
        ),
        "tenderId": F.expr(
            "concat_ws('_', script_name, nullif(notice_no, ''), posting_id)"
        ),
    }
    if compat:
        derived_columns |= {
            "copy": F.expr(
                "explode(sequence(1, greatest(array_size(performance_country), 1)))"
            ),
            "quantity": _parse_int(F.regexp_replace("tender_quantity", "[^0-9]", "")),
            "tenderCPVCodes": _parse_int("cpv_at_source").cast("string"),
        }
    exprs = _build_field_exprs(tables.tender.schema, NOTICE_KEYS)
    exprs |= {
        key: key for key in ("attachments", "country", "customer", *derived_columns)
    }
    return notices.withColumns(derived_columns).selectExpr(
        *(f"{exprs[key]} AS {key}" for key in sorted(exprs))
    )


def with_lot_entry(
    lots: DataFrame,
    awards: DataFrame,
    join_keys: Sequence[str],
    field_mapping: Mapping[str, str] = LOT_KEYS,
) -> DataFrame:
    """Add an ``entry`` struct: the lot in feed format, with its criteria and the awards matched on ``join_keys``."""
    nested = nest_children(
        lots, awards, join_keys, "awards", _build_struct(awards, AWARD_KEYS)
    )
    nested = nested.withColumn(
        "criteria", _build_struct_array("lot_criteria", LOT_CRITERION_KEYS)
    )
    return nested.withColumn("entry", _build_struct(nested, field_mapping)).selectExpr(
        *lots.columns, "entry"
    )


def explode_buyer_countries(notices: DataFrame) -> DataFrame:
    """Explode to one row per distinct ``country`` in ``customer``. A notice with no buyers gets a null country."""
    return notices.withColumn(
        "country", F.explode_outer(F.array_distinct("customer.country"))
    )


def fill_nulls_by_type(df: DataFrame) -> DataFrame:
    """Fill null numbers with zero and null booleans with false, including inside arrays of structs.

    Null strings and timestamps are left unchanged.
    """

    def fill_expr(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            fields = (
                f"{fill_expr(f'each.{f.name}', f.dataType)} AS {f.name}"
                for f in data_type.elementType
            )
            return f"transform({expr}, each -> struct({', '.join(fields)}))"
        return (
            f"coalesce({expr}, {DEFAULTS_BY_TYPE[data_type]})"
            if data_type in DEFAULTS_BY_TYPE
            else expr
        )

    return df.selectExpr(
        *(
            f"{fill_expr(field.name, field.dataType)} AS {field.name}"
            for field in df.schema
        )
    )


def feed_to_json(feed: DataFrame) -> DataFrame:
    """Serialize each feed row to a JSON ``document``: 47 keys without lots, 35 with lots. Null fields are kept."""

    def serialize(keys: Sequence[str]) -> Column:
        return F.to_json(F.expr(f"struct({', '.join(keys)})"), KEEP_NULLS_OPTIONS)

    all_keys = [key for key in feed.columns if key != "copy"]
    json_with_lots = serialize([key for key in all_keys if key not in PER_LOT_KEYS])
    return feed.withColumn(
        "document", F.nvl2("lots", json_with_lots, serialize(all_keys))
    ).selectExpr(
        "sourceName AS script_name",
        "CAST(identifier AS BIGINT) AS posting_id",
        "country",
        "copy" if "copy" in feed.columns else "1 AS copy",
        "document",
    )


def _build_field_exprs(
    schema: StructType, field_mapping: Mapping[str, str]
) -> dict[str, str]:
    """Return the SQL expression for each feed key, casting timestamps to strings."""
    return {
        key: (
            f"CAST({column} AS STRING)"
            if schema[column].dataType == schemas.TIMESTAMP
            else column
        )
        for key, column in field_mapping.items()
    }


def _build_struct(df: DataFrame, field_mapping: Mapping[str, str]) -> Column:
    return F.expr(
        f"struct({', '.join(f'{expr} AS {key}' for key, expr in _build_field_exprs(df.schema, field_mapping).items())})"
    )


def _build_struct_array(column: str, field_mapping: Mapping[str, str]) -> Column:
    fields = ", ".join(f"each.{field} AS {key}" for key, field in field_mapping.items())
    return F.expr(f"coalesce(transform({column}, each -> struct({fields})), array())")


def _parse_int(text: Column | str) -> Column:
    return first_match(text, r"\A([0-9]+)\z").try_cast("int")
