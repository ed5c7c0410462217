"""Build the XML export: one ``Notice`` element per notice, with repeated elements for child records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderspark import codes, schemas
from tenderspark.documents.feed import KEEP_NULLS_OPTIONS, LOT_KEYS, with_lot_entry
from tenderspark.documents.summary import FORMAT_EXPRS_BY_TYPE, build_summary
from tenderspark.functions.arrays import first_entry, map_code
from tenderspark.functions.text import cleaned
from tenderspark.operators.nesting import nest_children
from tenderspark.operators.publishing import select_with_children
from tenderspark.sources.tables import NoticeTables

# Element names at each nesting level, in document order. Most match their source column name.
NOTICE_ELEMENTS = """
    notice_id notice_no notice_title main_language performance_country city notice_type procurement_method
    est_amount currency qualification notice_deadline publish_date notice_source document_fee completed_steps
    official_text external_url notice_summary
    notice_documents notice_fundings award_informations notice_cpv_mapping lot_details notice_contacts
""".split()
DOCUMENT_ELEMENTS = "id file_size file_type file_name file_description external_url created_time".split()
AWARD_ELEMENTS = """
    bidder_name address initial_estimated_value final_estimated_value bid_received contract_duration award_date
""".split()
CONTACT_ELEMENTS = """
    org_type org_name org_description org_language org_parent_id first_name address city state postal_code
    country phone fax email website
""".split()

# Mappings from element name to source column, where the two differ.
NOTICE_COLUMNS = {
    "notice_id": "posting_id",
    "qualification": "eligibility",
    "notice_source": "script_name",
    "official_text": "notice_text",
    "external_url": "notice_url",
}
AWARD_COLUMNS = {"bid_received": "bid_recieved"}
CONTACT_COLUMNS = {"first_name": "contact_person"} | {
    name: f"org_{name}"
    for name in (
        "address",
        "city",
        "state",
        "country",
        "phone",
        "fax",
        "email",
        "website",
    )
}

# These characters are invalid in XML 1.0, even when escaped.
FORBIDDEN_CHARACTERS = "".join(
    rf"\x{{{code:X}}}"
    for code in (*range(32), 0xFFFE, 0xFFFF)
    if chr(code) not in "\t\n\r"
)
WRITE_OPTIONS = {
    "rowTag": "Notice",
    "nullValue": "",
    "indent": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def export_xml(tables: NoticeTables, tender: DataFrame) -> DataFrame:
    """Return the ``script_name``, ``posting_id`` and XML ``document`` for each notice in ``tender``.

    Nulls become empty elements. Lots are embedded as JSON in the customer feed format.
    """
    children = select_with_children(tables, tender)
    repeated_elements = {
        "notice_documents": (children.attachments, DOCUMENT_ELEMENTS, {}),
        "award_informations": (children.award_details, AWARD_ELEMENTS, AWARD_COLUMNS),
        "notice_contacts": (
            children.customer_details,
            CONTACT_ELEMENTS,
            CONTACT_COLUMNS,
        ),
    }
    notices = tender
    for name, (df, elements, column_mapping) in repeated_elements.items():
        notices = nest_children(
            notices,
            df,
            ["posting_id"],
            name,
            _build_element(df.schema, elements, column_mapping),
        )

    lot_mapping = LOT_KEYS | {"contractType": "lot_contract_type_actual"}
    lots = with_lot_entry(
        children.lot_details,
        children.award_details,
        ["lot_id", "posting_id"],
        lot_mapping,
    )
    lot_cpvs_expr = f"coalesce(CAST(lot_cpvs AS {schemas.TENDER['cpvs'].dataType.simpleString()}), array())"
    notices = nest_children(
        notices,
        lots,
        ["posting_id"],
        "lots",
        F.expr(f"struct(entry, {lot_cpvs_expr} AS cpvs)"),
    )

    cpv_expr = f"struct(posting_id AS notice_id, {_sanitize_xml_text('each.cpv_code')} AS cpv_code, each.is_primary)"
    notices = notices.withColumns(
        {
            "notice_title": cleaned("notice_title"),
            "performance_country": cleaned(first_entry("performance_country")),
            "city": cleaned(first_entry("performance_state")),
            "notice_type": map_code(
                "notice_type", codes.NOTICE_TYPE_LABELS, codes.NOTICE_TYPE_LABELS[0]
            ),
            "procurement_method": map_code("procurement_method", codes.METHOD_LABELS),
            "notice_summary": build_summary(),
            "notice_fundings": F.expr(
                "transform(coalesce(funding_agencies, array()), x -> struct(x funding_agency))"
            ),
            "notice_cpv_mapping": F.expr(
                f"transform(coalesce(cpvs, array()) || flatten(lots.cpvs), each -> {cpv_expr})"
            ),
            "lot_details": F.to_json("lots.entry", KEEP_NULLS_OPTIONS),
        }
    )
    document = F.to_xml(
        _build_element(notices.schema, NOTICE_ELEMENTS, NOTICE_COLUMNS), WRITE_OPTIONS
    )
    return notices.select("script_name", "posting_id", document.alias("document"))


def _sanitize_xml_text(expr: str) -> str:
    return f"regexp_replace({expr}, r'[{FORBIDDEN_CHARACTERS}]', '')"


def _build_element(
    schema: StructType, children: list[str], column_mapping: Mapping[str, str]
) -> Column:
    def render(column: str) -> str:
        data_type = schema[column].dataType
        if data_type == schemas.DOUBLE:
            return FORMAT_EXPRS_BY_TYPE[data_type].format(column)
        return _sanitize_xml_text(column) if data_type == schemas.STRING else column

    return F.expr(
        f"struct({', '.join(f'{render(column_mapping.get(name, name))} AS {name}' for name in children)})"
    )
