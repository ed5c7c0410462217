"""Queries that parse scraped text into typed values, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderspark.functions.attachments import parse_attachment_metadata
from tenderspark.jobs.capturing import normalize_rows, normalize_with_cpvs
from tenderspark.operators import amounts, classify, cpv, dates, fields, translate
from tenderspark.operators.projection import explode_numbered, explode_structs
from tenderspark.sources.tables import Tables
from tenderspark.storage import scratch_folder


def normalize_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize scraped rows from all sources into canonical notices, with child record counts."""
    tables = Tables(spark, folder)
    notices = normalize_rows(
        tables.listing(),
        tables.profiles,
        tables.lookups,
        scratch_folder(spark, "normalized"),
    )
    return notices.selectExpr(
        "row_id",
        "script_name",
        "notice_no",
        "notice_url",
        "local_title",
        "main_language",
        "customer_details[0].org_name AS buyer_name",
        "notice_type",
        "notice_contract_type AS contract_type",
        "type_of_procedure",
        "publish_date",
        "notice_deadline",
        "currency",
        "netbudgetlc",
        "grossbudgetlc",
        "customer_details[0].org_email AS org_email",
        "cpvs.cpv_code AS cpvs",
        "performance_country.performance_country AS countries",
        "size(lot_details) AS lots",
        "size(tender_criteria) AS criteria",
        "size(attachments) AS attachments",
    )


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse dates using each source's formats and list the fields that failed to parse."""
    tables = Tables(spark, folder)
    errors = F.array_join(dates.find_unparsed_fields(dates.LISTING_DATES), ",")
    with_dates = dates.normalize_dates(tables.profiled_listing(), tables.lookups)
    return with_dates.select("row_id", *dates.LISTING_DATES, errors.alias("errors"))


def convert_hijri_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert dates to Gregorian for sources that use the Hijri calendar."""
    tables = Tables(spark, folder)
    hijri_rows = tables.profiled_listing().filter(dates.uses_hijri_calendar())
    return dates.convert_calendar(hijri_rows, tables.lookups).select(
        "row_id", *dates.HIJRI_DAYS
    )


def derive_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each row's deadline and its basis: an explicit date, an offset from publication or the opening date."""
    tables = Tables(spark, folder)
    with_dates = dates.normalize_dates(tables.profiled_listing(), tables.lookups)
    return dates.derive_deadlines(with_dates).select(
        "row_id", "notice_deadline", "basis"
    )


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's amount using its source's decimal separator and scale it by its magnitude word."""
    tables = Tables(spark, folder)
    with_amounts = amounts.normalize_amounts(tables.profiled_listing(), tables.lookups)
    return with_amounts.select("row_id", "raw_amount", "factor", "amount")


def assign_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each row's currency, net or gross budget, and VAT rate."""
    tables = Tables(spark, folder)
    with_amounts = amounts.normalize_amounts(tables.profiled_listing(), tables.lookups)
    return amounts.assign_budgets(with_amounts, tables.lookups).select(
        "row_id",
        "currency",
        "netbudgetlc",
        "grossbudgetlc",
        "netbudgeteuro",
        "grossbudgeteuro",
        "vat",
    )


def normalize_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's quantity, unit of measure and contract duration."""
    with_quantities = amounts.normalize_quantities(
        Tables(spark, folder).profiled_listing()
    )
    return with_quantities.select(
        "row_id", "quantity", "quantity_uom", "contract_duration"
    )


def extract_marked_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the contact person, city, postcode and title from each row using marker rules."""
    extracted = fields.extract_text_fields(Tables(spark, folder).listing())
    return extracted.select("row_id", *(rule.output for rule in fields.LISTING_MARKERS))


def extract_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the buyer's email address, phone number, postal address and company ID from each row."""
    buyers = fields.extract_contacts(Tables(spark, folder).listing())
    return buyers.select(
        "row_id", "org_email", "org_phone", "org_address", "company_id"
    )


def extract_cpv_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the CPV codes listed in each row."""
    return explode_numbered(
        Tables(spark, folder).listing(),
        ["row_id"],
        cpv.codes_in("cpv_text"),
        "cpv_code",
    )


def derive_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each row's notice URL and fill in missing notice numbers from it."""
    with_urls = fields.derive_urls(Tables(spark, folder).profiled_listing())
    return with_urls.select("row_id", "notice_url", "url_id", "notice_no")


def split_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Split each row's free text into lots with quantity, winner, award date and value."""
    lots = explode_structs(
        fields.split_lots(Tables(spark, folder).profiled_listing()), ["row_id"], "lots"
    )
    return lots.select(
        "row_id",
        "lot_number",
        "lot_actual_number",
        "lot_title",
        "lot_quantity",
        "bidder_name",
        "award_date",
        "award_value",
    )


def match_blocks_to_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Match each row's lots to the award text blocks that reference them."""
    return fields.match_blocks_to_lots(Tables(spark, folder).listing())


def extract_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each row's award criteria and their weights."""
    rows = fields.extract_criteria(Tables(spark, folder).profiled_listing())
    return explode_numbered(rows, ["row_id"], "criteria", "entry").select(
        "row_id", "position", "entry.*"
    )


def normalize_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the name, type and size in bytes of each listed attachment."""
    documents = explode_numbered(
        Tables(spark, folder).listing(),
        ["row_id"],
        parse_attachment_metadata("documents"),
        "entry",
    )
    return documents.select("row_id", "position", "entry.*")


def apply_source_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values with source defaults and flag imputed dates."""
    tables = Tables(spark, folder)
    with_dates = dates.derive_deadlines(
        dates.normalize_dates(tables.profiled_listing(), tables.lookups)
    )
    return classify.apply_source_defaults(
        dates.impute_missing_dates(with_dates)
    ).select(
        "row_id",
        *classify.PROFILE_DEFAULTS,
        "buyer_name",
        "local_title",
        "publish_date",
        "notice_deadline",
        "is_publish_assumed",
        "is_deadline_assumed",
    )


def classify_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Derive notice type, contract type, funder, method and cancellation from keywords, dropping non-notice rows."""
    tables = Tables(spark, folder)
    return classify.classify_by_keywords(
        tables.profiled_listing(), tables.lookups
    ).select(
        "row_id",
        "notice_type",
        "source_suffix",
        "contract_type",
        "funding_agency",
        "procurement_method",
        "is_canceled",
    )


def map_lookup_values(spark: SparkSession, folder: str) -> DataFrame:
    """Map each row's raw text to standard procedure, country and state values."""
    tables = Tables(spark, folder)
    mapped = classify.map_lookup_values(tables.profiled_listing(), tables.lookups)
    return mapped.select("row_id", "type_of_procedure", "country", "org_state")


def map_category_cpvs(spark: SparkSession, folder: str) -> DataFrame:
    """Map each row's category to CPV codes."""
    tables = Tables(spark, folder)
    mapped = cpv.map_cpv(tables.listing(), tables.lookups)
    codes = explode_numbered(mapped, ["row_id"], "category_cpvs", "cpv_code")
    return codes.select("row_id", "cpv_code", "position")


def assign_cpv_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Infer CPV codes from keywords in each row's title and category."""
    tables = Tables(spark, folder)
    return cpv.assign_cpv_from_title(tables.listing(), tables.lookups)


def enrich_notice_cpvs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each normalized notice's CPV codes and their origin: source data, category mapping or keyword match."""
    tables = Tables(spark, folder)
    notices = normalize_with_cpvs(
        tables.listing(),
        tables.profiles,
        tables.lookups,
        scratch_folder(spark, "enriched"),
    )
    return notices.selectExpr(
        "row_id",
        "script_name",
        "cpvs.cpv_code AS cpvs",
        "cpv_origins AS origins",
        "cpv_at_source",
        "class_at_source",
    )


def explode_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each scraped row into one row per delivery country."""
    tables = Tables(spark, folder)
    rows = classify.list_countries(tables.profiled_listing(), tables.lookups)
    return explode_numbered(rows, ["row_id"], "countries", "entry").select(
        "row_id", "position", "entry.*"
    )


def translate_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Translate each row's title and procedure into English where a stored translation exists."""
    tables = Tables(spark, folder)
    translated = translate.translate_columns(
        classify.apply_source_defaults(tables.profiled_listing()), tables.lookups
    )
    return translated.select(
        "row_id", "main_language", *translate.ENGLISH_FIELDS, "misses"
    )


def translation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct texts that still need translating."""
    tables = Tables(spark, folder)
    return translate.translation_backlog(
        classify.apply_source_defaults(tables.profiled_listing()), tables.lookups
    )
