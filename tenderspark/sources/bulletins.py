"""Parse JSON bulletins, each containing a list of tenders and a list of follow-ups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark import codes
from tenderspark.functions.arrays import count_entries, let, struct_of
from tenderspark.functions.dates import parse_leading_timestamp, truncate_to_day
from tenderspark.functions.lots import parse_bulletin_lots
from tenderspark.functions.numbers import parse_numeric_literal
from tenderspark.functions.text import (
    extract_before_marker,
    null_if_empty,
    extract_after_label,
    decode_utf8,
)
from tenderspark.functions.variants import parse_large_object, parse_json_strict
from tenderspark.operators.projection import explode_numbered, with_computed
from tenderspark.sources.json_files import allow_duplicate_json_keys

ITEM_LISTS = ("licitacoes", "acompanhamentos")
ITEM_SCHEMA = """struct<
    id: string, licitacao_id: string, objeto: string, edital: string,
    datahora_prazo: string, datahora_abertura: string, data_fonte: string,
    valor_estimado: string, observacao: string, item: string,
    orgao: struct<nome: string, endereco: string, cidade: string, codigo: string, telefone: array<string>>,
    documento: array<struct<url: string, filename: string>>
>"""
BULLETIN_SCHEMA = f"""struct<
    boletim: struct<datahora_fechamento: string>,
    licitacoes: array<{ITEM_SCHEMA}>,
    acompanhamentos: array<{ITEM_SCHEMA}>
>"""

LANGUAGE, CURRENCY, COUNTRY = "PT", "BRL", "BR"


def parse_bulletins(files: DataFrame) -> DataFrame:
    """Parse each file, regardless of size, into ``bulletin``, which is null only if the file is not a JSON object."""

    def parse(text: Column) -> Column:
        return F.coalesce(
            parse_json_strict(text, BULLETIN_SCHEMA), _parse_large_bulletin(text)
        )

    allow_duplicate_json_keys(files.sparkSession)
    return with_computed(files, bulletin=let(decode_utf8("content"), parse))


def _parse_large_bulletin(text: Column) -> Column:
    """Parse a bulletin too large for a variant. Items are extracted as strings first to isolate parse failures."""

    def parse_item(item: Column) -> Column:
        return parse_large_object(item, ITEM_SCHEMA)

    def parse_item_lists(raw_bulletin: Column) -> Column:
        items = {
            name: F.transform(raw_bulletin[name], parse_item) for name in ITEM_LISTS
        }
        return F.when(
            F.isnotnull(raw_bulletin),
            struct_of(boletim=raw_bulletin["boletim"], **items),
        )

    return let(
        parse_large_object(text, BULLETIN_SCHEMA.replace(ITEM_SCHEMA, "string")),
        parse_item_lists,
    )


def flatten_bulletins(bulletins: DataFrame) -> DataFrame:
    """Explode parsed bulletins into one notice per item, with its ``list_name`` and ``position``.

    An item that references an earlier tender is that tender's award. All other items are tenders
    and use the bulletin's closing time as their publish date.
    """
    stack_args = ", ".join(f"'{name}', bulletin.{name}" for name in ITEM_LISTS)
    item_lists = bulletins.selectExpr(
        "file_id",
        "bulletin.boletim.datahora_fechamento AS closed_at",
        f"stack({len(ITEM_LISTS)}, {stack_args}) AS (list_name, entries)",
    )
    items = explode_numbered(
        item_lists, ["file_id", "closed_at", "list_name"], F.col("entries"), "entry"
    )
    phones = F.when(
        count_entries("orgao.telefone") > 0, F.array_join("orgao.telefone", ",")
    )
    return (
        items.filter("entry IS NOT NULL")
        .select(
            "file_id",
            "closed_at",
            "list_name",
            "position",
            "entry.*",
            F.to_json("entry").alias("notice_text"),
        )
        .withColumns(
            {
                "notice_type": F.nvl2(
                    "licitacao_id", F.lit(codes.AWARD), F.lit(codes.TENDER)
                ).cast("bigint"),
                "notice_no": F.col("id"),
                "related_tender_id": F.coalesce("licitacao_id", "edital"),
                "local_title": extract_before_marker("objeto", "https", "www"),
                "publish_date": F.nvl2(
                    "licitacao_id",
                    truncate_to_day(parse_leading_timestamp("data_fonte")),
                    parse_leading_timestamp("closed_at"),
                ),
                "notice_deadline": parse_leading_timestamp(
                    F.coalesce(null_if_empty("datahora_prazo"), "datahora_abertura")
                ),
                "netbudgetlc": parse_numeric_literal("valor_estimado"),
                "buyer_name": F.col("orgao.nome"),
                "org_phone": F.coalesce(
                    phones, extract_after_label("observacao", "Telefone:")
                ),
                "org_email": extract_after_label("observacao", "E-mail:"),
                "lots": parse_bulletin_lots("item"),
            }
        )
    )


def nest_bulletin_notices(notices: DataFrame) -> DataFrame:
    """Add constant columns and the nested buyer, attachments and lots to bulletin notices."""

    def with_empty_arrays(lot: Column) -> Column:
        for name in ("lot_cpvs", "lot_criteria", "award_details"):
            lot = lot.withField(name, F.array())
        return lot

    buyer = struct_of(
        org_name="buyer_name",
        org_address="orgao.endereco",
        org_city="orgao.cidade",
        postal_code="orgao.codigo",
        org_phone="org_phone",
        org_email="org_email",
        org_country=F.lit(COUNTRY),
        org_language=F.lit(LANGUAGE),
    )
    return notices.withColumns(
        {
            "main_language": F.lit(LANGUAGE),
            "currency": F.lit(CURRENCY),
            "performance_country": F.array(
                struct_of(performance_country=F.lit(COUNTRY))
            ),
            "customer_details": F.array(buyer),
            "attachments": F.transform(
                F.array_compact("documento"),
                lambda doc: struct_of(file_name=doc.filename, external_url=doc.url),
            ),
            "lot_details": F.transform("lots", with_empty_arrays),
        }
    )
