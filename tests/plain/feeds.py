"""Reference implementations of the file feeds, using the standard library's XML, CSV and JSON parsers."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

from tenderspark.plans.sql import build_statement
from tests.comparing import run_sql
from tests.plain.basics import (
    clean_text,
    inbox,
    parse_leading_datetime,
    load_lookup,
    number,
    parse_number,
    extract_after_label,
)


def _read_xml_files(folder: str, dialect: str):
    for file in inbox(folder, "xml"):
        try:
            root = ElementTree.fromstring(file["content"].decode())
        except (ElementTree.ParseError, UnicodeDecodeError):
            root, detected_dialect = None, "failed"
        else:
            for element in root.iter():
                element.tag = element.tag.rpartition("}")[2]
            detected_dialect = (
                "legacy" if root.find(".//SubTypeCode") is None else "eforms"
            )
        if detected_dialect == dialect:
            yield file["file_id"], root


def _find_text(element, path: str, attribute: str | None = None) -> str | None:
    node = None if element is None else element.find(path)
    return (
        None
        if node is None
        else clean_text(node.get(attribute) if attribute else node.text)
    )


def _find_texts(element, path: str, attribute: str | None = None) -> list[str]:
    return [
        text
        for node in element.findall(path)
        if (text := _find_text(node, ".", attribute))
    ]


def _extract_measure(element, path: str, unit_attribute: str) -> str | None:
    parts = [_find_text(element, path), _find_text(element, path, unit_attribute)]
    return " ".join(parts) if all(parts) else None


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[0-9]+", text or "") else None


def _map_first_keyword(text: str | None, keyword_map: dict):
    return next(
        (value for keyword, value in keyword_map.items() if keyword in (text or "")),
        None,
    )


def _extract_eforms_contract_type(root) -> str | None:
    code = (_find_text(root, "ProcurementProject/ProcurementTypeCode") or "").lower()
    return _map_first_keyword(
        code, {"services": "Service", "supplies": "Supply", "works": "Works"}
    )


def eforms_notices(folder: str):
    lookup_language, lookup_procedure, lookup_country = (
        load_lookup(folder, name) for name in ("language", "procedure", "country")
    )
    subtypes_by_type = {
        16: range(38, 41),
        7: [*range(25, 38), "T02"],
        3: [*range(1, 10), "T01"],
    }
    type_by_subtype = {
        str(subtype): code
        for code, subtypes in subtypes_by_type.items()
        for subtype in subtypes
    }
    for file_id, root in _read_xml_files(folder, "eforms"):
        buyer = root.find(".//Company")
        period = root.find(".//TenderSubmissionDeadlinePeriod")
        end_date = _find_text(period, "EndDate")
        end_time = _find_text(period, "EndTime")
        yield {
            "file_id": file_id,
            "notice_type": type_by_subtype.get(_find_text(root, ".//SubTypeCode"), 4),
            "notice_no": _find_text(root, ".//NoticePublicationID"),
            "related_tender_id": _find_text(root, ".//GazetteID"),
            "publish_date": parse_leading_datetime(
                _find_text(root, ".//PublicationDate"), with_clock=False
            ),
            "notice_deadline": end_date
            and end_time
            and parse_leading_datetime(f"{end_date[:10]} {end_time}"),
            "local_title": _find_text(root, "ProcurementProject/Name"),
            "contract_type": _extract_eforms_contract_type(root),
            "cpv_at_source": ",".join(
                _find_texts(root, "ProcurementProject//ItemClassificationCode")
            )
            or None,
            "main_language": lookup_language(_find_text(root, "NoticeLanguageCode")),
            "type_of_procedure": lookup_procedure(_find_text(root, "ProcedureCode")),
            "buyer_name": _find_text(buyer, "PartyName/Name"),
            "buyer_city": _find_text(buyer, ".//CityName"),
            "buyer_email": _find_text(buyer, ".//ElectronicMail"),
            "buyer_country": lookup_country(_find_text(buyer, ".//IdentificationCode")),
        }


def eforms_lots(folder: str):
    for file_id, root in _read_xml_files(folder, "eforms"):
        for lot_number, lot in enumerate(root.findall("ProcurementProjectLot"), 1):
            yield {
                "file_id": file_id,
                "lot_number": lot_number,
                "lot_actual_number": _find_text(lot, "ID"),
                "lot_title": _find_text(lot, "ProcurementProject/Name"),
                "lot_description": _find_text(lot, "ProcurementProject/Description"),
                "contract_duration": _extract_measure(
                    lot, ".//DurationMeasure", "unitCode"
                ),
                "contract_type": _extract_eforms_contract_type(root),
                "cpv_codes": _find_texts(lot, ".//ItemClassificationCode"),
                "criteria": [
                    {
                        "title": _find_text(criterion, "AwardingCriterionTypeCode"),
                        "weight": _parse_int(
                            (_find_text(criterion, "ParameterNumeric") or "").split(
                                "."
                            )[0]
                        ),
                    }
                    for criterion in lot.iter("SubordinateAwardingCriterion")
                ],
            }


def resolve_winners(folder: str):
    def find_all_by_id(root, path: str, id_path: str, target_id: str | None) -> list:
        return [
            element
            for element in root.findall(path)
            if target_id and _find_text(element, id_path) == target_id
        ]

    return [
        {
            "file_id": file_id,
            "lot_number": lot_number,
            "bid_id": _find_text(bid, "ID"),
            "company_id": company_id,
            "bidder_name": _find_text(company, "PartyName/Name"),
        }
        for file_id, root in _read_xml_files(folder, "eforms")
        for lot_number, lot in enumerate(root.findall("ProcurementProjectLot"), 1)
        for bid in find_all_by_id(
            root, ".//LotTender", "TenderLot/ID", _find_text(lot, "ID")
        )
        for party in find_all_by_id(
            root,
            ".//NoticeResult/TenderingParty",
            "ID",
            _find_text(bid, "TenderingParty/ID"),
        )
        for company_id in _find_texts(party, "Tenderer/ID")
        for company in find_all_by_id(
            root, ".//Company", "PartyIdentification/ID", company_id
        )
    ]


def legacy_xml_notices(folder: str):
    lookup_notice_type = load_lookup(folder, "legacy_type")
    contract_types = {"Services": "Service", "Supplies": "Supply", "Works": "Works"}
    for file_id, root in _read_xml_files(folder, "legacy"):
        tags = {element.tag for element in root.iter()}
        country = _find_text(root, ".//ISO_COUNTRY", "VALUE")
        yield {
            "file_id": file_id,
            "notice_type": int(
                lookup_notice_type(_find_text(root, ".//TD_DOCUMENT_TYPE")) or 4
            ),
            "notice_no": _find_text(root, ".//RECEPTION_ID"),
            "related_tender_id": _find_text(root, ".//NO_DOC_OJS"),
            "publish_date": parse_leading_datetime(
                _find_text(root, ".//DATE_PUB"), with_clock=False
            ),
            "notice_deadline": parse_leading_datetime(
                _find_text(root, ".//DT_DATE_FOR_SUBMISSION"), with_clock=False
            ),
            "local_title": _find_text(root, ".//OBJECT_CONTRACT/TITLE"),
            "contract_type": _map_first_keyword(
                _find_text(root, ".//NC_CONTRACT_NATURE"), contract_types
            ),
            "main_language": _find_text(root, ".//LG_ORIG"),
            "country": "GB" if country == "UK" else country,
            "buyer_name": _find_text(root, ".//ADDRESS_CONTRACTING_BODY/OFFICIALNAME"),
            "cpv_codes": _find_texts(root, ".//ORIGINAL_CPV", "CODE"),
            "est_amount": number(
                re.sub("[^0-9.]", "", _find_text(root, ".//VALUE") or "")
            ),
            "currency": _find_text(root, ".//VALUE", "CURRENCY"),
            "funding_agency": (
                7314301
                if "EU_PROGR_RELATED" in tags and "NO_EU_PROGR_RELATED" not in tags
                else None
            ),
            "is_lot_default": "LOT_DIVISION" not in tags,
        }


def _parse_legacy_lot(part) -> dict:
    criteria = [
        (_find_text(node, "AC_CRITERION"), node, False)
        for node in part.findall("AC_QUALITY")
    ]
    criteria += [("Price", node, True) for node in part.findall("AC_PRICE")]
    return {
        "lot_actual_number": _find_text(part, "LOT_NO"),
        "lot_title": _find_text(part, "TITLE"),
        "cpv_codes": _find_texts(part, ".//CPV_CODE", "CODE"),
        "criteria": [
            {"title": title, "weight": weight, "is_price_related": is_price}
            for title, node, is_price in criteria
            if (
                weight := _parse_int(
                    clean_text(
                        (_find_text(node, "AC_WEIGHTING") or "").replace("%", "")
                    )
                )
            )
            is not None
        ],
    }


def legacy_xml_lots(folder: str):
    for notice, (file_id, root) in zip(
        legacy_xml_notices(folder), _read_xml_files(folder, "legacy")
    ):
        award = root.find(".//AWARDED_CONTRACT") if notice["notice_type"] == 7 else None
        default_lot = {
            "lot_actual_number": None,
            "lot_title": notice["local_title"],
            "cpv_codes": notice["cpv_codes"],
        }
        lots = (
            [{**default_lot, "criteria": []}]
            if notice["is_lot_default"]
            else map(_parse_legacy_lot, root.iter("OBJECT_DESCR"))
        )
        for lot_number, lot in enumerate(lots, 1):
            yield lot | {
                "file_id": file_id,
                "lot_number": lot_number,
                "contract_duration": _extract_measure(root, ".//DURATION", "TYPE"),
                "bidder_name": _find_text(award, ".//OFFICIALNAME"),
                "award_value": number(_find_text(award, "VAL_TOTAL")),
                "bids_received": _find_text(award, "NB_TENDERS_RECEIVED"),
            }


def load_bulk_xml(folder: str):
    legacy_lots = list(legacy_xml_lots(folder))
    lot_counts = Counter(lot["file_id"] for lot in [*eforms_lots(folder), *legacy_lots])
    awards = [
        *resolve_winners(folder),
        *(lot for lot in legacy_lots if lot["bidder_name"]),
    ]
    award_counts = Counter(award["file_id"] for award in awards)
    notice_columns = (
        "file_id",
        "notice_no",
        "notice_type",
        "local_title",
        "publish_date",
    )
    for dialect, read_notices in (
        ("eforms", eforms_notices),
        ("legacy", legacy_xml_notices),
    ):
        for notice in read_notices(folder):
            yield {name: notice[name] for name in notice_columns} | {
                "dialect": dialect,
                "source_suffix": {16: "amd", 7: "ca", 3: "pp"}.get(
                    notice["notice_type"], "spn"
                ),
                "procurement_method": 2,
                "lots": lot_counts[notice["file_id"]],
                "awards": award_counts[notice["file_id"]],
            }
    null_row = dict.fromkeys(
        [*notice_columns, "source_suffix", "procurement_method", "lots", "awards"]
    )
    for file_id, _ in _read_xml_files(folder, "failed"):
        yield null_row | {"file_id": file_id, "dialect": "failed"}


def _parse_csv_records(text: str) -> list[list[str | None]]:
    return [
        [clean_text(field) for field in record]
        for record in csv.reader(io.StringIO(text, newline=""))
        if record
    ]


def load_bulk_csv(folder: str):
    lookup_country = load_lookup(folder, "country")
    tender_labels = (
        "Sources Sought",
        "Solicitation",
        "Presolicitation",
        "Special Notice",
        "Sale of Surplus Property",
    )
    type_by_label = dict.fromkeys(tender_labels, 4) | {
        "Award Notice": 7,
        "Justification": 16,
        "Modification/Amendment/Cancel": 16,
    }
    for file in inbox(folder, "csv"):
        _, header_prefix, rest = ("\n" + file["content"].decode("cp1252")).partition(
            "\nSol#,"
        )
        header, *records = _parse_csv_records(header_prefix + rest) or [[]]
        for record_no, fields in enumerate(records, 1):
            if len(fields) != len(header):
                continue
            row = dict(zip(header, fields))
            notice_type = _map_first_keyword(row["Type"], type_by_label)
            award = row if notice_type == 7 else {}
            link_match = re.search("opp/(.*?)/view", row["Link"] or "")
            yield {
                "file_id": file["file_id"],
                "record_no": record_no,
                "notice_type": notice_type,
                "notice_no": row["AwardNumber" if award else "Sol#"]
                or (link_match and clean_text(link_match[1])),
                "related_tender_id": award.get("Sol#"),
                "bidder_name": award.get("Awardee"),
                "award_value": number(award.get("Award$")),
                "publish_date": parse_leading_datetime(row["PostedDate"]),
                "notice_deadline": parse_leading_datetime(row["ResponseDeadLine"]),
                "performance_country": lookup_country(row["PopCountry"]) or "US",
                "local_title": row["Title"],
                "local_description": row["Description"],
                "buyer_name": row["Department/Ind.Agency"],
                "contacts": 2 if row["SecondaryContactFullname"] else 1,
            }


def _read_bulletin_items(folder: str):
    for file in inbox(folder, "bulletin"):
        try:
            bulletin = json.loads(file["content"].decode())
        except ValueError:
            continue
        for name in (
            ("licitacoes", "acompanhamentos") if isinstance(bulletin, dict) else ()
        ):
            for position, item in enumerate(bulletin.get(name) or [], 1):
                if isinstance(item, dict):
                    yield {
                        "file_id": file["file_id"],
                        "list_name": name,
                        "position": position,
                    }, item, bulletin


def load_bulletins(folder: str):
    for item_key, item, bulletin in _read_bulletin_items(folder):
        is_award = item.get("licitacao_id") is not None
        subject = item.get("objeto") or ""
        buyer = item.get("orgao") or {}
        closed_at = (bulletin.get("boletim") or {}).get("datahora_fechamento")
        yield item_key | {
            "notice_type": 7 if is_award else 4,
            "notice_no": None if item.get("id") is None else str(item["id"]),
            "related_tender_id": (
                str(item["licitacao_id"]) if is_award else item.get("edital")
            ),
            "local_title": clean_text(
                subject.split("https" if "https" in subject else "www")[0]
            ),
            "publish_date": (
                parse_leading_datetime(item.get("data_fonte"), False)
                if is_award
                else parse_leading_datetime(closed_at)
            ),
            "notice_deadline": parse_leading_datetime(
                item.get("datahora_prazo") or item.get("datahora_abertura")
            ),
            "netbudgetlc": number(item.get("valor_estimado")),
            "buyer_name": buyer.get("nome"),
            "org_phone": ",".join(buyer.get("telefone") or [])
            or extract_after_label(item.get("observacao"), "Telefone:"),
            "attachments": len(item.get("documento") or []),
        }


def bulletin_lots(folder: str):
    for item_key, item, _ in _read_bulletin_items(folder):
        lot_number = 0
        for lot_text in re.split(
            "-{10,}", (item.get("item") or "").partition("Itens de Material")[2]
        ):
            actual_number, _, title = (
                (clean_text(lot_text) or "").split("\n")[0].partition("-")
            )
            if clean_text(title) and "Grupos" not in actual_number:
                lot_number += 1
                yield item_key | {
                    "lot_number": lot_number,
                    "lot_actual_number": clean_text(actual_number),
                    "lot_title": clean_text(title),
                    "lot_quantity": parse_number(
                        extract_after_label(lot_text, "Quantidade:")
                    ),
                    "lot_quantity_uom": extract_after_label(lot_text, "fornecimento:"),
                }


def load_lookup_files(folder: str):
    files = sorted(
        inbox(folder, "lookup"), key=lambda file: (file["modified"], file["file_id"])
    )
    for name, content in {file["file_name"]: file["content"] for file in files}.items():
        values_by_key = defaultdict(list)
        for row_index, record in enumerate(
            _parse_csv_records(content.decode("utf-8-sig", errors="replace"))
        ):
            key, value = [*record, None][:2]
            if (
                key
                and value
                and (row_index, key.lower(), value.lower()) != (0, "key", "value")
            ):
                values_by_key[key.lower()].append(value)
        for key, values in values_by_key.items():
            yield {
                "lookup_name": name.removesuffix(".csv"),
                "lookup_key": key,
                "lookup_value": values[0],
                "entries": len(values),
                "has_conflict": len(set(values)) > 1,
            }


def _read_valid_notices(folder: str):
    for row in run_sql(build_statement("valid_records"), folder):
        record = json.loads(row["record"])
        yield row | {
            "notice_deadline": parse_leading_datetime(
                (record.get("notice_deadline") or "").replace("/", "-")
            ),
            "related_tender_id": record.get("related_tender_id"),
            "buyer_name": (record.get("customer_details") or [{}])[0].get("org_name"),
            "netbudgetlc": number(record.get("netbudgetlc")),
        }


def union_feeds(folder: str):
    readers = {
        "landed": _read_valid_notices,
        "eforms": eforms_notices,
        "legacy": legacy_xml_notices,
        "csv": load_bulk_csv,
        "bulletin": load_bulletins,
    }
    columns = """
        file_id notice_no notice_type local_title publish_date notice_deadline related_tender_id buyer_name netbudgetlc
    """.split()
    return [
        {"feed": feed} | {name: row.get(name) for name in columns}
        for feed in readers
        for row in readers[feed](folder)
    ]
