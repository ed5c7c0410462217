"""Edge-case rows added to the sample tables. All data is synthetic, including the malformed files."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tenderspark import schemas
from tests.building import NOW, make_valid_notice, stored_notice

NAMESPACES = " ".join(
    f'xmlns:{prefix}="urn:example:{prefix}"'
    for prefix in ("cac", "cbc", "efac", "efbc")
)


def _make_company_xml(company_id: str, name: str) -> str:
    return f"""<efac:Company><cac:PartyIdentification><cbc:ID>{company_id}</cbc:ID></cac:PartyIdentification>
        <cac:PartyName><cbc:Name>{name}</cbc:Name></cac:PartyName></efac:Company>"""


def _make_bid_xml(bid_id: str, party_id: str, lot_id: str) -> str:
    return f"""<efac:LotTender><cbc:ID>{bid_id}</cbc:ID>
        <efac:TenderingParty><cbc:ID>{party_id}</cbc:ID></efac:TenderingParty>
        <efac:TenderLot><cbc:ID>{lot_id}</cbc:ID></efac:TenderLot></efac:LotTender>"""


EFORMS_AWARD = f"""<?xml version="1.0"?><!-- a consortium, a repeated company id and a broken link -->
<Award {NAMESPACES}><efac:Extension>
  <efac:NoticeSubType><cbc:SubTypeCode listName="x"> T02 </cbc:SubTypeCode></efac:NoticeSubType>
  <efac:Publication><efbc:PublicationDate>2024-02-30Z</efbc:PublicationDate></efac:Publication>
  <efac:Organizations>
    {_make_company_xml("O-1", "Town &amp; Port")}{_make_company_xml(" O-2 ", "<![CDATA[A <B> Ltd]]>")}{_make_company_xml("O-2", "")}
    {_make_company_xml("", "No id")}
  </efac:Organizations>
  <efac:NoticeResult>
    {_make_bid_xml("B-1", "P-1", "LOT-10")}{_make_bid_xml("B-2", "P-9", "LOT-1")}{_make_bid_xml("B-3", "P-1", "")}
    <efac:TenderingParty><cbc:ID>P-1</cbc:ID>
      <efac:Tenderer><cbc:ID>O-1</cbc:ID></efac:Tenderer><efac:Tenderer><cbc:ID>O-2</cbc:ID></efac:Tenderer>
      <efac:Tenderer/>
    </efac:TenderingParty>
  </efac:NoticeResult></efac:Extension>
  <cac:ProcurementProject><cbc:Name>First</cbc:Name><cbc:Name>Second</cbc:Name>
    <cbc:ProcurementTypeCode>Works and SERVICES</cbc:ProcurementTypeCode></cac:ProcurementProject>
  <cac:ProcurementProjectLot><cbc:ID>LOT-1</cbc:ID></cac:ProcurementProjectLot>
  <cac:ProcurementProjectLot><cbc:ID>LOT-10</cbc:ID>
    <cac:TenderingTerms><cac:SubordinateAwardingCriterion/><cac:SubordinateAwardingCriterion>
      <efbc:ParameterNumeric>many</efbc:ParameterNumeric></cac:SubordinateAwardingCriterion></cac:TenderingTerms>
    <cac:TenderSubmissionDeadlinePeriod><cbc:EndDate>2024-06-01</cbc:EndDate>
      <cbc:EndTime>23:59:59.9-11:00</cbc:EndTime></cac:TenderSubmissionDeadlinePeriod>
  </cac:ProcurementProjectLot>
  <cac:ProcurementProjectLot/>
</Award>"""

LEGACY_NOTICE = """<EXPORT><!-- no <cbc:SubTypeCode> here -->
<CODED_DATA><TD_DOCUMENT_TYPE> contract AWARD notice </TD_DOCUMENT_TYPE><ISO_COUNTRY VALUE=" UK "/>
  <DATE_PUB>20240520</DATE_PUB><ORIGINAL_CPV/><ORIGINAL_CPV CODE="03000000">Farming</ORIGINAL_CPV>
  <VALUE>1.2.3</VALUE></CODED_DATA>
<FORM><OBJECT_CONTRACT><TITLE>Seeds</TITLE><LOT_DIVISION/>
  <OBJECT_DESCR><AC_QUALITY><AC_WEIGHTING>12.5</AC_WEIGHTING></AC_QUALITY><AC_PRICE/><EU_PROGR_RELATED/></OBJECT_DESCR>
  <OBJECT_DESCR><AC_QUALITY><AC_WEIGHTING>0 %</AC_WEIGHTING></AC_QUALITY><DURATION>3</DURATION></OBJECT_DESCR>
  <OBJECT_DESCR><DURATION TYPE="DAY">4</DURATION></OBJECT_DESCR>
</OBJECT_CONTRACT><AWARDED_CONTRACT/>
<AWARDED_CONTRACT><VAL_TOTAL>5</VAL_TOTAL></AWARDED_CONTRACT></FORM></EXPORT>"""

CSV_HEADER = (
    "Sol#,Title,Type,PostedDate,ResponseDeadLine,Department/Ind.Agency,PopCountry,PrimaryContactFullname,"
    "SecondaryContactFullname,AwardNumber,Awardee,Award$,Link,Description\r\n"
)
CSV_DUMP = (
    f'A preamble with a "stray quote and Sol#, inside\r\n\r\n{CSV_HEADER}'
    'S-1,"Pipes, 2"" \\ €",Award Notice,2024-05-20,2024-02-30,Navy, nam ,,Kim,,Acme,1e3,x/opp/77/view,"a\r\n\r\nb"\r\n'
    "\r\ntoo,few\r\n"
    ',5" bolts,Unknown,soon,2024-05-21T09:30,,,,,,,,,\r\n'
    'S-3,Cut off,Solicitation,,,,,,,,,,,"never closed'
).encode("cp1252")

BULLETIN = {
    "boletim": {"datahora_fechamento": "2024-05-20 10:00:00 -03:00"},
    "licitacoes": [
        None,
        {
            "id": 1,
            "licitacao_id": 9,
            "objeto": "www first, https second",
            "valor_estimado": "n/a",
            "orgao": None,
        },
        "no object",
        {
            "objeto": "Sal",
            "observacao": "Telefone: 123 \r\nE-mail:",
            "item": "Itens de Material\n1 - Sal-gema\nQuantidade: 1,5\n-----------\nGrupos - X\n----------\n - Cal",
        },
    ],
}

NESTED_NOTICE = make_valid_notice(
    notice_no="N'1",
    notice_title="Salt",
    notice_text="<p>Salt</p>",
    attachments="none",
    customer_details=[
        {"org_country": "FR"},
        7,
        {"org_country": None},
        {"org_country": "FR"},
        {},
    ],
    lot_details=[
        None,
        {"award_details": [{}, [], {"bidder_name": "A"}], "lot_cpvs": {}},
        {"lot_criteria": [{}]},
    ],
)

FILES = {
    "notices": [
        [
            NESTED_NOTICE,
            NESTED_NOTICE,
            make_valid_notice(script_name="../odd name"),
            make_valid_notice(vat=100.0, cpvs=None),
        ],
        [
            make_valid_notice(notice_type=4.0),
            make_valid_notice(publish_date="2024/02/30 00:00:00", vat=True),
            None,
            [],
            "{}",
        ],
        [
            make_valid_notice(cpvs=[{"cpv_code": "0300000\n"}]),
            make_valid_notice(cpvs=["03000000"], local_title=""),
        ],
        [],
        b"",
        b"[] []",
        b'["\xff"]',
        {"an": "object"},
    ],
    "audit": [
        [
            {
                "script_name": "XX_A_spn",
                "notice_no": "7",
                "publish_date": "2024/05/01 00:00:00",
            },
            5,
            {},
        ],
        b"[{",
    ],
    "xml": [
        EFORMS_AWARD.encode(),
        LEGACY_NOTICE.encode(),
        f"{LEGACY_NOTICE}<EXPORT/>".encode(),
        EFORMS_AWARD.encode()[:-3],
        b"<EXPORT/>",
        b"<EXPORT>\xe9</EXPORT>",
        b"",
    ],
    "csv": [CSV_DUMP, b"no header\r\n", CSV_HEADER.encode(), b""],
    "bulletin": [BULLETIN, {}, [BULLETIN], b"{"],
    "lookup": [
        b'\xef\xbb\xbf\n KEY ,Value\nkey,value\nNamibia,NA,x\n"namibia ",na\n"a\n""b""",1\nalone\n,2\n'
    ],
}


def _generate_inbox_files():
    files = [
        (folder, content) for folder, contents in FILES.items() for content in contents
    ]
    for file_id, (folder, content) in enumerate(files):
        data = content if isinstance(content, bytes) else json.dumps(content).encode()
        yield file_id, folder, f"xx_a_2024-05-20-12-00-{file_id // 2:02d}.json", NOW, data


# Document 1 has a cell split across three pages and a repeated header. Document 2 has no header and
# overlapping merged cells. Document 3 skips a page and has a header that differs only by a null.
TABLE_CELLS = [
    (1, 1, 1, 1, "Article", 1, 1, True),
    (1, 1, 1, 2, " full WORDING", 1, 1, False),
    (1, 1, 2, 1, "sterile gau", 1, 1, True),
    (1, 1, 2, 1, "sterile gau", 1, 1, True),
    (1, 2, 1, 1, "Article", 1, 1, False),
    (1, 2, 1, 2, " full WORDING", 1, 1, True),
    (1, 2, 2, 1, None, 1, 1, True),
    (1, 3, 1, 1, 'gauze, "pad"\r\nwide', 1, 1, True),
    (1, 3, 2, 1, "abab", 0, None, True),
    (1, 3, 2, 2, " ", -1, 1, None),
    (1, 4, 1, 1, "ababc", 1, 3, False),
    (1, 4, 2, 2, "é中文中文中文中x中文中文", 1, 1, True),
    (1, 5, 1, 2, "中文中文中文中y", 1, 1, False),
    (2, 1, 2, 2, "wide", 2, 2, False),
    (2, 1, 3, 1, "low", 2, 3, False),
    (2, 1, 3, 3, None, 1, 1, False),
    (2, 1, 6, 1, "", 1, 1, False),
    (3, 1, 1, 1, None, 2, 1, False),
    (3, 1, 3, 1, "left open", 1, 1, True),
    (3, 3, 1, 1, "", 1, 1, True),
    (3, 4, 1, 1, None, 1, 1, False),
]

TENDER = [
    stored_notice(
        1,
        notice_no=" 7 ",
        notice_type=4,
        identifier="same",
        vat=-0.0000001,
        netbudgetlc=1e21,
    ),
    stored_notice(
        2,
        notice_no="8",
        related_tender_id="7",
        notice_type=7,
        script_name="XX_A_ca",
        identifier=" same",
    ),
    stored_notice(
        3,
        notice_no="",
        related_tender_id="8",
        notice_title=" <A> & ]]> \r\nB",
        update_date=None,
    ),
    stored_notice(
        4,
        notice_title="</Notice>",
        performance_country=[None, "FR"],
        funding_agencies=[None, 1],
    ),
    stored_notice(
        5,
        cpv_at_source="99999999999",
        tender_quantity="1.5 t",
        cpvs=[{"cpv_code": " "}, {}],
    ),
    stored_notice(
        6,
        crawled_at=datetime(2017, 10, 15, 0, 30, 0, 5),
        document_opening_time=date(1970, 1, 1),
    ),
    {"posting_id": -(2**63)},
]

LISTING_ROWS = [
    {
        "published_text": "1st May 2024",
        "deadline_text": "12345 days or 3 DIAS",
        "amount_text": "1.2.3 or 5 %",
    },
    {
        "published_text": "31/4/2024, 1/5/2024",
        "deadline_text": "15/10/2017",
        "deadline_time_text": "12:30 am",
    },
    {
        "published_text": "1/5/20245",
        "deadline_text": "2/6/2024",
        "deadline_time_text": "13:00 PM",
        "title": "Wax",
    },
    {
        "link": "javascript:open(7)",
        "country_text": " , ",
        "criteria_text": "a: b: 0,5 %: 9 % c: x",
    },
    {
        "link": "//a/?xid=1&id=#id=2",
        "lot_refs": [None, " ", "a.c", "1"],
        "award_blocks": [None, "abc é1", "(1)"],
    },
    {
        "documents": [
            None,
            {"file_name": ".env"},
            {"file_name": "a.b. ", "size_text": "3 pages, 1,5 MO"},
        ]
    },
    {"lots_text": "Item #1: x\nLot no\nWinner: A\nAwarded: 30/2/2024"},
    {"contact_text": "Email: Name: B\nPostcode: 1\n2"},
    {
        "script_name": "unregistered",
        "link": "a",
        "published_text": "1/5/2024",
        "quantity_text": "1,5 t",
    },
]

SOURCE = {
    "internal_code": "xx_a",
    "status": 1,
    "is_live": True,
    "base_url": "https://a.example",
    "weight_rounding": "up",
    "date_formats": [None, "%d %B %Y", "%d/%m/%Y"],
    "cell_fields": ["title", None, "notice_no", "title"],
}

EDGE_CASE_ROWS = {
    "inbox_files": list(_generate_inbox_files()),
    "table_cells": TABLE_CELLS,
    "tender": TENDER,
    "customer_details": [
        {"address_id": 1, "posting_id": 1},
        {"address_id": 2, "posting_id": 1, "org_country": ""},
    ],
    "lot_details": [
        {"lot_id": "odd-2", "posting_id": 2},
        {"lot_id": "odd-10", "posting_id": 2, "lot_title": " "},
    ],
    "award_details": [{"id": "odd-1", "lot_id": "odd-2", "posting_id": 1}],
    "listing_rows": [
        {"row_id": row_id, "run_id": 1, "script_name": "xx_a", "crawled_at": NOW} | row
        for row_id, row in [*enumerate(LISTING_ROWS)] * 2
    ],
    "portal_pages": [
        (
            1,
            "xx_a",
            "listing",
            "l",
            NOW,
            "<TR><td>&amp;lt;<td>b</td><td><a>x</a><a href='y'></td></tr><tr><td>cut",
        ),
        (
            2,
            "xx_a",
            "listing",
            "l",
            NOW,
            "<li class='card'></li><tr><td><A\nHREF=' d?a&amp;b '></td></tr>",
        ),
        (
            3,
            "other",
            "detail",
            "https://a.example/d?a&b",
            NOW,
            "<a href='x'>x</a><th>Procedure, E-mail</th>",
        ),
    ],
    "log_lines": [
        (
            1,
            "xx_a",
            NOW.date(),
            "Finished processing. INFO: Scraping from or greater than:",
        )
    ],
    "app_sources": [
        {"appsource_dataid": 1, **SOURCE},
        {"appsource_dataid": 2, **SOURCE, "is_live": False},
    ],
}


def write_tables(sample_folder: str, output_folder: str) -> None:
    for name in schemas.TABLES:
        sample_table = pq.read_table(f"{sample_folder}/{name}.parquet")
        rows = [
            row if isinstance(row, dict) else dict(zip(sample_table.schema.names, row))
            for row in EDGE_CASE_ROWS.get(name, ())
        ]
        edge_case_table = pa.Table.from_pylist(rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([edge_case_table, sample_table]),
            f"{output_folder}/{name}.parquet",
        )
