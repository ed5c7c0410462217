"""Tests for column expressions on hand-picked inputs. Addresses and numbers are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tenderspark.functions import contacts, dates, html, numbers, urls
from tenderspark.functions.arrays import nested_literal, struct_of
from tenderspark.functions.attachments import parse_size_bytes
from tenderspark.functions.criteria import extract_weighted_criteria
from tenderspark.functions.csv import csv_fields, split_csv_records
from tenderspark.functions.identity import hash_columns, extract_portal
from tenderspark.functions.lots import find_award_blocks_for_lot
from tenderspark.functions.text import cleaned
from tenderspark.functions.variants import parse_json_strict
from tenderspark.operators.cpv import codes_in
from tenderspark.operators.fields import MarkerRule
from tenderspark.sinks.files import safe_name
from tests.building import evaluate_expression, make_df, values

pytestmark = pytest.mark.usefixtures("spark")


def assert_evaluates_to(expression, expected: dict) -> None:
    assert evaluate_expression(expression, expected) == expected


def make_date_expression(*formats: str):
    months = nested_literal({"mai": "5", "märz": "3", "май": "5"}, "map<string,string>")
    return dates.extract_timestamp(
        "text", F.transform(F.lit(list(formats)), dates.compile_date_format), months
    )


def test_cleaning_trims_whitespace_and_converts_blanks_to_null():
    assert_evaluates_to(
        cleaned("text"),
        {"\u00a0\r\n a b\t": "a b", " \n": None, "": None, None: None, "NA": "NA"},
    )


def test_date_formats_are_tried_in_order():
    expected = {
        "03-04-2024": datetime(2024, 3, 4),
        "13-04-2024": datetime(2024, 4, 13),
        "31-2-2024": None,
    }
    assert_evaluates_to(make_date_expression("%m-%d-%Y", "%d-%m-%Y"), expected)


def test_date_format_parses_only_first_complete_match():
    expected = {
        "31/2/2024 or 1/3/2024": None,
        "111/2/2024 or\n1/3/2024": datetime(2024, 3, 1),
        "1/3/20245": None,
        "1/3/1899": None,
        "$1 \\ 1/3/2099;": datetime(2099, 3, 1),
        None: None,
    }
    assert_evaluates_to(make_date_expression("%d/%m/%Y"), expected)


def test_parses_month_names_ordinals_and_two_digit_years():
    expected = {
        "le 1er MAI 69": datetime(1969, 5, 1),
        "2nd März 68": datetime(2068, 3, 2),
        "3 Май 00": datetime(2000, 5, 3),
        "1 maiden 24": None,
    }
    assert_evaluates_to(make_date_expression("%d %B %y"), expected)


def test_parses_twelve_hour_times_and_literal_characters():
    expected = {
        "1.5.2024 (12:05 am)": datetime(2024, 5, 1, 0, 5),
        "1.5.2024 (2:30 PM)": datetime(2024, 5, 1, 14, 30),
        "1.5.2024 (13:30 PM)": None,
        "1x5x2024 (2:30 PM)": None,
        "2024年5月1日 1:02:60": None,
        "2017年10月15日 0:30:59": datetime(2017, 10, 15, 0, 30, 59),
    }
    assert_evaluates_to(
        make_date_expression("%d.%m.%Y (%I:%M %p)", "%Y年%m月%d日 %H:%M:%S"), expected
    )


def test_parses_fixed_date_and_timestamp_formats():
    valid_cases = {"2024/05/01 02:03:04": datetime(2024, 5, 1, 2, 3, 4)}
    assert_evaluates_to(
        dates.landed_time("text"),
        valid_cases
        | dict.fromkeys(["2024/5/1 02:03:04", "2024/05/01 24:00:00", "2024"]),
    )
    assert_evaluates_to(
        dates.parse_leading_timestamp("text"),
        {
            "2024-05-01T23:00:00.5-05:00": datetime(2024, 5, 1, 23),
            "by 2024-05-01": None,
        },
    )
    assert_evaluates_to(
        dates.parse_day_month_year("text"),
        {"1/2/2024": date(2024, 2, 1), "30/2/2024": None, "1/2/24": None},
    )


def test_amounts_are_parsed_with_configured_decimal_separator():
    assert_evaluates_to(
        numbers.extract_max_amount("text", F.lit(",")),
        {"1.234,50 €": 1234.5, "1\u00a0000 - 2 000": 2000, "1,2,3": None},
    )
    assert_evaluates_to(
        numbers.extract_max_amount("text", F.lit(None)),
        {"1,23,456.00": 123456, "-5 plus 18 %": 5, "20%": None},
    )


def test_parses_file_sizes_to_bytes():
    assert_evaluates_to(
        parse_size_bytes("text"),
        {"1,5 Mo": 1572864, "2 pages, 3kb": 3072, "7 Bytes": 7, "large": None},
    )


def test_resolves_links_by_type_and_extracts_url_ids():
    profile = struct_of(
        base_url=F.lit("https://a.example"),
        url_template=F.lit("https://a.example/n/{id}"),
    )
    expected = {
        " http://b.example/%20 ": "http://b.example/%20",
        "//x?y": "https://a.example/x?y",
        "javascript:go('$1', 'b')": "https://a.example/n/$1",
        "javascript:go(1)": None,
        "#top": None,
        " ": None,
    }
    assert_evaluates_to(urls.resolve_link("text", profile), expected)
    assert_evaluates_to(
        urls.extract_url_id("text"),
        {
            "a/b?uid=1&id=2&id=3#id=4": "2",
            "a/b?x=c/d": "b",
            "a/b?id=": None,
            "a/": None,
        },
    )


def test_html_text_decodes_entities_once():
    assert_evaluates_to(
        html.html_text("text"),
        {"<b>a</b><br>&amp;lt;&nbsp;\n&lt;i&gt;": "a &lt; <i>", "<td></td>": ""},
    )


def test_ignores_any_number_of_unclosed_html_elements():
    page = "<TH>a</th >" + "<td>open" * 50_000 + "<thead><dd class='x'>b</dd><dd>cut"
    assert_evaluates_to(
        html.extract_element_texts("text", "th", "td", "dd"),
        {page: ["a", "b"], "<td></td>": [""]},
    )


def test_extracts_emails_and_phone_numbers():
    assert_evaluates_to(
        contacts.extract_email("text"),
        {"me@host or A.b+c@d-e.example.": "A.b+c@d-e.example", "@": None},
    )
    expected = {
        "Contact: 0000000001, 000000002": "000000002",
        "Contact: (000) 000-0003": "0000000003",
    }
    assert_evaluates_to(
        contacts.extract_phone_number("text"),
        expected | {"Contact: 1234\n000000004": None},
    )


def test_cpv_codes_keep_leading_zeros():
    assert_evaluates_to(
        codes_in("text"),
        {"x03000000-1, 123456789, 03000000": ["03000000", "03000000"], None: []},
    )


def test_criteria_titles_and_weights_are_zipped_to_shorter_list():
    criteria = extract_weighted_criteria(
        "text", F.lit(["Prix", "Time", "Care"]), F.lit(["60,2", "0.4"]), F.lit(False)
    )
    assert_evaluates_to(
        criteria, {" ": [{"title": "Prix", "weight": 60, "is_price_related": True}]}
    )


def test_lot_name_matching_respects_word_boundaries():
    positions = find_award_blocks_for_lot(
        F.col("text"), F.lit(["Lot 10: done", "(Lot 1)", "Lot 1é"])
    )["block_position"]
    assert_evaluates_to(
        positions, {"Lot 1": [2], "Lot 10": [1], "Lot .": [], "(Lot": [2]}
    )


def test_marker_rule_extracts_text_between_literal_markers():
    rule = MarkerRule("code", "text", after="[ref]", before=("|", ";"), case="lower")
    assert_evaluates_to(
        rule.extract(),
        {
            "[ref] A;\nB | C": "a;\nb",
            "[ref] A; B": "a",
            "[ref] A\nB": "a",
            "r A;": None,
        },
    )


def test_strict_json_parsing_requires_single_well_formed_value():
    expected = {" [1] ": "[1]", "null": "null"} | dict.fromkeys(
        ["[1] x", "[1],[2]", "[1]]", "['a']", "[1,]", ""]
    )
    assert_evaluates_to(F.to_json(parse_json_strict("text")), expected)


def test_csv_splitting_matches_stdlib_reader_on_random_input():
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(['"', '"', ",", ",", "\n", "\r\n", "a", "\\", " "], k=14))
        for _ in range(500)
    ]
    expected = {
        text: [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    }
    assert_evaluates_to(F.transform(split_csv_records("text"), csv_fields), expected)


def test_parses_long_inputs_without_truncation():
    padding = 'a "" 1 ' * 50_000
    assert_evaluates_to(
        make_date_expression("%d/%m/%Y"), {f"{padding}1/3/2024": datetime(2024, 3, 1)}
    )
    assert_evaluates_to(
        F.size(csv_fields("text")), {f'"{padding}",' + "," * 50_000: 50_002}
    )
    assert_evaluates_to(
        contacts.extract_email("text"), {"a" * 300_000 + " b@c.example": "b@c.example"}
    )


def test_extracts_portal_and_hashes_distinct_rows_to_distinct_keys():
    assert_evaluates_to(
        extract_portal("text"), {"FR_Site_ca_old": "fr_site", "fr": "fr", None: None}
    )
    pairs_df = make_df(
        "a string, b string",
        [("x", None), (None, "x"), ("x", "None"), ("xN", "one"), ("x", "")],
    )
    assert (
        len(set(values(pairs_df.select(hash_columns("a", "b").alias("key")), "key")))
        == 5
    )


def test_safe_name_prevents_path_traversal_and_collisions():
    valid_names = ["fr_site", "_hidden", "~null", "a:b* %41", "marchés", "é" * 127]
    raw_names = [*valid_names, ".", "..", "../x", "a\0", "", None, "é" * 128, "é" * 201]
    sanitized_names = evaluate_expression(safe_name("text"), raw_names)
    assert [sanitized_names[raw_name] for raw_name in valid_names] == valid_names
    assert len(set(sanitized_names.values())) == len(raw_names)
    assert all(
        name.strip(".") and not set(name) & set("/\0") and len(name.encode()) < 256
        for name in sanitized_names.values()
    )
