"""Tests for lookup mappings, keyword rules and the options of the operators that use them."""

import pytest

from tenderspark.operators import lookups as lookups_module
from tenderspark.operators.amounts import normalize_amounts
from tenderspark.operators.classify import list_countries
from tenderspark.operators.cpv import map_cpv
from tenderspark.operators.profiles import with_profile
from tenderspark.plans import crawling, document_tables, normalizing
from tenderspark.sources.pages import labelled_fields
from tests.building import (
    evaluate_expression,
    make_df,
    lookups,
    profiles,
    table,
    values,
)
from tests.comparing import collect_as_dicts, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def make_listing_df(**fields):
    return with_profile(
        table("listing_rows", {"script_name": "xx_a", **fields}),
        profiles(xx_a={"country": "FR"}),
    )


def test_map_values_uses_first_valid_entry_without_duplicating_rows():
    countries = lookups(
        country={"NAMIBIA": " ", " Namibia\n": " NA ", "namibia": "XX", "": "YY"}
    )
    mapped_df = countries.map_values(
        make_df("text string", [(" namibia ",), ("",), (None,)]),
        "text",
        "country",
        "code",
    )
    assert values(mapped_df, "code") == [None, None, "NA"]


def test_first_matching_rule_applies_regardless_of_keyword_position():
    rule_expr = lookups(method={"International": "1", "national": "0"}).first_rule(
        "method", "text"
    )
    expected = {
        "national or INTERNATIONAL": "1",
        "National": "0",
        "local": None,
        None: None,
    }
    assert evaluate_expression(rule_expr, expected) == expected


@pytest.mark.parametrize(
    "query",
    [
        normalizing.normalize_source_rows,
        crawling.extract_labelled_fields,
        document_tables.document_lots,
    ],
)
def test_results_are_unchanged_when_lookups_exceed_literal_size_limit(
    tables, monkeypatch, query
):
    expected = collect_as_dicts(query(tables.spark, tables.folder))
    monkeypatch.setattr(lookups_module, "LITERAL_BYTES", 0)
    assert_same_rows(collect_as_dicts(query(tables.spark, tables.folder)), expected)


def test_magnitude_words_scale_amounts():
    amounts_df = normalize_amounts(
        make_listing_df(amount_text="Rs. 2.5 Crores"),
        lookups(magnitude={"crore": "10000000"}),
    )
    assert values(amounts_df, "amount") == [25_000_000]


def test_map_cpv_deduplicates_codes():
    crosswalk = lookups(category_cpv={"farming": "16000000# 03000000##16000000#"})
    assert values(
        map_cpv(make_listing_df(category="Farming"), crosswalk), "category_cpvs"
    ) == [["16000000", "03000000"]]


@pytest.mark.parametrize(
    ("first_only", "expected"), [(False, ["FR", "NA"]), (True, ["FR"])]
)
def test_unknown_country_falls_back_to_source_country(first_only, expected):
    countries_df = list_countries(
        make_listing_df(country_text="Atlantis, ,namibia"),
        lookups(country={"Namibia": "NA"}),
        first_only,
    )
    assert values(countries_df, "countries.country") == [expected]


@pytest.mark.parametrize(("distance", "expected"), [(1, ":"), (2, "12"), (9, None)])
def test_labelled_fields_reads_value_at_cell_offset(distance, expected):
    page = "<td>Estimated VALUE</td><td>:</td><td>12</td><td>Value</td><td>13</td>"
    fields_expr = labelled_fields(
        "text", lookups(page_label={"value": "amount"}), distance
    )
    assert evaluate_expression(fields_expr, [page]) == {page: [("amount", expected)]}
