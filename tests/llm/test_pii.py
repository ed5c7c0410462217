"""Tests for PII replacement. All names, addresses and numbers in this file are synthetic."""

import ipaddress
import re

import pytest

from tenderspark.llm import entities, pii, queries, surrogates
from tenderspark.llm.entities import FEMALE, GIVEN_NAMES, MALE
from tests.llm.corpus import make_documents_df, make_edge_case_rows, read_texts

KEY = b"a key for the tests"
INJECTED_PII_PATTERN = (
    r"\S+@\S+\.com|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|\+1 \(\d{3}\) \d{3}-\d{4}"
)


def shape(text: str) -> str:
    return re.sub(
        r"\d",
        "9",
        re.sub(r"[^\W\d_]", lambda match: "A" if match[0].isupper() else "a", text),
    )


def replaced(text: str, attempt: int = 0) -> str:
    (mention,) = entities.find_mentions(text)
    return surrogates.render(
        mention.kind, text, surrogates.generate_surrogate(KEY, *mention[2:], attempt)
    )


@pytest.mark.parametrize(
    "kind, written",
    [
        ("email", "Zoé.Martin_7@mail3.example.com"),
        ("email", "иван@пример.рф"),
        ("phone", "+1 (843) 555-7672"),
        ("phone", "843.555.7672"),
        ("phone", "+49 30 1234567"),
        ("card", "4111 1111 1111 1111"),
        ("card", "4929963689861572"),
        ("ssn", "078-05-1120"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("ipv4", "192.0.2.14"),
    ],
)
def test_surrogate_changes_value_and_preserves_kind_and_format(kind, written):
    surrogate = replaced(written)
    assert surrogate != written and shape(surrogate) == shape(written)
    assert [mention.kind for mention in entities.find_mentions(f"({surrogate}).")] == [
        kind
    ]
    for attempt in range(1, surrogates.LAST_ATTEMPT + 1):
        assert replaced(written, attempt) != surrogate


def test_check_digits_scripts_and_addresses_stay_valid():
    assert entities.luhn_remainder(replaced("4111111111111111")) == 0
    assert re.fullmatch("[а-я]{4}@[а-я]{6}.рф", replaced("иван@пример.рф"))
    assert ipaddress.ip_address(replaced("2001:db8::8a2e:370:7334")).version == 6


def test_ignores_non_pii_numbers_and_words():
    text = "Version 2.0.1 of 2024-05-01 12:30:45, ISBN 9780306406157, 1.2.3.4.5, 999.1.1.1, a@b. General Public Anna"
    assert list(entities.find_mentions(text)) == []


@pytest.mark.parametrize(
    "text, names",
    [
        ("John McTavish wrote, and McTavish left.", "John McTavish McTavish"),
        ("Ask Dr. O'Kelly or Mme d’Aubry.", "Kelly Aubry"),
        ("Mary Q. Okafor met Mr. J. R. DeLuca.", "Mary Okafor DeLuca"),
        ("Anna van der Berg und Herr von Keller", "Anna Berg Keller"),
        ("Carlos de la Vega y Ahmed al-Karim", "Carlos Vega Ahmed Karim"),
        ("Anna de la casa, Peter van", ""),
    ],
)
def test_detects_surnames_after_initials_particles_and_prefixes(text, names):
    assert [
        text[mention.start : mention.end] for mention in entities.find_mentions(text)
    ] == names.split()


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    rows = [
        (20, "Anna Keller met Mr. Okafor. Later Keller rang 843-555-7672."),
        (None, "John Keller rang +1 (843) 555-7672."),
        (21, "Ольга Смирнова и Иван Петров"),
        (22, "Mrs. Yetunde Okafor"),
    ]
    results = pii.replace_pii(
        make_documents_df(spark, [*make_edge_case_rows(), *rows, rows[0]]), KEY
    ).collect()
    unchanged = sorted(row.text for row in results if not row.replaced)
    assert (
        unchanged == sorted(text or "" for _, text in make_edge_case_rows())
        and len(results) == len(unchanged) + 5
    )
    words = {
        row.doc_id: re.findall(r"\w+", row.text) for row in results if row.replaced
    }
    assert words[20][0] in set(GIVEN_NAMES[FEMALE, "LATIN"]) - {"Anna"}
    assert words[None][0] in set(GIVEN_NAMES[MALE, "LATIN"]) - {"John"}
    assert words[20][1] == words[20][6] == words[None][1] != "Keller"
    assert words[20][-3:] == words[None][-3:] != ["843", "555", "7672"]
    assert words[20][4] == words[22][2] != "Okafor" and words[22][1].endswith("a")
    assert (
        words[21][0] in GIVEN_NAMES[FEMALE, "CYRILLIC"]
        and words[21][3] in GIVEN_NAMES[MALE, "CYRILLIC"]
    )
    assert re.fullmatch("[А-Я][а-я]{4}ова", words[21][1]) and re.fullmatch(
        "[А-Я][а-я]{3}ов", words[21][4]
    )


def test_resolves_surrogate_collisions_in_dense_value_space(spark):
    values = {".".join(str(number)) for number in range(1111, 4000)}
    schema = "kind string, value string, gender string"
    entities_df = spark.createDataFrame(
        [("ipv4", value, None) for value in values], schema
    )
    surrogate_by_value = {
        row.value: row.surrogate
        for row in pii.assign_surrogates(entities_df, KEY).collect()
    }
    assert set(surrogate_by_value) == values and len(
        set(surrogate_by_value.values()) - values
    ) == len(values)


def test_surrogates_are_deterministic_per_key():
    candidates = [
        surrogates.generate_surrogate(key, "ssn", "078051120", None, 0)
        for key in (KEY, KEY, b"another")
    ]
    assert candidates[0] == candidates[1] != candidates[2]


def test_query_replaces_all_pii_and_preserves_other_text(spark, corpus_folder):
    before = read_texts(corpus_folder)
    after = dict(
        queries.pseudonymised_documents(spark, corpus_folder)
        .select("doc_id", "text")
        .collect()
    )
    injected_pii = {
        doc_id: re.findall(INJECTED_PII_PATTERN, text) if re.search(r"\d", text) else []
        for doc_id, text in before.items()
    }
    assert after.keys() == before.keys() and any(injected_pii.values())
    for doc_id, values in injected_pii.items():
        assert not any(value in after[doc_id] for value in values)
        assert (
            shape(after[doc_id]) == shape(before[doc_id])
            if values
            else after[doc_id] == before[doc_id]
        )


def test_handles_empty_input(no_docs):
    assert pii.replace_pii(no_docs).collect() == []
