"""Tests for the CPV division classifier and the translation job."""

import pytest

from tenderspark import schemas
from tenderspark.jobs.learning import (
    ACCURACY_SCHEMA,
    train_division_classifier,
    predict_divisions,
)
from tenderspark.jobs.translating import translate_backlog
from tenderspark.sinks.journal import Journal
from tests.building import make_df, lookups, table, values

pytestmark = pytest.mark.usefixtures("spark")


def notices(*titles_and_codes):
    rows = enumerate(titles_and_codes, 1)
    return table(
        "tender",
        *(
            {"posting_id": n, "local_title": t, "cpvs": [{"cpv_code": c}]}
            for n, (t, c) in rows
        ),
    )


def test_saved_model_scores_new_notices(spark, output):
    farming_cpv = "03000000"
    construction_cpv = "45000000"
    cpv_by_title = {
        "seed grain": farming_cpv,
        "road works": construction_cpv,
        "bridge works": construction_cpv,
        "x": "4",
        "grain": farming_cpv,
    }
    train_division_classifier(notices(*cpv_by_title.items()), output)
    assert values(
        Journal(spark, output).read_latest("accuracy", ACCURACY_SCHEMA),
        "test_notices",
        "accuracy",
    ) == [(1, 1)]
    predictions_df = predict_divisions(
        notices(("SEED", None), ("new bridge", None), (None, None)), output
    )
    assert values(predictions_df, "posting_id", "predicted") == [
        (1, "03"),
        (2, "45"),
        (3, "45"),
    ]


def test_prediction_is_null_without_training_data(output):
    assert values(
        train_division_classifier(notices(("seed", None)), output), "split", "predicted"
    ) == [("unlabelled", None)]


def test_translate_backlog_appends_translations_to_lookups(spark, output):
    def fake_translate(language: str, texts: list[str]) -> list[str | None]:
        return [
            None if text == "?" else f"{text.lower()} from {language}" for text in texts
        ]

    backlog_rows = [("FR", "Sel"), ("FR", "SEL"), ("DE", "Öl"), ("DE", "?")]
    backlog_df = make_df("main_language string, source_text string", backlog_rows)
    existing_lookups = lookups(translate_FR={"eau": "water"})
    translate_backlog(
        backlog_df, existing_lookups, output, fake_translate, batch_size=1
    )
    assert values(
        Journal(spark, output).read_latest("lookups", schemas.LOOKUPS),
        *schemas.LOOKUPS.names,
    ) == [
        (0, "translate_FR", "eau", "water"),
        (1, "translate_DE", "öl", "öl from DE"),
        (2, "translate_FR", "sel", "sel from FR"),
    ]
