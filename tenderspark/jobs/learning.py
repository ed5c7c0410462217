"""Train, save and apply the product division classifier."""

from pyspark.sql import DataFrame

from tenderspark import schemas
from tenderspark.operators import divisions
from tenderspark.sinks.journal import Journal
from tenderspark.storage import materialize

ACCURACY_SCHEMA = schemas.record(
    (schemas.BIGINT, "test_notices"), (schemas.DOUBLE, "accuracy")
)


def train_division_classifier(tender_df: DataFrame, folder: str) -> DataFrame:
    """Train on labelled notices and write the ``model``, ``predictions`` and ``accuracy`` tables.

    Hold out 20% of the labelled notices to measure accuracy. Return the predictions.
    """
    labelled_df = divisions.with_labels(tender_df)
    word_counts_df = materialize(
        divisions.count_words(labelled_df.filter("split = 'train'"))
    )
    with Journal(tender_df.sparkSession, folder).new_batch() as batch:
        model_df = batch.write("model", divisions.fit_model(word_counts_df))
        predictions_df = batch.write(
            "predictions",
            divisions.predict_divisions(labelled_df, model_df, "label", "split"),
        )
        batch.write("accuracy", divisions.compute_accuracy(predictions_df))
    return predictions_df


def predict_divisions(notices_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``predicted`` division for each notice, using the latest model saved in ``folder``."""
    model_df = Journal(notices_df.sparkSession, folder).read_latest(
        "model", divisions.MODEL_SCHEMA
    )
    return divisions.predict_divisions(notices_df, model_df)
