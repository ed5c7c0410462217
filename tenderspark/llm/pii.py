"""PII pseudonymization with realistic surrogates that are consistent across the corpus.

Mentions are extracted in tasks and deduplicated into entities. Each entity is assigned a surrogate,
retrying on collisions, and the surrogates are joined back to the mentions. Mentions are materialized
in the shared scratch directory, so it needs the same protection as the corpus.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderspark.functions.arrays import coalesce_to_empty
from tenderspark.llm import documents, surrogates
from tenderspark.llm.batches import flat_map_by_key
from tenderspark.llm.entities import NAME_TO_GROUP, find_mentions
from tenderspark.operators.joins import broadcast_if_result_small, skew_safe_join
from tenderspark.storage import materialize

MENTION_SCHEMA = (
    "start int, end int, kind string, value string, gender string, written string"
)


def replace_pii(docs: DataFrame, secret_key: bytes | None = None) -> DataFrame:
    """Return each document's pseudonymized ``text`` and the ``replaced`` input byte spans with their PII kind.

    Detects email and IP addresses, phone, card, bank account and social security numbers, and person
    names. Entities map one-to-one to surrogates across the corpus, and each replacement follows the
    formatting of its mention. Surrogates never equal a real value in the corpus, except that common
    given names are permuted among themselves.

    Output is deterministic for a given secret key and corpus. If no key is provided, one is derived
    from the full set of entities, so reproducing it requires the original corpus. Texts without PII
    are unchanged, and null texts become empty strings.
    """
    texts = documents.select_keyed_texts(docs)
    mentions = materialize(
        flat_map_by_key(texts, _extract_mention_rows, MENTION_SCHEMA).distinct()
    )
    entities = materialize(
        mentions.groupBy("kind", "value").agg(
            F.mode("gender", deterministic=True).alias("gender")
        )
    )
    surrogate_mapping = assign_surrogates(entities, secret_key or _derive_key(entities))

    @F.arrow_udf("string")
    def render_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(surrogates.render, *(column.to_pylist() for column in columns)),
            pa.string(),
        )

    edits = (
        skew_safe_join(mentions, surrogate_mapping, ["kind", "value"])
        .withColumn("replacement", render_udf("kind", "written", "surrogate"))
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "kind", "replacement"))
            ).alias("edits")
        )
    )
    return skew_safe_join(texts, broadcast_if_result_small(edits), ["key"]).select(
        "key.doc_id",
        documents.replace_spans(
            F.col("text"), F.col("edits"), lambda edit: edit["replacement"]
        ).alias("text"),
        coalesce_to_empty("edits").alias("replaced"),
    )


def assign_surrogates(entities: DataFrame, secret_key: bytes) -> DataFrame:
    """Map distinct ``(kind, value, gender)`` entities to collision-free ``(kind, value, surrogate)`` rows.

    A candidate is rejected if it is a real value, is already assigned, or was also generated for a
    smaller value. Only rejected entities are retried, so each iteration is much smaller than the last.
    """
    is_known_given_name = (F.col("kind") == "name") & F.col("value").isin(
        *NAME_TO_GROUP
    )
    reserved = entities.filter(~is_known_given_name).selectExpr(
        "kind", "value AS surrogate"
    )
    pending, assigned = entities, []
    for attempt in count():
        candidates = pending.select(
            "kind",
            "value",
            "gender",
            _generate_surrogate_candidate(secret_key, attempt).alias("surrogate"),
        )
        combined = candidates.unionByName(reserved, allowMissingColumns=True)
        row_num = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("value"))
        )
        checked = materialize(
            combined.withColumn("granted", row_num == 1).filter("value IS NOT NULL")
        )
        assigned.append(checked.filter("granted").select("kind", "value", "surrogate"))
        reserved = reserved.union(assigned[-1].drop("value"))
        pending = checked.filter("NOT granted")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def _generate_surrogate_candidate(secret_key: bytes, attempt: int) -> Column:
    @F.arrow_udf("string")
    def generate_udf(*columns: pa.Array) -> pa.Array:
        entities = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [
                surrogates.generate_surrogate(secret_key, *entity, attempt)
                for entity in entities
            ],
            pa.string(),
        )

    return generate_udf("kind", "value", "gender")


def _derive_key(entities: DataFrame) -> bytes:
    checksums = entities.select(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "kind", "value")) for salt in range(4))
    ).first()
    return repr(tuple(checksums)).encode()


def _extract_mention_rows(text: str) -> Iterator[tuple]:
    """Yield a ``MENTION_SCHEMA`` row per mention, converting code point offsets to byte offsets."""
    prev_char_end = byte_end = 0
    for mention in find_mentions(text):
        raw_value = text[mention.start : mention.end]
        byte_start = byte_end + len(text[prev_char_end : mention.start].encode())
        prev_char_end = mention.end
        byte_end = byte_start + len(raw_value.encode())
        yield byte_start, byte_end, mention.kind, mention.value, mention.gender, raw_value
