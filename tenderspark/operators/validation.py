"""Validate JSON records against declarative rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark.functions import variants
from tenderspark.functions.arrays import let, names_of_true_conditions
from tenderspark.functions.dates import landed_time
from tenderspark.functions.text import WHITE_SPACE
from tenderspark.operators.projection import with_computed

# A strict parser for each rule type. Each returns null on a type mismatch.
TYPE_READERS = {
    "string": variants.json_string,
    "integer": variants.json_integer,
    "number": variants.json_number,
    "boolean": variants.json_boolean,
    "time": lambda value: landed_time(variants.json_string(value)),
    "array": variants.json_elements,
}


@dataclass(frozen=True)
class Rule:
    """A validation rule for one key of a JSON object. Types are strict: the string ``"4"`` is not an integer.

    A key that is not ``required`` may be missing or null. ``pattern`` is a regex that must match somewhere
    in a string value, and ``items`` holds the rules for each object in an array.
    """

    key: str
    type: str
    required: bool = True
    pattern: str | None = None
    allowed: tuple = ()
    minimum: float | None = None
    maximum: float | None = None
    items: tuple["Rule", ...] = ()

    def holds_for(self, record: Column) -> Column:
        field = variants.get_json_field(record, self.key)
        is_valid = F.coalesce(
            let(let(field, TYPE_READERS[self.type]), self._accepts), F.lit(False)
        )
        return (
            is_valid
            if self.required
            else is_valid | F.isnull(field) | F.is_variant_null(field)
        )

    def _accepts(self, value: Column) -> Column:
        conditions = [F.isnotnull(value)]
        if self.pattern is not None:
            conditions.append(value.rlike(self.pattern))
        if self.allowed:
            conditions.append(value.isin(*self.allowed))
        if self.minimum is not None:
            conditions.append(value >= self.minimum)
        if self.maximum is not None:
            conditions.append(value <= self.maximum)
        if self.items:
            conditions.append(F.forall(value, self._accepts_item))
        return reduce(and_, conditions)

    def _accepts_item(self, item: Column) -> Column:
        return reduce(
            and_,
            (rule.holds_for(item) for rule in self.items),
            variants.is_json_object(item),
        )


TOO_LARGE = "(too large)"
NOT_EMPTY = "(?s)."
NOT_BLANK = f"[^{WHITE_SPACE}]"

LANDING_RULES = (
    Rule("script_name", "string", pattern=NOT_EMPTY),
    Rule("local_title", "string", pattern=NOT_EMPTY),
    Rule("notice_type", "integer", minimum=0, maximum=16),
    Rule("publish_date", "time"),
    Rule("vat", "number", required=False, minimum=0, maximum=100),
    Rule(
        "cpvs",
        "array",
        required=False,
        items=(Rule("cpv_code", "string", pattern=r"\A[0-9]{8}\z"),),
    ),
)

FEED_RULES = (
    Rule("country", "string", pattern=r"\A[A-Z]{2}\z"),
    Rule("currency", "string", required=False, pattern=r"\A[A-Z]{3}\z"),
    Rule("localTitle", "string", pattern=NOT_BLANK),
    Rule("tenderURL", "string", pattern=r"\Ahttps?://"),
    Rule("title", "string", pattern=NOT_BLANK),
)


def validate_records(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate the variant column ``record``, adding ``status`` and ``errors`` (the comma-separated keys that failed).

    The status is ``valid`` or ``invalid``. A row with ``json_text`` but no record is invalid with the error ``TOO_LARGE``.
    A row with neither represents an unreadable file and gets the status ``failed``.
    """
    record = F.col("record")
    violations = {}
    for rule in rules:
        violations[rule.key] = violations.get(rule.key, F.lit(False)) | ~rule.holds_for(
            record
        )
    errors = F.when(
        F.isnotnull(record), F.array_join(names_of_true_conditions(violations), ",")
    )
    validated = with_computed(
        df, errors=errors.when(F.isnotnull("json_text"), TOO_LARGE)
    )
    return validated.withColumn(
        "status",
        F.expr(
            "CASE WHEN errors IS NULL THEN 'failed' WHEN errors = '' THEN 'valid' ELSE 'invalid' END"
        ),
    )
