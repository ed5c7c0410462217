"""Column expression helpers for arrays and literal lookup maps."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def coalesce_to_empty(array_col: ColumnOrName) -> Column:
    return F.coalesce(array_col, F.array())


def count_entries(array_col: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def first_entry(array_col: ColumnOrName) -> Column:
    return F.get(array_col, 0)


def compact_array(*cols: ColumnOrName) -> Column:
    """Build an array of the non-null values."""
    return F.array_compact(F.array(*cols))


def names_of_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return compact_array(
        *(F.when(condition, name) for name, condition in conditions.items())
    ).cast("array<string>")


def struct_of(**fields: ColumnOrName) -> Column:
    return F.named_struct(
        *(part for name, value in fields.items() for part in (F.lit(name), value))
    )


def with_positions(array_col: ColumnOrName, field_name: str) -> Column:
    """Add each struct's 1-based array position as the field ``field_name``."""
    return F.transform(
        array_col, lambda element, index: element.withField(field_name, index + 1)
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_code(code: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up ``code`` in a static mapping, falling back to ``default``."""
    lookup = F.create_map(*(F.lit(part) for pair in mapping.items() for part in pair))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))
