"""Parse JSON using variants, which preserve each value's type and isolate failures to individual values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tenderspark.functions.arrays import ColumnOrName, let, coalesce_to_empty
from tenderspark.functions.dates import landed_time, leading_day
from tenderspark.schemas import DATE, STRING, TIMESTAMP

TEXT_PARSERS = {TIMESTAMP: landed_time, DATE: leading_day}
END_OF_TEXT_SENTINEL = "<end of text>"

JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Java optimizes greedy character classes but not possessive ones, so the enclosing groups prevent backtracking.
JSON_STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'
SPLIT_DEPTH = 32
STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
    **dict.fromkeys(("allowSingleQuotes", "allowNonNumericNumbers"), "false"),
    "columnNameOfCorruptRecord": "malformed",
}


def parse_json_strict(text: ColumnOrName, data_type: str = "variant") -> Column:
    """Parse exactly one JSON value as ``data_type``. Return null for invalid input or an incompatible type.

    Spark stops parsing after the first value. To detect trailing content, the input is wrapped in an
    array and followed by a sentinel, which must parse as the second element.
    """

    def unwrap_value(wrapped: Column) -> Column:
        is_single_value = (
            F.try_variant_get(wrapped, "$[1]", "string") == END_OF_TEXT_SENTINEL
        )
        return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", data_type))

    return let(
        F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(f',"{END_OF_TEXT_SENTINEL}"]'))
        ),
        unwrap_value,
    )


def split_json_array(text: ColumnOrName) -> Column:
    """Split a JSON array into raw, unvalidated element strings. Return null if the input is not an array.

    Splitting uses a regex, so parser limits do not apply to the array as a whole. Arrays with elements
    nested deeper than ``SPLIT_DEPTH`` fall back to the parser, and their elements are re-serialized.
    """
    nested_pattern = "(?!)"
    for _ in range(SPLIT_DEPTH):
        nested_pattern = (
            rf'[\[{{](?:{JSON_STRING_PATTERN}|[^"\[\]{{}}]+|{nested_pattern})*+[\]}}]'
        )
    element_pattern = rf"{JSON_WHITESPACE_PATTERN}({nested_pattern}|{JSON_STRING_PATTERN}|[\w.+-]++){JSON_WHITESPACE_PATTERN}"
    array_start = rf"\A{JSON_WHITESPACE_PATTERN}\["
    array_end = rf"{JSON_WHITESPACE_PATTERN}\]{JSON_WHITESPACE_PATTERN}\z"
    # Each match is anchored to the end of the previous one. Only the closing bracket yields an empty group.
    token_pattern = rf"\G(?:(?:{array_start}|(?!\A),){element_pattern}|(?:{array_start}|(?!\A)){array_end})"
    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 1)
    raw_elements = let(
        tokens,
        lambda matches: F.when(
            F.array_contains(matches, ""), F.array_remove(matches, "")
        ),
    )
    return F.coalesce(
        raw_elements,
        F.transform(
            parse_json_strict(text, "array<variant>"),
            lambda element: F.to_json(element),
        ),
    )


def is_json(text: Column) -> Column:
    """Check whether a string is well-formed JSON, even if it exceeds the variant size limit."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    parsed = F.from_json(wrapped, "other int, malformed string", STRICT_JSON_OPTIONS)
    return let(parsed, lambda row: F.isnull(row["malformed"]))


def parse_large_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct, even if it exceeds the variant size limit. Return null for other input."""
    # Trailing content could close either the object wrapper or the array wrapper early, but never both.
    is_single_value = is_json(text) & is_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(
        text.rlike(rf"\A{JSON_WHITESPACE_PATTERN}\{{") & is_single_value,
        F.from_json(text, schema, STRICT_JSON_OPTIONS),
    )


def json_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def get_json_field(value: ColumnOrName, key: str, data_type: str = "variant") -> Column:
    """Return a field of a JSON object, or null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f'$["{key}"]', data_type)


def is_json_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value of a JSON integer, or null for any other type, including ``"4"`` and ``4.0``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the value of a JSON number, or null for any other type."""
    return F.when(
        F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        value.cast("double"),
    )


def json_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def with_temporal_types_as_strings(data_type: DataType) -> DataType:
    """Recursively replace date and timestamp types with strings to match their JSON representation."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_temporal_types_as_strings(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_temporal_types_as_strings(data_type.elementType))
    return STRING if data_type in TEXT_PARSERS else data_type


def needs_conversion(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType | StructType) or data_type in TEXT_PARSERS


def convert_json_value(value: Column, data_type: DataType) -> Column:
    """Parse the dates and timestamps in a value read using :func:`with_temporal_types_as_strings`.

    Null array elements are dropped before conversion, and null arrays become empty.
    """
    if isinstance(data_type, StructType):
        converted = value
        for field in data_type:
            if needs_conversion(field.dataType):
                converted = converted.withField(
                    field.name, convert_json_value(value[field.name], field.dataType)
                )
        return converted
    if isinstance(data_type, ArrayType):
        return F.transform(
            coalesce_to_empty(F.array_compact(value)),
            lambda element: convert_json_value(element, data_type.elementType),
        )
    return TEXT_PARSERS[data_type](value) if data_type in TEXT_PARSERS else value
