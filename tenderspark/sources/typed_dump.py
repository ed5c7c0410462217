"""Read database dumps that store every scalar as a string, and cast them to the declared types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tenderspark.schemas import STRING, TIMESTAMP


def as_text_type(data_type: DataType) -> DataType:
    """Recursively replace every scalar type with string."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, as_text_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(as_text_type(data_type.elementType))
    return STRING


def read_dump(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table dump and apply :func:`restore_types`. An empty dump still has the full schema."""
    return restore_types(
        spark.read.format(file_format).schema(as_text_type(schema)).load(path), schema
    )


def restore_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their declared types. Timestamps lose their `` UTC`` suffix without time zone conversion.

    Values that cannot be cast become null and are counted in the row's ``unfit_values``.
    """
    cast_exprs = [
        f"{_try_cast_expr(field.name, field.dataType)} AS {field.name}"
        for field in schema
    ]
    failure_count = (
        " + ".join(
            _cast_failure_expr(field.name, field.dataType)
            for field in schema
            if field.dataType != STRING
        )
        or "0"
    )
    return df.selectExpr(*cast_exprs, f"{failure_count} AS unfit_values")


def count_cast_failures(typed_df: DataFrame) -> int:
    return typed_df.agg(F.sum("unfit_values")).first()[0] or 0


def _try_cast_expr(expr: str, data_type: DataType) -> str:
    if data_type == TIMESTAMP:
        expr = f"substring_index({expr}, ' UTC', 1)"
    return f"try_cast({expr} AS {data_type.simpleString()})"


def _cast_failure_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _cast_failure_expr(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 0, (total, entry) -> total + {_cast_failure_expr('entry', data_type.elementType)}), 0)"
    return f"IF({expr} IS NOT NULL AND {_try_cast_expr(expr, data_type)} IS NULL, 1, 0)"
