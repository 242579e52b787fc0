"""Strict parsing of JSON Lines (one object per line) against a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from basketry.functions.evaluation import evaluate_once
from basketry.functions.times import parse_utc
from basketry.sources.lines import LINE_FEED, read_lines

BUSINESS_SCHEMA = (
    StructType().add("business_id", StringType()).add("state", StringType())
)
REVIEW_IDS_SCHEMA = (
    StructType().add("user_id", StringType()).add("business_id", StringType())
)
REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        *REVIEW_IDS_SCHEMA,
        StructField("stars", IntegerType()),
        StructField("date", TimestampType()),
    ]
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_KEY = "_end_of_line"


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines as ``(file_path, line, status, ...)``; see :func:`parse_json_lines`."""
    # Only a line feed ends a record, because JSON treats a carriage return as whitespace.
    lines = read_lines(spark, path, LINE_FEED)
    return parse_json_lines(lines.replace("\r", "", "line"), schema)


def parse_json_lines(
    lines: DataFrame, schema: StructType, required: tuple[str, ...] = ()
) -> DataFrame:
    """Parse the ``line`` column, adding ``status`` and the schema's top-level fields.

    The status is ``blank``, ``malformed`` (not exactly one JSON object), ``incomplete`` (a
    ``required`` field is null) or ``ok``. An invalid field never affects the others: a string field
    accepts any value as compact JSON, and an invalid integer or timestamp becomes null.
    """
    # Spark's parser stops after the first value and ignores trailing content. To detect that, wrap
    # the line in a two-element array and check that the second element, a sentinel, is intact.
    sentinel = xxhash64("line").cast("string")
    wrapped = concat(lit("["), "line", lit(f',{{"{_END_KEY}":"'), sentinel, lit('"}]'))
    raw_schema = StructType([_to_raw_field(field) for field in schema]).add(
        _END_KEY, StringType()
    )
    values = from_json(wrapped, ArrayType(raw_schema), _STRICT_JSON_OPTIONS)
    parsed = lines.withColumn("_values", evaluate_once(values))

    is_well_formed = (array_size("_values") == 2) & (
        get("_values", 1)[_END_KEY] == sentinel
    )
    record = col("_record")
    status = when(coalesce(trim("line"), lit("")) == "", "blank")
    status = status.when(record.isNull(), "malformed")
    for name in required:
        status = status.when(record[name].isNull(), "incomplete")
    return parsed.withColumn("_record", when(is_well_formed, get("_values", 0))).select(
        *lines.columns,
        status.otherwise("ok").alias("status"),
        *(
            _cast_raw_value(record[field.name], field.dataType).alias(field.name)
            for field in schema
        ),
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse reviews, renaming ``date`` to ``reviewed_at``. User and business ids are required."""
    parsed = parse_json_lines(lines, REVIEW_SCHEMA, required=("user_id", "business_id"))
    return parsed.withColumnRenamed("date", "reviewed_at")


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Parse business listings. ``business_id`` and ``state`` are required."""
    return parse_json_lines(lines, BUSINESS_SCHEMA, required=("business_id", "state"))


def _to_raw_field(field: StructField) -> StructField:
    """Widen a field to accept any JSON value.

    Integer fields become variants, which still distinguish ``5`` from ``"5"`` and ``5.0``.
    """
    if isinstance(field.dataType, IntegralType):
        return StructField(field.name, VariantType())
    if isinstance(field.dataType, (StringType, TimestampType)):
        return StructField(field.name, StringType())
    raise TypeError(f"{field.name} must be a string, an integer or a timestamp")


def _cast_raw_value(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return when(schema_of_variant(raw) == "BIGINT", raw.try_cast(data_type))
    return parse_utc(raw) if isinstance(data_type, TimestampType) else raw
