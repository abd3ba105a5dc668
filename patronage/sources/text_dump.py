r"""Reader for database dumps in bulk-copy text format: UTF-8, one row per line, tab-delimited, ``\N`` for null.

Spark's CSV reader cannot decode backslash escapes or distinguish null from the literal string ``\N``, so lines are
parsed with column expressions. Line breaks inside values are escaped, which keeps the files splittable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from patronage.sources.filesystem import SharedPath
from patronage.sources.schemas import SOURCE_SCHEMAS

NULL_MARKER = r"\N"
BACKSLASH = "\\"
# Maps each control character to the letter in its backslash escape sequence.
ESCAPES = {"\b": "b", "\f": "f", "\n": "n", "\r": "r", "\t": "t", "\v": "v"}

_DATE_PATTERN = r"\+?\d{4,}-\d\d-\d\d"


class TextDump:
    """Reads tables from text files at ``<folder>/<name>``. Parsing is strict: any malformed line fails the read."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str] = SOURCE_SCHEMAS,
    ):
        self.spark = spark
        self._folder = SharedPath(spark, folder)
        self._schemas = schemas

    def has(self, name: str) -> bool:
        return (self._folder / name).exists()

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(self._schemas[name])
        lines_df = self.spark.read.text(str(self._folder / name))
        split_df = lines_df.select(
            F.split(F.validate_utf8("value"), "\t", -1).alias("fields")
        )
        n_fields = F.size("fields")
        error_message = F.concat(
            F.lit(f"A line of {name} should have {len(schema)} fields but has "),
            n_fields,
        )
        fields_df = split_df.select(
            F.when(n_fields == len(schema), F.col("fields")).otherwise(
                F.raise_error(error_message)
            )
        )
        return fields_df.toDF("fields").select(
            [
                _parse_field(F.col("fields")[index], field).alias(field.name)
                for index, field in enumerate(schema)
            ]
        )


def _parse_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        has_escapes = text.contains(BACKSLASH)
        stripped = F.regexp_replace(text, rf"\\[\\{''.join(ESCAPES.values())}]", "")
        value = F.when(has_escapes, _unescape(text)).otherwise(text)
        is_valid = ~has_escapes | ~stripped.contains(BACKSLASH)
    else:
        value = text.try_cast(field.dataType)
        pattern = _get_strict_pattern(field.dataType)
        is_valid = (
            value.isNotNull() & text.rlike(f"^{pattern}$")
            if pattern
            else value.isNotNull()
        )
    error_message = F.concat(F.lit(f"Unreadable value in column {field.name}: "), text)
    return (
        F.when(text == NULL_MARKER, None)
        .when(is_valid, value)
        .otherwise(F.raise_error(error_message))
    )


def _get_strict_pattern(data_type: DataType) -> str | None:
    """Return a validation regex for types whose cast silently rounds or completes malformed values, else ``None``."""
    if isinstance(data_type, DecimalType):
        return rf"-?\d+(\.\d{{0,{data_type.scale}}}0*)?"
    if isinstance(data_type, TimestampNTZType):
        return rf"{_DATE_PATTERN} \d\d:\d\d:\d\d(\.\d{{1,6}})?"
    return _DATE_PATTERN if isinstance(data_type, DateType) else None


def _unescape(text: Column) -> Column:
    """Decode escape sequences. Splitting on double backslashes first ensures each remaining backslash starts one."""

    def unescape_segment(segment: Column) -> Column:
        for character, letter in ESCAPES.items():
            segment = F.replace(segment, F.lit(BACKSLASH + letter), F.lit(character))
        return segment

    return F.array_join(
        F.transform(F.split(text, r"\\\\", -1), unescape_segment), BACKSLASH
    )
