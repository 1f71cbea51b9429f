"""Conversion of a source table to a target schema.

Every load first converts its source to the target's business columns. The conversion is one
``select`` of built-in expressions, so it stays inside whole-stage code generation:

* integral targets accept only an optional sign followed by digits; anything else, or a value
  that overflows, fails the job;
* decimal and floating targets accept decimal or exponent notation; decimals round half up;
  text that is not a number, or does not fit, fails the job;
* date targets are parsed with a pattern (default ``dd-MMM-yy``); a one-digit day and a
  four-digit year are also accepted, month names match in any case, and a two-digit year falls
  into the hundred years starting at ``century_start``; text that is impossible or does not
  match the whole pattern gives NULL;
* timestamp targets are parsed with a pattern (default ``yyyy-MM-dd' 'HH:mm:ss``) in the
  session time zone; text that does not match the whole pattern gives NULL;
* string targets receive the value's text form;
* NULL always stays NULL.

Columns are matched by name ignoring case and emitted in target order; a missing target column
raises, extra source columns are dropped unless listed in ``keep``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DATE_PATTERN = "dd-MMM-yy"
DEFAULT_TIMESTAMP_PATTERN = "yyyy-MM-dd' 'HH:mm:ss"

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)
TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)


class ConformError(ValueError):
    """The source cannot be converted to the target schema."""


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("NULL"))))


def parse_integer(col: Column, dtype: T.DataType = T.LongType(), name: str = "value") -> Column:
    """Strict integer text: an optional sign and digits; leading zeros allowed; fails otherwise."""
    value = col.try_cast(dtype)
    return (
        F.when(col.isNull(), F.lit(None).cast(dtype))
        .when(col.rlike(INTEGER_TEXT) & value.isNotNull(), value)
        .otherwise(_fail(f"cannot convert {name} to {dtype.simpleString()}: ", col))
    )


def parse_number(col: Column, dtype: T.DataType, name: str = "value") -> Column:
    """Strict decimal or floating text; decimals round half up; fails on junk or overflow."""
    value = col.try_cast(dtype)
    return (
        F.when(col.isNull(), F.lit(None).cast(dtype))
        .when(col.rlike(NUMBER_TEXT) & value.isNotNull(), value)
        .otherwise(_fail(f"cannot convert {name} to {dtype.simpleString()}: ", col))
    )


def _two_digit_year(pattern: str) -> bool:
    letters = re.sub(r"'[^']*'", "", pattern)
    return "yy" in letters and "yyy" not in letters


def date_patterns(pattern: str) -> list[tuple[str, bool]]:
    """Patterns tried in turn for a date pattern, each with whether its year has two digits.

    A two-digit day field also accepts one digit, and a two-digit year field also accepts a
    four-digit year, as a lenient calendar parser would.
    """
    relaxed = pattern.replace("dd", "d") if "ddd" not in pattern else pattern
    if _two_digit_year(pattern):
        return [(relaxed, True), (relaxed.replace("yy", "yyyy"), False)]
    return [(relaxed, False)]


def parse_date(col: Column, pattern: str | None = None, century_start: int = 1944) -> Column:
    """Date text to a date; NULL when the text is impossible or does not match the whole pattern.

    Two-digit years fall into ``[century_start, century_start + 100)``.
    """
    pattern = pattern or DEFAULT_DATE_PATTERN
    candidates = []
    for variant, short_year in date_patterns(pattern):
        parsed = F.try_to_date(col, variant)
        if short_year:
            # The parser reads yy as 2000-2099; move results past the window back a century.
            parsed = F.when(F.year(parsed) >= century_start + 100, F.add_months(parsed, -1200)).otherwise(
                F.when(F.year(parsed) < century_start, F.add_months(parsed, 1200)).otherwise(parsed)
            )
        if pattern.startswith("d"):  # the parser also takes longer day numbers
            parsed = F.when(col.rlike("^[0-9]{1,2}(?![0-9])"), parsed)
        candidates.append(parsed)
    return F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]


def parse_timestamp(col: Column, pattern: str | None = None, ntz: bool = False) -> Column:
    """Timestamp text to a timestamp; NULL when it does not match the whole pattern."""
    parsed = F.try_to_timestamp(col, F.lit(pattern or DEFAULT_TIMESTAMP_PATTERN))
    return parsed.cast(T.TimestampNTZType()) if ntz else parsed


def to_text(col: Column, dtype: T.DataType) -> Column:
    """The text form of a typed value: plain digits, decimals with their scale, ISO dates."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    return col.cast("string")


def convert(col: Column, source: T.DataType, target: T.DataType, name: str = "value",
            pattern: str | None = None, century_start: int = 1944) -> Column:
    """One column from ``source`` type to ``target`` type by the rules of this module."""
    if source == target and pattern is None:
        return col
    text_source = isinstance(source, T.StringType)
    if isinstance(target, T.StringType):
        return to_text(col, source)
    if isinstance(target, INTEGRAL_TYPES):
        return parse_integer(col, target, name) if text_source else col.cast(target)
    if isinstance(target, (T.DecimalType,) + FRACTIONAL_TYPES):
        return parse_number(col, target, name) if text_source else col.cast(target)
    if isinstance(target, T.DateType):
        if text_source:
            return parse_date(col, pattern, century_start)
        return F.to_date(col) if isinstance(source, TIMESTAMP_TYPES) else col.cast(target)
    if isinstance(target, TIMESTAMP_TYPES):
        if text_source:
            return parse_timestamp(col, pattern, ntz=isinstance(target, T.TimestampNTZType))
        return col.cast(target)
    return col.cast(target)


def loses_value(col: Column, source: T.DataType, target: T.DataType, pattern: str | None = None,
                century_start: int = 1944) -> Column:
    """Whether ``convert`` would fail on a value, or turn one that is not NULL into NULL."""
    if isinstance(target, T.StringType) or (source == target and pattern is None):
        return F.lit(False)
    converted = col.try_cast(target)
    if isinstance(source, T.StringType):
        if isinstance(target, INTEGRAL_TYPES):
            converted = F.when(col.rlike(INTEGER_TEXT), converted)
        elif isinstance(target, (T.DecimalType,) + FRACTIONAL_TYPES):
            converted = F.when(col.rlike(NUMBER_TEXT), converted)
        elif isinstance(target, (T.DateType,) + TIMESTAMP_TYPES):
            converted = convert(col, source, target, pattern=pattern, century_start=century_start)
    return col.isNotNull() & converted.isNull()


def conversion_problems(df: DataFrame, schema: T.StructType, formats: dict[str, str] | None = None,
                        century_start: int = 1944) -> Column:
    """All values of a row that ``conform`` would fail on or lose: an array of ``column_name`` and ``value``.

    The name is the target column's, the value the source's text, unchanged.
    """
    formats = {k.lower(): v for k, v in (formats or {}).items()}
    by_name = {f.name.lower(): f for f in df.schema.fields}
    found = []
    for field in schema.fields:
        source = by_name[field.name.lower()]
        col = F.col(f"`{source.name}`")
        bad = loses_value(col, source.dataType, field.dataType, formats.get(field.name.lower()), century_start)
        found.append(F.when(bad, problem(field.name, col, source.dataType)))
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def problem(name: str, col: Column, dtype: T.DataType) -> Column:
    return F.struct(F.lit(name).alias("column_name"), to_text(col, dtype).alias("value"))


def parse_formats(text: str | None) -> dict[str, str]:
    """Per-column patterns written as ``col="pattern"|col="pattern"``; keys lower-cased."""
    formats: dict[str, str] = {}
    if text is None or not text.strip():
        return formats
    for entry in text.split("|"):
        match = re.fullmatch(r'\s*([A-Za-z_][A-Za-z0-9_]*)\s*=\s*"(.*)"\s*', entry)
        if not match:
            raise ConformError(f"format entry must read col=\"pattern\": {entry!r}")
        formats[match.group(1).lower()] = match.group(2)
    return formats


def conform(df: DataFrame, schema: T.StructType, formats: dict[str, str] | None = None,
            century_start: int = 1944, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Convert ``df`` to ``schema``: one row per input row, columns in target order.

    ``formats`` maps column names (any case) to date or timestamp patterns that replace the
    defaults for that column only. ``keep`` lists extra source columns to carry unchanged
    after the target columns (for example the order columns of a transactional load).
    """
    formats = {k.lower(): v for k, v in (formats or {}).items()}
    by_name = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name]
    if missing:
        raise ConformError(f"source lacks target columns {missing}")
    columns = []
    for field in schema.fields:
        src = by_name[field.name.lower()]
        expr = convert(F.col(f"`{src.name}`"), src.dataType, field.dataType, field.name,
                       formats.get(field.name.lower()), century_start)
        columns.append(expr.alias(field.name))
    targets = {f.name.lower() for f in schema.fields}
    for extra in keep:
        if extra.lower() in targets:
            continue
        if extra.lower() not in by_name:
            raise ConformError(f"source lacks column {extra!r}")
        columns.append(F.col(f"`{by_name[extra.lower()].name}`"))
    return df.select(*columns)
