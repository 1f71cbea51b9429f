"""Column-level building blocks: type conversion, fingerprints and null-safe comparison."""

from dimweave.functions.compare import key_match, resolve, row_struct, values_match
from dimweave.functions.conform import (
    DEFAULT_DATE_PATTERN,
    DEFAULT_TIMESTAMP_PATTERN,
    ConformError,
    conform,
    convert,
    parse_date,
    parse_formats,
    parse_integer,
    parse_number,
    parse_timestamp,
    to_text,
)
from dimweave.functions.fingerprint import fingerprint_of, row_fingerprint

__all__ = [
    "DEFAULT_DATE_PATTERN", "DEFAULT_TIMESTAMP_PATTERN", "ConformError", "conform", "convert",
    "parse_date", "parse_formats", "parse_integer", "parse_number", "parse_timestamp", "to_text",
    "fingerprint_of", "row_fingerprint", "key_match", "resolve", "row_struct", "values_match",
]
