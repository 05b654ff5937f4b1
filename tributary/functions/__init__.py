"""Column expressions shared by the operators (all JVM-side)."""

from tributary.functions.csv import (
    FIELD_PATTERN,
    RECORD_PATTERN,
    decode_utf8,
    first_record,
    is_utf8,
    join_fields,
    split_fields,
    split_records,
)
from tributary.functions.people import (
    BAD_AGE,
    BAD_NAME,
    MISSING_AGE,
    MISSING_NAME,
    RAW_PERSON_DDL,
    record_line,
    split_name,
    strict_int,
)

__all__ = [
    "FIELD_PATTERN",
    "RECORD_PATTERN",
    "decode_utf8",
    "first_record",
    "is_utf8",
    "join_fields",
    "split_fields",
    "split_records",
    "BAD_AGE",
    "BAD_NAME",
    "MISSING_AGE",
    "MISSING_NAME",
    "RAW_PERSON_DDL",
    "record_line",
    "split_name",
    "strict_int",
]
