"""Native column functions used by the jobs and registered for SQL."""

from keyedflow.functions.scalars import (
    ID_SUFFIX,
    abs_change,
    append_suffix,
    csv_field,
    json_string,
    jvm_split,
    record_number,
    reading_record_text,
    string_hash,
)
from keyedflow.functions.registry import register_functions

__all__ = [
    "ID_SUFFIX",
    "abs_change",
    "append_suffix",
    "csv_field",
    "json_string",
    "jvm_split",
    "record_number",
    "reading_record_text",
    "string_hash",
    "register_functions",
]
