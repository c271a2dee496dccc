"""Column -> Column functions used by every load."""

from lotflow.functions.parse import (
    boolean_to_date,
    flag_to_boolean,
    flag_to_date,
    odometer_miles,
    parse_boolean,
    parse_integer,
    parse_money,
    parse_timestamp,
    parse_us_date,
    sentinel_text,
    sentinel_timestamp,
)
from lotflow.functions.text import (
    DEFAULT_NULL_TOKENS,
    array_first_non_null,
    normalize_name,
    null_tokens,
    pack_list,
    sanitize_text,
    unpack_list,
)

__all__ = [
    "DEFAULT_NULL_TOKENS", "array_first_non_null", "boolean_to_date", "flag_to_boolean",
    "flag_to_date", "normalize_name", "null_tokens", "odometer_miles", "pack_list",
    "parse_boolean", "parse_integer", "parse_money", "parse_timestamp", "parse_us_date",
    "sanitize_text", "sentinel_text", "sentinel_timestamp", "unpack_list",
]
