"""Text cleaning, name normalisation and list packing, as Column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotflow.schemas import LIST_SEP

# Two-character escapes backslash-n and backslash-r, then any LF, CR or other
# backslash: each becomes one space in delimited text.
_CONTROL = r"\\[nr]|[\n\r\\]"

# Text that reads as a missing value: the empty string and the usual
# spreadsheet and dataframe markers, matched exactly.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_text(c: Column | str, delimiter: str) -> Column:
    """Make text safe for a delimited file.

    Escapes ``\\n``/``\\r``, line breaks and backslashes become one space each,
    then the delimiter becomes ``_``.  Nothing is trimmed; NULL stays NULL.
    """
    cleaned = F.regexp_replace(_col(c), _CONTROL, " ")
    return F.replace(cleaned, F.lit(delimiter), F.lit("_"))


def null_tokens(c: Column | str, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)) | c.isNull(), c)


def normalize_name(c: Column | str) -> Column:
    """Upper case with surrounding spaces (not tabs) removed."""
    return F.upper(F.trim(_col(c)))


def pack_list(values: Column) -> Column:
    """Join the non-null elements with the list separator; no list gives ''."""
    return F.coalesce(F.array_join(values, LIST_SEP), F.lit(""))


def unpack_list(c: Column | str) -> Column:
    """Split packed text on the literal separator, keeping order."""
    return F.split(_col(c), re.escape(LIST_SEP), -1)


def array_first_non_null(values: Column) -> Column:
    """First non-null element (1-based), NULL for a missing or empty list."""
    return F.try_element_at(F.array_compact(values), F.lit(1))
