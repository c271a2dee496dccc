"""Shaping rows for an all-text landing table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.functions.parse import local_timestamp
from lotflow.functions.text import DEFAULT_NULL_TOKENS, null_tokens, sanitize_text


def stamp_lineage(df: DataFrame, source: str | None, run_ts: dt.datetime) -> DataFrame:
    """Add ``source`` and ``date_entered`` (the run time), only when a source is given."""
    if source is None:
        return df
    return df.withColumns({
        "source": F.lit(source),
        "date_entered": local_timestamp(run_ts),
    })


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; absent names are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in order with lower-case names; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in input: {missing}")
    return df.select(*[F.col(c).alias(c.lower()) for c in columns])


def clean_text(df: DataFrame, delimiter: str, columns: Iterable[str] | None = None,
               tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Sanitise every text column for ``delimiter``, then turn missing-value
    markers into NULL."""
    tokens = list(tokens)
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[
        null_tokens(sanitize_text(F.col(c), delimiter), tokens).alias(c) if c in targets else F.col(c)
        for c in df.columns])


def clean_map_values(m, delimiter: str, tokens: Iterable[str] = DEFAULT_NULL_TOKENS):
    """The same cleaning applied to every value of a map column."""
    tokens = list(tokens)
    return F.transform_values(m, lambda _, v: null_tokens(sanitize_text(v, delimiter), tokens))


def to_text(c, data_type: T.DataType):
    """Text form of a typed value; NULL stays NULL."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text: integers as digits, dates as yyyy-MM-dd,
    timestamps as yyyy-MM-dd HH:mm:ss with a fraction only when non-zero."""
    return df.select(*[to_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
