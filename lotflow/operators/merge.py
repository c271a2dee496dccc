"""Generic merges over any table and key.

Keep-first and first-non-null are written as aggregations of ordered
structs rather than ranking windows: the aggregation combines partially on
the map side, so a key that holds a third of all rows (for example the group
of listings with no key at all) still spreads over every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.session import stage

from lotflow.functions.parse import sentinel_text, sentinel_timestamp


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The whole earliest row per key; NULL keys compare equal.

    ``order`` must be unique within a key for the result to be determined.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(_cols(order))])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*others), rank).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])
            .select(*df.columns))


def first_non_null(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   order: Sequence[str | Column], carry: dict[str, Column] | None = None) -> DataFrame:
    """Merge partial rows: each column independently takes its first non-null
    value in ``order``; all NULL gives NULL.  NULL keys form one group.

    ``carry`` adds further aggregate columns to the same grouping.
    """
    order_cols = _cols(order)
    aggs = []
    for c in columns:
        pick = F.when(F.col(c).isNotNull(),
                      F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], F.col(c).alias("_v")))
        aggs.append(F.min(pick).getField("_v").alias(c))
    for name, agg in (carry or {}).items():
        aggs.append(agg.alias(name))
    return df.groupBy(*keys).agg(*aggs)


def dedup_all_columns(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per distinct row, comparing every column; NULL equals NULL."""
    if count_as is None:
        return df.dropDuplicates()
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as))


def union_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old rows then new rows matched by column name; a missing column is NULL."""
    return old.unionByName(new, allowMissingColumns=True)


def _keys_only(target: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Distinct keys of a target, so one heavily repeated key never piles
    into a single join task."""
    cols = _cols(keys)
    return target.select(*[c.alias(f"_k{i}") for i, c in enumerate(cols)]).dropDuplicates()


def anti_join(df: DataFrame, target: DataFrame, keys: Sequence[str | Column],
              target_keys: Sequence[str | Column] | None = None,
              null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key has no equal among the target's keys.

    Keys may be expressions (case folding, sentinels).  With ``null_safe``
    a NULL key part matches a NULL.
    """
    left = _cols(keys)
    right = _keys_only(target, target_keys if target_keys is not None else keys)
    conds = []
    for i, c in enumerate(left):
        r = right[f"_k{i}"]
        conds.append(c.eqNullSafe(r) if null_safe else c == r)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.join(right, cond, "left_anti")


def anti_join_exact(df: DataFrame, target: DataFrame, keys: Sequence[str],
                    null_safe: bool = False) -> DataFrame:
    return anti_join(df, target, keys, null_safe=null_safe)


def anti_join_normalized(df: DataFrame, target: DataFrame, key: str,
                         also: Sequence[str] = (), null_safe: bool = False) -> DataFrame:
    """Anti-join on the upper-case form of ``key`` plus exact ``also`` columns."""
    keys = [F.upper(F.col(key))] + _cols(also)
    return anti_join(df, target, keys, null_safe=null_safe)


def anti_join_scoped(df: DataFrame, target: DataFrame, keys: Sequence[str], source: str,
                     null_safe: bool = True) -> DataFrame:
    """Only target rows of one ``source`` can block a row."""
    return anti_join(df, target.filter(F.col("source") == source), keys, null_safe=null_safe)


#: Bits of the map that a sieve sends to every task: 16 MB at most, however large the batch.
SIEVE_BITS = 1 << 27


def sieve(target: DataFrame, target_key: Column, batch: DataFrame, key: Column) -> DataFrame:
    """The target's rows whose key may occur in the batch; few others pass, and no match is lost.

    Hashes of the batch's keys set bits of a map of bounded size, and each target
    row looks up its own bit where it was read.  So only about the rows that can
    match reach a join, not the whole target.  Rows with a NULL key do not pass.
    """
    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(SIEVE_BITS)) + 1

    maps = (batch.where(key.isNotNull()).select(place(key).alias("_at"))
            .groupBy(F.bitmap_bucket_number("_at").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_map")))
    at = place(target_key)
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = target.where(target_key.isNotNull()).join(F.broadcast(maps), F.bitmap_bucket_number(at) == F.col("_bucket"))
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*[target[c] for c in target.columns])


def load_outcomes(df: DataFrame, loaded: DataFrame, loaded_key: Sequence[str], key: Sequence[str],
                  batch: Sequence[str], skip_null: Column) -> DataFrame:
    """``df`` with the ``outcome`` of loading each row by the rule "the first batch wins".

    ``already_loaded``: the target ``loaded`` holds its ``loaded_key`` (NULL equals
    NULL).  ``earlier_batch``: an earlier batch has the same ``key``; rows where
    ``skip_null`` is true never give way.  ``inserted``: all others.
    """
    held = _keys_only(loaded, loaded_key).withColumn("_held", F.lit(True))
    order = F.struct(*batch)
    firsts = (df.where(~skip_null).groupBy(*[F.col(c).alias(f"_f{i}") for i, c in enumerate(key)])
              .agg(F.min(order).alias("_first")))
    rows = df.join(held, reduce(and_, [df[c].eqNullSafe(held[f"_k{i}"]) for i, c in enumerate(loaded_key)]), "left")
    rows = rows.join(firsts, reduce(and_, [df[c].eqNullSafe(firsts[f"_f{i}"]) for i, c in enumerate(key)]), "left")
    outcome = (F.when(F.col("_held"), "already_loaded")
               .when(~skip_null & (order != F.col("_first")), "earlier_batch").otherwise("inserted"))
    return rows.select(*[df[c] for c in df.columns], outcome.alias("outcome"))


def sentinel_key(df: DataFrame, text_cols: Sequence[str], ts_cols: Sequence[str],
                 names: Sequence[str]) -> list[Column]:
    """Matching key with NULL text as '' and a NULL timestamp as 2020-01-01."""
    out = []
    for c, n in zip(list(text_cols) + list(ts_cols), names):
        expr = sentinel_text(c) if c in text_cols else sentinel_timestamp(c)
        out.append(expr.alias(n))
    return out


def first_batch_wins(df: DataFrame, key: Sequence[str | Column], batch: Sequence[str | Column],
                     skip_null: Column | None = None) -> DataFrame:
    """Keep, for each key, every row of the earliest batch holding it.

    Rows where ``skip_null`` is true never matched a key and all stay.  The
    earliest batch per key is found by a partial aggregation and joined
    back, so a hot key does not serialise on one task.
    """
    key_cols = _cols(key)
    names = [f"_fk{i}" for i in range(len(key_cols))]
    batch_struct = F.struct(*[b.alias(f"_b{i}") for i, b in enumerate(_cols(batch))])
    tagged = df.select("*", *[k.alias(n) for k, n in zip(key_cols, names)],
                       batch_struct.alias("_batch"))
    if skip_null is not None:
        tagged = tagged.withColumn("_skip", skip_null)
    else:
        tagged = tagged.withColumn("_skip", F.lit(False))
    firsts = (tagged.filter(~F.col("_skip")).groupBy(*names)
              .agg(F.min("_batch").alias("_first_batch")))
    conds = [tagged[n].eqNullSafe(firsts[n]) for n in names]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    keyed = (tagged.filter(~F.col("_skip")).join(firsts, cond, "inner")
             .filter(F.col("_batch") == F.col("_first_batch")))
    keyed = keyed.select(*[tagged[c] for c in df.columns])
    skipped = tagged.filter(F.col("_skip")).select(*df.columns)
    return keyed.unionByName(skipped)


def sequential_ids(df: DataFrame, order: Sequence[str | Column], start: Column | int,
                   id_col: str, partitions: int | None = None) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order`` (unique) without a
    single-task global window.

    Rows are range-partitioned on the order, numbered within each range,
    and offset by the sizes of the ranges before it.  Only one row per range
    reaches the small offset computation.
    """
    order_cols = _cols(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    # Stored once: another look at ``ranged`` may sample other range bounds.
    local = stage(ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))), "numbered")
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def max_survivorship(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key; each column independently takes its maximum."""
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in columns])


def any_true(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """True if any row is true, false if some is false, NULL if all NULL."""
    return df.groupBy(key).agg(*[F.bool_or(c).alias(c) for c in columns])
