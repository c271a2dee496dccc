"""Generic merges: keep-first, first-non-null, anti-joins, batch order and ids.

Inputs are small rows built here, with NULL keys, repeats and one hot key.
"""

import random

from pyspark.sql import functions as F

from lotflow.operators import merge as M


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_keep_first_null_keys_and_hot_key(spark):
    data = [(None, 3, "c"), (None, 1, "a"), ("k", 2, "b"), ("k", 1, "first")]
    data += [("hot", i, f"v{i}") for i in range(500, 0, -1)]
    df = spark.createDataFrame(data, "key string, ord int, v string")
    got = rows(M.keep_first(df, ["key"], ["ord"]), "key", "v")
    assert got == sorted([(None, "a"), ("k", "first"), ("hot", "v1")], key=repr)


def test_keep_first_ignores_partitioning(spark):
    random.seed(7)
    data = [(random.choice(["a", "b", None]), random.choice([1, 2, None]), i, f"x{i}") for i in range(300)]
    df = spark.createDataFrame(data, "k1 string, k2 int, ord int, v string")
    expected = rows(M.keep_first(df.coalesce(1), ["k1", "k2"], ["ord"]), "k1", "k2", "v")
    for n in (3, 17):
        assert rows(M.keep_first(df.repartition(n), ["k1", "k2"], ["ord"]), "k1", "k2", "v") == expected


def test_first_non_null_columns_independent(spark):
    df = spark.createDataFrame([("V", 1, None, "km"), ("V", 2, "500", "mi"), (None, 1, None, None),
                                (None, 2, "7", None)], "vin string, ord int, mileage string, unit string")
    got = rows(M.first_non_null(df, ["vin"], ["mileage", "unit"], ["ord"]), "vin", "mileage", "unit")
    assert got == sorted([("V", "500", "km"), (None, "7", None)], key=repr)


def test_any_true(spark):
    df = spark.createDataFrame([("a", True), ("a", False), ("b", False), ("b", None), ("c", None)],
                               "vin string, flag boolean")
    assert rows(M.any_true(df, "vin", ["flag"]), "vin", "flag") == [("a", True), ("b", False), ("c", None)]


def test_max_survivorship_binary_order(spark):
    df = spark.createDataFrame([("v", "Blue", 2001), ("v", "Red", None), ("v", "red", 1999)],
                               "vin string, color string, year int")
    assert rows(M.max_survivorship(df, "vin", ["color", "year"]), "vin", "color", "year") == [("v", "red", 2001)]


def test_anti_joins(spark):
    df = spark.createDataFrame([("abc", "d1"), ("ABC", "d1"), (None, "d1"), ("x", None)], "vin string, d string")
    target = spark.createDataFrame([("abc", "d1"), (None, "d1"), ("x", None)], "vin string, d string")
    assert rows(M.anti_join_exact(df, target, ["vin", "d"]), "vin", "d") == sorted(
        [("ABC", "d1"), (None, "d1"), ("x", None)], key=repr)
    assert rows(M.anti_join_exact(df, target, ["vin", "d"], null_safe=True), "vin", "d") == [("ABC", "d1")]
    assert rows(M.anti_join_normalized(df, target.filter("vin = 'abc'"), "vin"), "vin") == sorted(
        [(None,), ("x",)], key=repr)


def test_anti_join_scoped(spark):
    df = spark.createDataFrame([("v", 1), ("w", 1)], "vin string, day int")
    views = spark.createDataFrame([("v", 1, "carguru"), ("w", 1, "other")], "vin string, day int, source string")
    assert rows(M.anti_join_scoped(df, views, ["vin", "day"], "carguru"), "vin") == [("w",)]


def test_first_batch_wins(spark):
    df = spark.createDataFrame(
        [("v", "2024-01-01", 2, 1), ("v", "2024-01-01", 1, 2), ("v", "2024-01-01", 1, 3),
         ("v", "2024-01-02", 0, 4), (None, "2024-01-01", 5, 5), (None, "2024-01-01", 1, 6)],
        "vin string, day string, ord int, id int")
    kept = M.first_batch_wins(df, ["vin", "day"], ["day", "ord"], skip_null=F.col("vin").isNull())
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4, 5, 6]


def test_sequential_ids_match_global_order(spark):
    random.seed(3)
    names = [f"n{random.randrange(10**6):06d}" for _ in range(400)]
    df = spark.createDataFrame([(n, i % 5) for i, n in enumerate(dict.fromkeys(names))], "name string, b int")
    got = M.sequential_ids(df, ["b", "name"], 41, "id", partitions=7).collect()
    ordered = sorted(got, key=lambda r: (r.b, r.name))
    assert [r.id for r in ordered] == list(range(42, 42 + len(ordered)))


def test_union_by_name(spark):
    old = spark.createDataFrame([("a", "1")], "x string, y string")
    new = spark.createDataFrame([("2", "b", "z")], "y string, x string, extra string")
    got = M.union_by_name(old, new)
    assert rows(got, "x", "y", "extra") == [("a", "1", None), ("b", "2", "z")]


def test_dedup_all_columns_counts(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "1")], "x string, y string")
    assert rows(M.dedup_all_columns(df, count_as="n"), "x", "y", "n") == [("a", None, 2), ("b", "1", 1)]


def test_ids_are_dense_with_extra_columns(spark):
    from pyspark.sql import functions as F

    from lotflow.operators.merge import sequential_ids

    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("k"), F.col("id").alias("extra"))
    ids = sequential_ids(rows, ["k"], 0, "n", partitions=16)
    assert tuple(ids.agg(F.count_distinct("n"), F.min("n"), F.max("n"), F.count("*")).first()) == (
        2_000_000, 1, 2_000_000, 2_000_000)
