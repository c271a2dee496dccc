from pyspark.sql import DataFrameWriter

from lotflow.session import FREE_SHUFFLES, stage


def test_shuffled_rows_are_freed_after_each_step(spark, monkeypatch):
    seen = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(FREE_SHUFFLES)), write(self, path)))
    before = spark.conf.get(FREE_SHUFFLES)
    assert stage(spark.range(9).repartition(3), "rows").count() == 9
    assert seen == ["true"] and spark.conf.get(FREE_SHUFFLES) == before
