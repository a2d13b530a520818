"""Loading stored datasets by path with a declared schema, whatever the layout."""

from pyspark.sql import types as T

from admitflow.sources.datasets import load_dataset

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("code", T.StringType()),
                       T.StructField("region", T.StringType()), T.StructField("note", T.StringType())])


def test_layouts_give_the_same_rows(spark, tmp_path):
    rows = [(1, "0012", "甲省", None), (2, "0000", "乙省", "a"), (3, None, None, "b")]
    df = spark.createDataFrame(rows, SCHEMA)
    one = str(tmp_path / "one")
    df.coalesce(1).write.parquet(one)
    parted = str(tmp_path / "parted")
    df.repartition(3).write.partitionBy("region").parquet(parted)
    for path in (one, parted):
        got = sorted(tuple(r) for r in load_dataset(spark, path, SCHEMA).collect())
        assert got == sorted(rows)


def test_missing_columns_are_null_and_extra_columns_dropped(spark, tmp_path):
    path = str(tmp_path / "narrow")
    spark.createDataFrame([(1, "0012", "x")], "id long, code string, extra string").write.parquet(path)
    got = load_dataset(spark, path, SCHEMA)
    assert got.columns == ["id", "code", "region", "note"]
    assert [tuple(r) for r in got.collect()] == [(1, "0012", None, None)]
