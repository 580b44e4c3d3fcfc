"""Global numbering matches a sort, even when one key holds most rows."""

from pyspark.sql import functions as F

from scorebook.operators.sequence import number_rows, number_within_groups


def test_number_rows_dense_and_ordered(spark):
    df = spark.range(0, 3000).select((F.col("id") % 7).alias("k"),
                                     F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("v"))
    got = sorted((r.n, r.k, r.v) for r in number_rows(df, ["v", "k"], name="n", start=10).collect())
    assert [n for n, _, _ in got] == list(range(10, 3010))
    assert [(v, k) for _, k, v in got] == sorted((v, k) for _, k, v in got)


def test_number_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", 2), ("b", 2), (None, 5)], "g string, o int")
    got = sorted((r.g or "", r.o, r.pos) for r in number_within_groups(df, ["g"], ["o"]).collect())
    assert got == [("", 5, 1), ("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 2, 1), ("b", 2, 2)]
