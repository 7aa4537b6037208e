"""Ranks within large groups against a plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from meridian.operators.ranking import rank_in_group


def test_ranks_equal_a_window_rank(spark):
    rows = spark.range(0, 4000, 1, 6).select("id", F.when(F.col("id") % 3 > 0, "a").otherwise(F.when(F.col("id") % 2 == 0, "b")).alias("g"),
                                             F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(700)) / 7).alias("m"))
    for descending, order in ((True, F.desc_nulls_last("m")), (False, F.asc_nulls_last("m"))):
        expected = rows.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(order)))
        found = rank_in_group(rows, ["g"], "m", descending)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert rank_in_group(rows.limit(0), ["g"], "m").collect() == []
