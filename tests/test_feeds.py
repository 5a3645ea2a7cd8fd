import json

import pytest
from pyspark.sql import functions as F


def _files(spark, bodies):
    return spark.createDataFrame([(i, f, b) for i, (f, b) in enumerate(bodies)],
                                 "file_id long, feed string, body string")


def test_global_rank_many_partitions(spark):
    from kestrel.operators.ranking import global_rank
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    ranked = global_rank(df, [F.col("v").desc()]).collect()
    assert sorted((r.rank, r.v) for r in ranked) == [(i + 1, 4999 - i) for i in range(5000)]
