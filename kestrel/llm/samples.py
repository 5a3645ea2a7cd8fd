"""Bounded samples of labelled documents for fitting classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``label`` and ``text`` of at most ``per_label`` rows of each non-null label.

    ``documents`` has the columns id and text, ``labels`` id and label.  Rows are
    chosen by a hash of their id, so the choice does not depend on partitioning.  Of a
    frequent label only the lowest hashes are ranked, about twice as many as are wanted;
    the texts of the chosen rows are looked up afterwards.  An id with several labels
    counts under the smallest of them.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    given = labels.where("label is not null and id is not null")
    enough = 2 * per_label + 100
    sizes = given.groupBy("label").agg(F.approx_count_distinct("id").alias("n")).where(F.col("n") > enough).collect()
    share = F.lit(1.0)
    for label, size in sizes:  # one row for each frequent label value
        share = F.when(F.col("label") == label, enough / size).otherwise(share)
    low = F.xxhash64("id") <= -(2.0 ** 63) + share * 2.0 ** 64
    chosen = given.where(low).groupBy("id").agg(F.min("label").alias("label")) \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    # at most ``per_label`` ids for each label value are sent out
    return documents.withColumn("text", F.coalesce("text", F.lit(""))).join(F.broadcast(chosen), "id") \
        .dropDuplicates(["id"]).select("label", "text", "place").orderBy("place", "label")


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor
