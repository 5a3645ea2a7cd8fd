"""Wide survey tables: a string id column followed by numeric columns.

The schema comes from the header (CSV) or the file footer (Parquet): the first
column is a string and every other column a double.  A missing or non-numeric
value outside the first column rejects the input; the check is folded into the
projection, so it costs no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def wide_schema(names: list[str]) -> StructType:
    """First column string, all others double, none nullable."""
    first, *rest = names
    return StructType([StructField(first, StringType(), False)] +
                      [StructField(n, DoubleType(), False) for n in rest])


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV with the header-derived schema, failing on malformed rows."""
    header = spark.read.option("header", "true").csv(path).columns
    df = spark.read.schema(wide_schema(header)).option("header", "true").option("mode", "FAILFAST").csv(path)
    return conform_wide(df)


def conform_wide(df: DataFrame, filtered_by: Sequence[str] = ()) -> DataFrame:
    """Cast to the wide schema and reject rows with a missing or non-numeric value.

    Name the columns that later steps filter on in ``filtered_by``: they carry the check
    too, so no filter can drop a row before it is checked.
    """
    first, *rest = df.columns
    values = [F.col(c).try_cast("double").alias(c) for c in rest]
    bad = reduce(lambda a, b: a | b, [v.isNull() for v in values], F.lit(False))
    failure = F.raise_error(F.concat(F.lit("missing or non-numeric survey value for respondent "),
                                     F.coalesce(F.col(first).cast("string"), F.lit("without id"))))

    def guarded(value: Column, name: str) -> Column:
        return F.when(bad, failure).otherwise(value).alias(name)

    return df.select(guarded(F.col(first).cast("string"), first),
                     *[guarded(value, name) if name in filtered_by else value for name, value in zip(rest, values)])
