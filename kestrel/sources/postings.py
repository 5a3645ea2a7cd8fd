"""Q&A posting lines: headerless, unquoted CSV ``type,id,accepted,parent,score[,tag]``.

Fields are split at every comma with empty fields kept.  A line is valid with
5 or 6 fields, 32-bit integers in fields 1 and 5, a 64-bit integer in field 2
and empty-or-64-bit integers in fields 3 and 4.  An integer is an optional
``-`` followed by ASCII digits (no spaces, no ``+``).  Everything else is
malformed and goes to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POSTING_COLUMNS = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tag"]
QUESTION, ANSWER = 1, 2

_INTEGER = r"^-?[0-9]+\z"  # unlike $, \z does not match before a final line break


def read_posting_lines(spark: SparkSession, path: str) -> DataFrame:
    """Posting lines from a Parquet table with a ``line`` column, or from text files."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).withColumnRenamed("value", "line")


def _is_int(field: Column, sql_type: str) -> Column:
    return field.rlike(_INTEGER) & field.try_cast(sql_type).isNotNull()


def _optional_long(field: Column) -> Column:
    return (field == "") | _is_int(field, "bigint")


def parse_postings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed posting columns plus ``line`` and ``reason`` (null for valid lines)."""
    fields = F.split(F.col(line_col), ",", -1)
    n = F.size(fields)
    f = [F.get(fields, i) for i in range(6)]
    reason = (
        F.when(~n.isin(5, 6), F.lit("expected 5 or 6 fields"))
        .when(~_is_int(f[0], "int"), F.lit("posting_type is not a 32-bit integer"))
        .when(~_is_int(f[1], "bigint"), F.lit("id is not a 64-bit integer"))
        .when(~_optional_long(f[2]), F.lit("accepted_answer is not empty or a 64-bit integer"))
        .when(~_optional_long(f[3]), F.lit("parent_id is not empty or a 64-bit integer"))
        .when(~_is_int(f[4], "int"), F.lit("score is not a 32-bit integer"))
    )
    ok = reason.isNull()
    return lines.select(
        F.when(ok, f[0].cast("int")).alias("posting_type"),
        F.when(ok, f[1].cast("bigint")).alias("id"),
        F.when(ok & (f[2] != ""), f[2].cast("bigint")).alias("accepted_answer"),
        F.when(ok & (f[3] != ""), f[3].cast("bigint")).alias("parent_id"),
        F.when(ok, f[4].cast("int")).alias("score"),
        F.when(ok & (n == 6) & (f[5] != ""), f[5]).alias("tag"),
        F.when(~ok, F.col(line_col)).alias("line"),
        reason.alias("reason"),
    )


def postings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid postings only, one row per valid line (repeats kept)."""
    parsed = parse_postings(lines, line_col)
    return parsed.where(F.col("reason").isNull()).select(*POSTING_COLUMNS)


def distinct_postings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid postings with identical lines counted once."""
    return postings(lines, line_col).distinct()
