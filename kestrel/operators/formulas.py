"""Values of cells whose formulas refer to other cells.

A formula is one term, or two terms around ``+``, ``-``, ``*`` or ``/``; a term is a
decimal number or the name of a cell in the same group.  Formulas are parsed into
columns, and values spread along references in rounds of joins, all groups at once: each
round resolves the cells whose terms the last one completed.  Cells that no round
reaches lie on a cycle, depend on one, or refer to a cell that does not exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import job_dir, write_table
from kestrel.sources.feeds import DECIMAL_NUMBER

NAN = float("nan")
OPERATORS = ("+", "-", "*", "/")


def with_formula(cells: DataFrame, text: str) -> DataFrame:
    """Add ``left_ref, left, operator, right_ref, right`` and ``valid``, parsed from the column ``text``.

    A term is either a reference or a number.  One term alone leaves the others null.
    """
    trimmed = F.transform(F.split(text, " "), lambda part: F.regexp_replace(part, r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    parts = cells.withColumn("_parts", F.filter(trimmed, lambda part: part != ""))

    def term(place: int) -> tuple[Column, Column]:
        part = F.get("_parts", F.lit(place))
        return F.when(part.rlike(r"\A[a-z]+\z"), part), F.when(part.rlike(DECIMAL_NUMBER), part.try_cast("double"))

    (left_ref, left), (right_ref, right) = term(0), term(2)
    operator, size = F.get("_parts", F.lit(1)), F.size("_parts")
    valid = F.coalesce(left_ref.isNotNull() | left.isNotNull(), F.lit(False)) & (
        (size == 1) | ((size == 3) & operator.isin(*OPERATORS) & (right_ref.isNotNull() | right.isNotNull())))
    return parts.select(*cells.columns, left_ref.alias("left_ref"), left.alias("left"), operator.alias("operator"),
                        right_ref.alias("right_ref"), right.alias("right"), F.coalesce(valid, F.lit(False)).alias("valid"))


def _quotient(left: Column, right: Column) -> Column:
    """Floating-point division, by zero too."""
    infinity = F.when(right.cast("string").startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return F.when(right == 0, left * infinity).otherwise(F.try_divide(left, right))


def _result() -> Column:
    """Value of a parsed cell; null while a term is missing."""
    left, right, operator = F.col("left"), F.col("right"), F.col("operator")
    return F.when(~F.col("valid"), F.lit(NAN)).when(operator.isNull(), left) \
        .when(operator == "+", left + right).when(operator == "-", left - right) \
        .when(operator == "*", left * right).when(left.isNotNull() & right.isNotNull(), _quotient(left, right))


def cell_values(cells: DataFrame, group: str, name: str, text: str) -> DataFrame:
    """``group, name, value`` of every cell; ``cells`` has one row per ``group`` and ``name``.

    NaN stands for invalid and empty formulas, for cells that depend on themselves, and
    for those that refer to a missing cell, directly or through others.
    """
    folder, turn = job_dir(cells.sparkSession, "cell_values"), 0
    parsed = with_formula(cells.select(F.col(group).alias("_group"), F.col(name).alias("_name"), F.col(text).alias("_text")),
                          "_text").drop("_text")
    table = write_table(parsed.withColumn("value", _result()), f"{folder}/{turn}")
    done = [table.where("value IS NOT NULL")]
    waiting = table.where("value IS NULL")
    while not (done[-1].isEmpty() or waiting.isEmpty()):
        turn += 1
        for side in ("left", "right"):
            fresh = done[-1].select("_group", F.col("_name").alias(f"{side}_ref"), F.col("value").alias("_new"))
            waiting = waiting.join(fresh, ["_group", f"{side}_ref"], "left") \
                .withColumn(side, F.coalesce(side, "_new")).drop("_new")
        table = write_table(waiting.withColumn("value", _result()).select(table.columns), f"{folder}/{turn}")
        done.append(table.where("value IS NOT NULL"))
        waiting = table.where("value IS NULL")
    resolved = waiting.withColumn("value", F.lit(NAN))
    for part in done:
        resolved = resolved.unionByName(part)
    return resolved.select(F.col("_group").alias(group), F.col("_name").alias(name), "value")
