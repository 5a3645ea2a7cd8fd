"""Survey column families, respondent summaries and cohort averages.

Columns are classified by name prefix on the driver (schema only); the sums
are one projection, so the wide table is narrowed to seven columns before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Activity-code prefixes per family, tried in this order (first match wins).
FAMILY_PREFIXES = {
    "primaryNeeds": ["t01", "t03", "t11", "t1801", "t1803"],
    "work": ["t05", "t1805"],
    "other": ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18"],
}

SUMMARY_SCHEMA = StructType([
    StructField("working", StringType(), True),
    StructField("sex", StringType(), True),
    StructField("age", StringType(), True),
    StructField("primaryNeeds", DoubleType(), True),
    StructField("work", DoubleType(), True),
    StructField("other", DoubleType(), True),
])


def classify_columns(names: Sequence[str], families: dict[str, list[str]] = FAMILY_PREFIXES) -> dict[str, list[str]]:
    """Family -> columns; a column joins the first family with a prefix it starts with."""
    out: dict[str, list[str]] = {f: [] for f in families}
    for name in names:
        for family, prefixes in families.items():
            if any(name.startswith(p) for p in prefixes):
                out[family].append(name)
                break
    return out


def family_hours(columns: Sequence[str]) -> Column:
    """Sum of ``columns`` in minutes, as hours; an empty family is 0."""
    if not columns:
        return F.lit(0.0)
    return reduce(lambda a, b: a + b, [F.col(c) for c in columns]) / 60.0


def working_label(telfs: Column) -> Column:
    return F.when(telfs < 3, "working").otherwise("not working")


def sex_label(tesex: Column) -> Column:
    return F.when(tesex == 1, "male").otherwise("female")


def age_label(teage: Column) -> Column:
    return F.when(teage <= 22, "young").when(teage <= 55, "active").otherwise("elder")


def respondent_summary(survey: DataFrame, id_col: str | None = "tucaseid") -> DataFrame:
    """One row per labour-force respondent (``telfs <= 4``) with labels and family hours.

    Rows sharing ``id_col`` are copies of one respondent and count once.
    """
    families = classify_columns(survey.columns)
    cols = ([F.col(id_col)] if id_col else []) + [
        working_label(F.col("telfs")).alias("working"),
        sex_label(F.col("tesex")).alias("sex"),
        age_label(F.col("teage")).alias("age"),
        family_hours(families["primaryNeeds"]).alias("primaryNeeds"),
        family_hours(families["work"]).alias("work"),
        family_hours(families["other"]).alias("other"),
    ]
    narrowed = survey.where(F.col("telfs") <= 4).select(*cols)
    return narrowed.dropDuplicates([id_col]) if id_col else narrowed


def activity_hours(survey: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """Participants and unrounded mean hours of every activity, for working and other respondents.

    All activities are summed in one aggregation per label and turned into rows afterwards.
    """
    families = {column: family for family, columns in classify_columns(survey.columns).items() for column in columns}
    people = survey.where(F.col("telfs") <= 4) \
        .select(id_col, working_label(F.col("telfs")).alias("working"), *families).dropDuplicates([id_col])
    totals = people.groupBy("working").agg(F.count(F.lit(1)).alias("n_respondents"), *[
        F.struct(F.sum(c).alias("minutes"), F.count_if(F.col(c) > 0).alias("n"),
                 F.sum(F.when(F.col(c) > 0, F.col(c))).alias("participants")).alias(c) for c in families])
    rows = [F.struct(F.lit(c).alias("activity"), F.lit(family).alias("family"), F.col(c).alias("of"))
            for c, family in families.items()]
    return totals.select("working", "n_respondents", F.explode(F.array(*rows)).alias("r")).select(
        "r.activity", "r.family", "working", "n_respondents", F.col("r.of.n").alias("n_participants"),
        (F.col("r.of.minutes") / 60 / F.col("n_respondents")).alias("mean_hours"),
        F.when(F.col("r.of.n") > 0, F.col("r.of.participants") / 60 / F.col("r.of.n")).alias("participant_hours"))


# Mean hours to one decimal, from whole millionths of minutes: no sum or quotient is rounded on the way.
_MEAN_HOURS = "sign(sum({0})) * ((10 * abs({1}) + 30000000 * count({0})) div (60000000 * count({0}))) / 10"
_MILLIONTHS = "sum(cast(round({0} * 60000000) AS decimal(20, 0)))"
_FAMILIES = ("primaryNeeds", "work", "other")


def _mean_hours(family: str) -> str:
    return _MEAN_HOURS.format(family, _MILLIONTHS.format(family)) + f" AS {family}"


def cohort_averages(summary: DataFrame) -> DataFrame:
    """Mean hours per (working, sex, age), rounded half up to one decimal, sorted by the keys.

    Sums are exact, so a half-way mean does not depend on the order of summation.
    """
    keys = ["working", "sex", "age"]
    return summary.groupBy(*keys).agg(*[F.expr(_mean_hours(family)) for family in _FAMILIES]).orderBy(*keys)


def cohort_averages_sql(summary: DataFrame) -> DataFrame:
    """``cohort_averages`` written as SQL text over the summary."""
    return summary.sparkSession.sql(
        f"""
        SELECT working, sex, age, {", ".join(map(_mean_hours, _FAMILIES))}
        FROM {{summary}}
        GROUP BY working, sex, age
        ORDER BY working, sex, age
        """,
        summary=summary,
    )


def conform_summary(df: DataFrame) -> DataFrame:
    """Typed six-field record: checks names and types against ``SUMMARY_SCHEMA``."""
    return df.select(*[F.col(f.name) for f in SUMMARY_SCHEMA.fields]).to(SUMMARY_SCHEMA)


def cohort_averages_typed(summary: DataFrame) -> DataFrame:
    """``cohort_averages`` between two conformed, typed records."""
    return conform_summary(cohort_averages(conform_summary(summary)))
