"""Survey jobs over the wide diary table (``time_diary``): column families,
respondent summaries and cohort averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import cohorts
from kestrel.session import job_dir, write_table
from kestrel.sources import survey as src


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.conform_wide(spark.read.parquet(f"{data_dir}/time_diary.parquet"), filtered_by=["telfs"])


def survey_column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """``column_name, family`` for every activity column that belongs to a family."""
    names = spark.read.parquet(f"{data_dir}/time_diary.parquet").columns
    families = cohorts.classify_columns(names)
    rows = [(c, fam) for fam, cols in families.items() for c in cols]
    return spark.createDataFrame(rows, "column_name string, family string")


def survey_respondent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labour-force respondent with cohort labels and unrounded family hours."""
    return cohorts.respondent_summary(_survey(spark, data_dir))


def survey_cohort_averages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole survey job: validate the wide table, summarize respondents, average per
    cohort through the typed route, and write the cohort table in key order."""
    out = out or job_dir(spark, "survey_cohort_averages")
    summary = cohorts.respondent_summary(_survey(spark, data_dir)).drop("tucaseid")
    result = cohorts.cohort_averages_typed(summary)
    # at most 12 cohorts: one ordered file
    written = write_table(result.coalesce(1), f"{out}/cohorts")
    return written.orderBy("working", "sex", "age")


def cohort_averages_of_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cohort averages of a survey delivered as headed CSV files, through the SQL route."""
    return cohorts.cohort_averages_sql(cohorts.respondent_summary(src.read_wide_csv(spark, path)).drop("tucaseid"))


def survey_activity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many working and non-working respondents take part in each activity, and for how long."""
    return cohorts.activity_hours(_survey(spark, data_dir))


# The same results as DuckDB SQL, used to check the jobs; queries over ``time_diary``; the family sums list the table's
# activity columns as the prefix rules classify them.
_RESPONDENTS_SQL = """
respondents AS (
  SELECT DISTINCT tucaseid,
    CASE WHEN telfs < 3 THEN 'working' ELSE 'not working' END AS working,
    CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
    CASE WHEN teage <= 22 THEN 'young' WHEN teage <= 55 THEN 'active' ELSE 'elder' END AS age,
    (t010101 + t010102 + t010201 + t010301 + t010399 + t010401 + t010501 + t030101 + t030102
     + t030201 + t030301 + t039999 + t110101 + t110201 + t110281 + t180101 + t180199 + t180301
     + t180381) / 60.0 AS primaryNeeds,
    (t050101 + t050102 + t050201 + t050301 + t050403 + t059999 + t180501 + t180589) / 60.0 AS work,
    (t020101 + t020102 + t020201 + t020301 + t020499 + t020902 + t029999 + t040101 + t040201
     + t040301 + t060101 + t060201 + t060301 + t070101 + t070104 + t080101 + t080201 + t090101
     + t090201 + t100101 + t100201 + t120101 + t120201 + t120303 + t120307 + t120312 + t130101
     + t130131 + t140101 + t140102 + t150101 + t150201 + t160101 + t160102 + t180201 + t180601
     + t180704 + t180902 + t181201 + t181601 + t189999) / 60.0 AS other
  FROM time_diary WHERE telfs <= 4
)"""

SURVEY_RESPONDENT_SUMMARY_SQL = f"""
WITH {_RESPONDENTS_SQL}
SELECT tucaseid, working, sex, age, primaryNeeds, work, other FROM respondents
"""

SURVEY_COHORT_AVERAGES_SQL = f"""
WITH {_RESPONDENTS_SQL}, long AS (
  UNPIVOT respondents ON primaryNeeds, work, other INTO NAME family VALUE hours
), means AS (
  SELECT working, sex, age, family, sum(round(hours * 60000000)::HUGEINT)::HUGEINT AS s, count(*)::HUGEINT AS n
  FROM long GROUP BY ALL
)
PIVOT (SELECT working, sex, age, family, sign(s) * ((10 * abs(s) + 30000000 * n) // (60000000 * n)) / 10 AS hours FROM means)
ON family IN ('primaryNeeds', 'work', 'other') USING first(hours)
"""

SURVEY_ACTIVITY_HOURS_SQL = """
WITH people AS (
  SELECT DISTINCT ON (tucaseid) CASE WHEN telfs < 3 THEN 'working' ELSE 'not working' END AS working,
         COLUMNS('^t[01][0-9]{5}$')::DOUBLE
  FROM time_diary WHERE telfs <= 4
), long AS (
  UNPIVOT people ON COLUMNS(* EXCLUDE working) INTO NAME activity VALUE minutes
), named AS (
  SELECT *, CASE WHEN regexp_matches(activity, '^t(01|03|11|1801|1803)') THEN 'primaryNeeds'
                 WHEN regexp_matches(activity, '^t(05|1805)') THEN 'work' ELSE 'other' END AS family
  FROM long
)
SELECT activity, family, working, count(*)::BIGINT AS n_respondents,
       count(*) FILTER (WHERE minutes > 0)::BIGINT AS n_participants, sum(minutes) / 60 / count(*) AS mean_hours,
       avg(minutes) FILTER (WHERE minutes > 0) / 60 AS participant_hours
FROM named GROUP BY ALL
"""
