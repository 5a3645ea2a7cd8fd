import pytest

from kestrel.operators import cohorts
from kestrel.plans import survey
from kestrel.sources import survey as src
from tests.oracle import assert_same


def test_classify():
    fam = cohorts.classify_columns(["tucaseid", "t180101", "t180501", "t180201", "t010101", "t500101", "t18010"])
    assert fam == {"primaryNeeds": ["t180101", "t010101", "t18010"], "work": ["t180501"], "other": ["t180201"]}


def test_schema_from_header():
    s = src.wide_schema(["a", "b", "c"])
    assert [f.dataType.simpleString() for f in s.fields] == ["string", "double", "double"]
    assert not any(f.nullable for f in s.fields)


def test_rejects_missing_value(spark):
    df = spark.createDataFrame([("1", 1.0), ("2", None)], "id string, v double")
    with pytest.raises(Exception, match="missing or non-numeric"):
        src.conform_wide(df).collect()


@pytest.mark.parametrize("telfs, activity", [(5.0, None), (None, 10.0)])
def test_bad_rows_are_rejected_before_any_filter(spark, tmp_path, telfs, activity):
    rows = [("1", 1.0, 1.0, 30.0, 60.0), ("2", telfs, 1.0, 30.0, activity)]
    spark.createDataFrame(rows, "tucaseid string, telfs double, tesex double, teage double, t010101 double") \
        .write.parquet(f"{tmp_path}/time_diary.parquet")
    with pytest.raises(Exception, match="missing or non-numeric"):
        survey.survey_respondent_summary(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_half_way_mean_does_not_depend_on_partitioning(spark, parts):
    minutes = [345.0] * 11  # 3,795 minutes of 11 respondents: 5.75 hours each
    minutes[0], minutes[1] = 100.0, 590.0
    rows = [(str(i), 1.0, 1.0, 30.0, m) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "tucaseid string, telfs double, tesex double, teage double, t020101 double")
    summary = cohorts.respondent_summary(df).drop("tucaseid").repartition(parts)
    assert [r.other for r in cohorts.cohort_averages(summary).collect()] == [5.8]


@pytest.mark.parametrize("minutes, hours", [([2.6], 0.0), ([2.9, 3.1], 0.1), ([2.999999], 0.0), ([3.0], 0.1), ([0.1] * 10, 0.0)])
def test_parts_of_minutes_count(spark, minutes, hours):
    rows = [(str(i), 1.0, 1.0, 30.0, m) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "tucaseid string, telfs double, tesex double, teage double, t020101 double")
    summary = cohorts.respondent_summary(df).drop("tucaseid")
    for parts in (1, 4):
        for route in (cohorts.cohort_averages, cohorts.cohort_averages_sql):
            assert [r.other for r in route(summary.repartition(parts)).collect()] == [hours]


def test_routes_agree(spark):
    rows = [("1", 1.0, 1.0, 30.0, 60.0, 30.0, 0.0), ("1", 1.0, 1.0, 30.0, 60.0, 30.0, 0.0),
            ("2", 4.0, 2.0, 60.0, 0.0, 0.0, 90.0), ("3", 5.0, 1.0, 20.0, 10.0, 10.0, 10.0),
            ("4", -1.0, 2.0, 22.0, 120.0, 60.0, 30.0)]
    df = spark.createDataFrame(rows, "tucaseid string, telfs double, tesex double, teage double, "
                                     "t010101 double, t050101 double, t020101 double")
    summary = cohorts.respondent_summary(df)
    assert summary.count() == 3
    a = [tuple(r) for r in cohorts.cohort_averages(summary.drop("tucaseid")).collect()]
    b = [tuple(r) for r in cohorts.cohort_averages_sql(summary.drop("tucaseid")).collect()]
    c = [tuple(r) for r in cohorts.cohort_averages_typed(summary.drop("tucaseid")).collect()]
    assert a == b == c
    assert a[0] == ("not working", "female", "elder", 0.0, 0.0, 1.5)


def test_jobs_match_duckdb(spark, sf001):
    assert_same(survey.survey_respondent_summary(spark, sf001), survey.SURVEY_RESPONDENT_SUMMARY_SQL, sf001)
    assert_same(survey.survey_cohort_averages(spark, sf001), survey.SURVEY_COHORT_AVERAGES_SQL, sf001)
    assert_same(survey.survey_activity_hours(spark, sf001), survey.SURVEY_ACTIVITY_HOURS_SQL, sf001)
    fams = {r.column_name: r.family for r in survey.survey_column_families(spark, sf001).collect()}
    assert fams["t180101"] == "primaryNeeds" and fams["t180501"] == "work" and fams["t180201"] == "other"
    assert "t500101" not in fams and "tucaseid" not in fams


def test_read_wide_csv(spark, tmp_path):
    path = tmp_path / "survey.csv"
    path.write_text("tucaseid,telfs,tesex,teage,t010101,t050101\n1,1,1,30,60,120\n2,5,2,70,0,0\n")
    df = src.read_wide_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] + ["double"] * 5
    rows = cohorts.respondent_summary(df).collect()
    assert [(r.tucaseid, r.primaryNeeds, r.work) for r in rows] == [("1", 1.0, 2.0)]
    assert [tuple(r) for r in survey.cohort_averages_of_csv(spark, str(path)).collect()] == \
        [("working", "male", "active", 1.0, 2.0, 0.0)]
    bad = tmp_path / "bad.csv"
    bad.write_text("tucaseid,telfs\n1,abc\n")
    with pytest.raises(Exception):
        src.read_wide_csv(spark, str(bad)).collect()
