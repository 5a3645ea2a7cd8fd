import datetime
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.operators import ranking, scans
from kestrel.plans import signals
from kestrel.streaming import signals as streams
from tests.oracle import assert_same


def test_batch_jobs_match_duckdb(spark, sf001):
    for name in ["sheets_union", "sheets_intersection", "sheets_difference", "update_hours",
                 "sheet_active_hours", "sheet_bracket_balance", "global_bracket_balance",
                 "line_of_sight", "line_of_sight_long_profile", "lowest_points_per_profile", "profile_without_lowest"]:
        assert_same(getattr(signals, name)(spark, sf001), getattr(signals, name.upper() + "_SQL"), sf001)


def test_bracket_cases(spark):
    cases = {1: ["", "."], 2: ["()", "(())"], 3: ["("], 4: [")("], 5: ["))(("], 6: ["((()))("], 7: ["(a", "b)"]}
    rows = [(k, i, t) for k, texts in cases.items() for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "key long, pos long, text string")
    for chunk in (1, 2, 1 << 16):
        got = {r.key: r.balanced for r in scans.nesting_balance(
            df, "key", "pos", scans.bracket_summary(F.col("text")), chunk=chunk).collect()}
        assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True}


def test_line_of_sight_chunks(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (1, 1, 1.0), (1, 2, 8.0), (1, 3, 9.0), (1, 3, 9.0), (2, 5, -1.0)],
                               "profile_id long, pos long, height double")
    for chunk in (1, 2, 100):
        got = sorted(tuple(r) for r in scans.running_max_slope(df, chunk=chunk).collect())
        assert got == [(1, 0, 0.0), (1, 1, 1.0), (1, 2, 4.0), (1, 3, 4.0), (2, 5, 0.0)]


def test_rows_left_after_the_lowest(spark):
    rows = [(1, 7, 2.0)] * 4 + [(1, 3, 1.0), (1, 9, 5.0), (2, 1, 1.0)]
    df = spark.createDataFrame(rows, "profile_id long, pos long, height double")
    left = ranking.remainder_after_k(df, ["profile_id"], ["height", "pos"], 3).collect()
    assert sorted(map(tuple, left)) == [(1, 2.0, 7), (1, 2.0, 7), (1, 5.0, 9)]


def _split_updates(spark, sf_dir, parts):
    folder = tempfile.mkdtemp(prefix="kestrel-stream-")
    rows = spark.read.parquet(f"{sf_dir}/signal_updates.parquet")
    bounds = rows.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        part = rows.where((F.col("seq") >= lo) & (F.col("seq") < lo + step))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def _collect(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_equal_batch(spark, sf001):
    updates = spark.read.parquet(f"{sf001}/signal_updates.parquet")
    assert _collect(streams.stream_draft_length_budget(spark, sf001)) == \
        _collect(streams.draft_length_budget(updates))
    assert _collect(streams.stream_polynomial_delta(spark, sf001)) == \
        _collect(streams.polynomial_delta(updates))
    assert _collect(streams.stream_changed_values(spark, sf001)) == \
        _collect(streams.changed_values(updates))


def test_streams_over_batches_and_restart(spark, sf001, tmp_path):
    updates = spark.read.parquet(f"{sf001}/signal_updates.parquet")
    folder, paths = _split_updates(spark, sf001, 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    # first run sees two files, one per micro-batch; the restart picks up the third
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), landing / f"signal_updates-{i}.parquet")
        if i == 0:
            continue
        stream = streams.read_update_stream(spark, str(landing), max_files_per_trigger=1)
        streams.follow_changes(stream, f"{out}/changes")
        q = (streams.draft_length_budget(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/budget/ckpt").trigger(availableNow=True).start(f"{out}/budget/sink"))
        streams.run_to_end(q)
    assert _collect(streams.settled_changes(updates, f"{out}/changes")) == _collect(streams.changed_values(updates))
    budget = spark.read.parquet(f"{out}/budget/sink")
    assert _collect(budget) == _collect(streams.draft_length_budget(updates))


def test_streams_match_duckdb(spark, sf001):
    assert_same(streams.stream_draft_length_budget(spark, sf001), streams.STREAM_DRAFT_LENGTH_BUDGET_SQL, sf001)
    assert_same(streams.stream_polynomial_delta(spark, sf001), streams.STREAM_POLYNOMIAL_DELTA_SQL, sf001)
    assert_same(streams.stream_changed_values(spark, sf001), streams.STREAM_CHANGED_VALUES_SQL, sf001)


def test_late_and_repeated_edits(spark, tmp_path):
    # made-up edits; the second file brings earlier ones, and some again
    def edits(rows):
        return [(i, 1, name, datetime.datetime(2026, 5, 1), seq, None, text) for i, name, seq, text in rows]

    files = [[(1, "a", 10, "x"), (2, "a", 11, "x"), (3, "a", 14, "y"), (4, "b", 12, "x"), (8, "c", 13, "q")],
             [(5, "a", 12, "z"), (3, "a", 14, "y"), (6, "a", 15, "y"), (4, "b", 12, "x"), (7, "b", 16, "X"), (9, "c", 17, "q")]]
    for number, rows in enumerate(files):
        spark.createDataFrame(edits(rows), streams.UPDATE_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path / f"signal_updates-{number}.parquet"))
        streams.follow_changes(streams.read_update_stream(spark, str(tmp_path)), str(tmp_path / "out"))
    log = spark.read.parquet(str(tmp_path / "signal_updates*"))
    found = streams.settled_changes(log, str(tmp_path / "out"))
    assert sorted(row.update_id for row in found.collect()) == [1, 3, 4, 5, 7, 8]
    kinds = spark.read.parquet(str(tmp_path / "out/edits")).where("batch = 1").select("update_id", "kind").collect()
    assert dict(kinds) == {5: "late", 3: "late", 6: "same", 4: "late", 7: "change", 9: "same"}


def test_every_order_of_files_gives_the_same_changes(spark, sf001, tmp_path):
    folder, paths = _split_updates(spark, sf001, 3)
    for number, path in enumerate(reversed(paths)):  # latest edits first
        os.rename(path, os.path.join(folder, f"signal_updates-{number}.parquet"))
        streams.follow_changes(streams.read_update_stream(spark, folder), str(tmp_path / "out"))
    found = streams.settled_changes(spark.read.parquet(f"{folder}/signal_updates*"), str(tmp_path / "out"))
    assert_same(found, streams.STREAM_CHANGED_VALUES_SQL, sf001)
