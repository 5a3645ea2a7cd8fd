"""Structured Streaming jobs over the sheet edit log.

* ``draft_length_budget``: stateless; every draft edit becomes one audit row,
  appended to a Parquet sink.
* ``latest_inputs``: one state row per sheet holding the newest value of each
  input (newest by ``(ts, seq)``, so late rows only win when they are newer);
  changed sheets are emitted as upserts.
* ``follow_changes``: one row per cell in a stored table, holding its last edit; an
  edit passes only when its text differs from the previous one.  Edits that arrive
  after later ones are listed, and their cells settled afterwards.

All three write through checkpointed sinks, so a restarted query resumes from
its checkpoint without losing or repeating rows.  Each has a batch form that
gives the same final result on the whole table, used to check the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import text as textfn
from kestrel.session import job_dir, write_table
from kestrel.sources import stored

UPDATE_SCHEMA = ("update_id long, sheet_id long, name string, ts timestamp, seq long, "
                 "value double, text string")
DRAFT_NAME = "tweet"
POLY_INPUTS = ("a", "b", "c")


def read_update_stream(spark: SparkSession, folder: str, file_glob: str = "signal_updates*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files, or folders of part files, in ``folder`` that match ``file_glob``."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- stateless: draft length budget -------------------------------------------------

def draft_length_budget(updates: DataFrame) -> DataFrame:
    """``update_id, sheet_id, seq, remaining, colour`` for every draft edit (batch or stream)."""
    drafts = updates.where(F.col("name") == DRAFT_NAME)
    remaining = textfn.remaining_chars(F.coalesce(F.col("text"), F.lit("")))
    return drafts.select("update_id", "sheet_id", "seq", remaining.alias("remaining"),
                         textfn.budget_colour(remaining).alias("colour"))


def stream_draft_length_budget(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append an audit row per draft edit to a Parquet sink; return the sink's rows."""
    out = out or job_dir(spark, "stream_draft_length_budget")
    query = (draft_length_budget(read_update_stream(spark, data_dir))
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start(f"{out}/sink"))
    run_to_end(query)
    return spark.read.schema("update_id long, sheet_id long, seq long, remaining int, colour string") \
        .parquet(f"{out}/sink")


# ---- stateful aggregation: latest inputs and the discriminant -------------------------

def latest_inputs(updates: DataFrame, inputs=POLY_INPUTS) -> DataFrame:
    """Per sheet, the newest numeric value of each input by ``(ts, seq)``.

    Works on batch and streaming frames; as a stream it keeps one state row per
    sheet and, in update mode, emits the sheets a micro-batch changed.
    """
    counting = updates.where(F.col("name").isin(*inputs) & F.col("value").isNotNull())
    newest = [F.max(F.when(F.col("name") == n, F.struct("ts", "seq", "value"))).alias(f"_{n}") for n in inputs]
    return counting.groupBy("sheet_id").agg(*newest, F.max("ts").alias("updated_ts"))


def with_discriminant(latest: DataFrame) -> DataFrame:
    """``sheet_id, a, b, c, delta = b*b - 4*a*c, updated_ts``."""
    a, b, c = (F.col(f"_{n}.value") for n in POLY_INPUTS)
    return latest.select("sheet_id", a.alias("a"), b.alias("b"), c.alias("c"),
                         (b * b - F.lit(4.0) * a * c).alias("delta"), "updated_ts")


def polynomial_delta(updates: DataFrame) -> DataFrame:
    return with_discriminant(latest_inputs(updates))


def stream_polynomial_delta(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Maintain the discriminant per sheet from the edit stream, emitting upserts.

    Every micro-batch writes its changed sheets to ``upserts/batch=<id>``
    (rewriting that folder if the batch is replayed after a failure); the
    current table is the newest upsert per sheet.
    """
    out = out or job_dir(spark, "stream_polynomial_delta")
    upserts = f"{out}/upserts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{upserts}/batch={batch_id}")

    query = (polynomial_delta(read_update_stream(spark, data_dir))
             .writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return current_upserts(spark, upserts)


def current_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest upsert row per sheet from a folder of per-batch upserts."""
    rows = spark.read.parquet(folder)
    newest = rows.groupBy("sheet_id").agg(F.max_by(F.struct("a", "b", "c", "delta", "updated_ts"), "batch").alias("r"))
    return newest.select("sheet_id", "r.a", "r.b", "r.c", "r.delta", "r.updated_ts")


# ---- stored state: pass changed values only ------------------------------------------

CHANGE_COLUMNS = ["update_id", "sheet_id", "name", "ts", "seq", "text"]
CHANGE_SCHEMA = "update_id long, sheet_id long, name string, ts timestamp, seq long, text string"
LAST_EDIT = "sheet_id long, name string, seq long, update_id long, text string"
CELL = ["sheet_id", "name"]


def changed_values(updates: DataFrame) -> DataFrame:
    """Batch form: the edits whose text differs from the cell's previous edit (seq order)."""
    edits = updates.dropDuplicates(["update_id"]).select("update_id", "sheet_id", "name", "ts", "seq", "text")
    order = Window.partitionBy("sheet_id", "name").orderBy("seq", "update_id")
    marked = edits.withColumn("_prev", F.lag("text").over(order)) \
        .withColumn("_first", F.row_number().over(order) == 1)
    keep = F.col("_first") | ~F.col("text").eqNullSafe(F.col("_prev"))
    return marked.where(keep).drop("_prev", "_first")


def split_changes(edits: DataFrame, last: DataFrame) -> DataFrame:
    """Compare new edits with the ones before them; adds ``kind``: ``change``, ``same`` or ``late``.

    ``last`` holds the last edit of each cell so far.  Edits at or before it are late,
    be they new or delivered again.
    """
    before = last.select(*CELL, F.struct("seq", "update_id").alias("_place"), F.col("text").alias("_text"))
    edits = edits.select(*CHANGE_COLUMNS).dropDuplicates(["update_id"]).join(before, CELL, "left")
    late = F.coalesce(F.struct("seq", "update_id") <= F.col("_place"), F.lit(False))
    order = Window.partitionBy(*CELL, "_late").orderBy("seq", "update_id")
    placed = edits.withColumn("_late", late).withColumn("_first", F.row_number().over(order) == 1) \
        .withColumn("_previous", F.when(F.col("_first"), F.col("_text")).otherwise(F.lag("text").over(order)))
    opens = F.col("_first") & F.col("_place").isNull()
    return placed.select(*CHANGE_COLUMNS, F.when(F.col("_late"), "late").when(
        opens | ~F.col("text").eqNullSafe(F.col("_previous")), "change").otherwise("same").alias("kind"))


def follow_changes(updates: DataFrame, out: str) -> None:
    """Run the change filter over all input that ``updates`` has at present, going on where the last run stopped.

    Each micro-batch writes its changes and late edits to ``edits/batch=<id>`` under ``out``
    and then moves the last edit of its cells, kept in a stored table, in one step.  A
    batch that is run again after a stop therefore finds the state it began with.
    """
    state = f"{out}/last_edits"
    stored.create(updates.sparkSession, state, LAST_EDIT, CELL, if_missing=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (stored.newest_source(batch.sparkSession, state) or 0) > batch_id:
            return  # the stop came after the batch's last step
        batch = write_table(split_changes(batch, stored.read(batch.sparkSession, state)), f"{out}/edits/batch={batch_id}")
        last = batch.where("kind != 'late'").groupBy(*CELL).agg(F.max(F.struct("seq", "update_id", "text")).alias("last"))
        stored.load(last.select(*CELL, "last.*"), state,
                    lambda old, new: old.join(new, CELL, "left_anti").unionByName(new), batch_id + 1)

    query = (updates.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)


def settled_changes(updates: DataFrame, out: str) -> DataFrame:
    """The changes that ``follow_changes`` found, with cells that had late edits compared again.

    ``updates`` is the whole log; only the cells in question are read from it.
    """
    edits = updates.sparkSession.read.schema(f"{CHANGE_SCHEMA}, kind string").parquet(f"{out}/edits")
    late = edits.where("kind = 'late'").select(*CELL).distinct()
    again = changed_values(updates.join(late, CELL, "left_semi"))
    return edits.where("kind = 'change'").join(late, CELL, "left_anti").select(*CHANGE_COLUMNS).unionByName(again)


def stream_changed_values(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pass only edits that change a cell's text, whatever the order in which files bring them."""
    out = out or job_dir(spark, "stream_changed_values")
    follow_changes(read_update_stream(spark, data_dir), out)
    return settled_changes(spark.read.schema(UPDATE_SCHEMA).parquet(f"{data_dir}/signal_updates*.parquet"), out)


# The same results as DuckDB SQL, used to check the jobs; queries for the final result of each stream over the whole table.
STREAM_DRAFT_LENGTH_BUDGET_SQL = """
SELECT update_id, sheet_id, seq, (140 - length(text))::INTEGER AS remaining,
       CASE WHEN 140 - length(text) >= 15 THEN 'green'
            WHEN 140 - length(text) >= 0 THEN 'orange' ELSE 'red' END AS colour
FROM signal_updates WHERE name = 'tweet'
"""

STREAM_POLYNOMIAL_DELTA_SQL = """
WITH c AS (SELECT * FROM signal_updates WHERE name IN ('a', 'b', 'c') AND value IS NOT NULL),
v AS (
  SELECT sheet_id,
         arg_max(value, (ts, seq)) FILTER (WHERE name = 'a') AS a,
         arg_max(value, (ts, seq)) FILTER (WHERE name = 'b') AS b,
         arg_max(value, (ts, seq)) FILTER (WHERE name = 'c') AS c,
         max(ts) AT TIME ZONE 'UTC' AS updated_ts
  FROM c GROUP BY sheet_id
)
SELECT sheet_id, a, b, c, b * b - 4.0 * a * c AS delta, updated_ts FROM v
"""

STREAM_CHANGED_VALUES_SQL = """
WITH e AS (SELECT DISTINCT update_id, sheet_id, name, ts, seq, text FROM signal_updates),
l AS (
  SELECT *, lag(text) OVER (PARTITION BY sheet_id, name ORDER BY seq, update_id) AS prev,
         row_number() OVER (PARTITION BY sheet_id, name ORDER BY seq, update_id) AS r
  FROM e
)
SELECT update_id, sheet_id, name, ts AT TIME ZONE 'UTC' AS ts, seq, text FROM l WHERE r = 1 OR text IS DISTINCT FROM prev
"""
