"""Batch jobs over the sheet edit log (``signal_updates``) and terrain profiles
(``height_profiles``): set algebra on sheets, hours of activity, bracket
nesting per sheet and over the whole log, sight lines and lowest samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import formulas, keyed, ranking, scans

MICROS_PER_HOUR = 3_600_000_000


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/signal_updates.parquet")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/height_profiles.parquet")


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), 24).cast("int")


def _sheets_with(updates: DataFrame, name: str) -> DataFrame:
    return updates.where(F.col("name") == name).select("sheet_id")


def sheets_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets that edited cell a or cell b."""
    u = _updates(spark, data_dir)
    return keyed.set_union(_sheets_with(u, "a"), _sheets_with(u, "b"), ["sheet_id"])


def sheets_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets that edited both cell a and cell b."""
    u = _updates(spark, data_dir)
    return keyed.set_intersect(_sheets_with(u, "a"), _sheets_with(u, "b"), ["sheet_id"])


def sheets_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets that edited cell a but never cell b."""
    u = _updates(spark, data_dir)
    return keyed.set_difference(_sheets_with(u, "a"), _sheets_with(u, "b"), ["sheet_id"])


def update_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UTC hours of day at which any edit happened (the image of ts under hour)."""
    return keyed.set_image(_updates(spark, data_dir), utc_hour(F.col("ts")), "hour")


def sheet_active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: distinct edits and the sorted set of active UTC hours as ``{h1,h2,...}``."""
    u = _updates(spark, data_dir)
    # the hour set of a sheet has at most 24 members
    per_sheet = u.groupBy("sheet_id").agg(
        F.count_distinct("update_id").alias("n_updates"),
        F.array_sort(F.collect_set(utc_hour(F.col("ts")))).alias("_hours"))
    return per_sheet.select("sheet_id", "n_updates",
                            F.concat(F.lit("{"), F.array_join("_hours", ","), F.lit("}")).alias("hours"))


CELL_NAMES = tuple("abcdefghij")


def sheet_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every cell of every sheet, from the latest text typed into it."""
    edits = _updates(spark, data_dir).where(F.col("name").isin(*CELL_NAMES))
    latest = edits.groupBy("sheet_id", "name").agg(F.max(F.struct("ts", "seq", "update_id", "text")).alias("last"))
    return formulas.cell_values(latest.select("sheet_id", "name", "last.text"), "sheet_id", "name", "text")


def sheet_bracket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: final and lowest depth of the brackets typed across its edits in seq order.

    Redelivered edits (same update_id) count once.
    """
    edits = _updates(spark, data_dir)
    out = scans.nesting_balance(edits, "sheet_id", "seq", scans.bracket_summary(F.col("text")),
                                copies_of="update_id")
    return out.select("sheet_id", "final_depth", "min_depth", "balanced")


def global_bracket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket nesting of the whole edit log read as one sequence in seq order."""
    edits = _updates(spark, data_dir)
    out = scans.nesting_balance(edits, None, "seq", scans.bracket_summary(F.col("text")), copies_of="update_id")
    return out.select("n_open", "n_close", "final_depth", "min_depth", "balanced")


def line_of_sight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum sight angle (height over distance, never below 0) of every sample."""
    return scans.running_max_slope(_profiles(spark, data_dir))


def line_of_sight_long_profile(spark: SparkSession, data_dir: str, profile_id: int = 1,
                               chunk: int = scans.DEFAULT_CHUNK) -> DataFrame:
    """Running maximum sight angle along one (very long) profile, scanned in chunks."""
    one = _profiles(spark, data_dir).where(F.col("profile_id") == profile_id)
    return scans.running_max_slope(one, chunk=chunk).select("pos", "max_slope")


def lowest_points_per_profile(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k lowest samples of every profile (height, then pos), repeated rows kept."""
    rows = _profiles(spark, data_dir).where(F.col("height").isNotNull())
    low = ranking.smallest_k(rows, ["profile_id"], [F.col("height"), F.col("pos")], k)
    return low.select("profile_id", "rank", "pos", "height")


def profile_without_lowest(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The samples of every profile that are left without its k lowest, repeated rows kept."""
    rows = _profiles(spark, data_dir).where(F.col("height").isNotNull())
    return ranking.remainder_after_k(rows, ["profile_id"], ["height", "pos"], k).select("profile_id", "pos", "height")


# The same results as DuckDB SQL, used to check the jobs; queries.
SHEETS_UNION_SQL = """
SELECT DISTINCT sheet_id FROM signal_updates WHERE name IN ('a', 'b')
"""

SHEETS_INTERSECTION_SQL = """
SELECT sheet_id FROM signal_updates WHERE name = 'a'
INTERSECT SELECT sheet_id FROM signal_updates WHERE name = 'b'
"""

SHEETS_DIFFERENCE_SQL = """
SELECT sheet_id FROM signal_updates WHERE name = 'a'
EXCEPT SELECT sheet_id FROM signal_updates WHERE name = 'b'
"""

UPDATE_HOURS_SQL = """
SELECT DISTINCT hour(ts AT TIME ZONE 'UTC')::INTEGER AS hour FROM signal_updates
"""

SHEET_ACTIVE_HOURS_SQL = """
SELECT sheet_id, count(DISTINCT update_id)::BIGINT AS n_updates,
       '{' || array_to_string(list_sort(list(DISTINCT hour(ts AT TIME ZONE 'UTC'))), ',') || '}' AS hours
FROM signal_updates GROUP BY sheet_id
"""

_EDIT_DEPTHS_SQL = """
edits AS (SELECT DISTINCT update_id, sheet_id, seq, text FROM signal_updates),
chars AS (
  SELECT sheet_id, seq, update_id, generate_subscripts(string_split(text, ''), 1) AS i,
         unnest(string_split(text, '')) AS ch
  FROM edits
),
steps AS (
  SELECT sheet_id, seq, i, CASE WHEN ch = '(' THEN 1 ELSE -1 END AS d
  FROM chars WHERE ch IN ('(', ')')
)"""

SHEET_BRACKET_BALANCE_SQL = f"""
WITH {_EDIT_DEPTHS_SQL},
depths AS (
  SELECT sheet_id, sum(d) OVER (PARTITION BY sheet_id ORDER BY seq, i ROWS UNBOUNDED PRECEDING) AS depth
  FROM steps
),
per AS (SELECT sheet_id, least(min(depth), 0) AS min_depth FROM depths GROUP BY sheet_id),
fin AS (SELECT sheet_id, coalesce(sum(d), 0) AS final_depth FROM steps GROUP BY sheet_id)
SELECT s.sheet_id, coalesce(f.final_depth, 0)::BIGINT AS final_depth,
       coalesce(p.min_depth, 0)::BIGINT AS min_depth,
       coalesce(p.min_depth, 0) = 0 AND coalesce(f.final_depth, 0) = 0 AS balanced
FROM (SELECT DISTINCT sheet_id FROM signal_updates) s
LEFT JOIN per p ON p.sheet_id = s.sheet_id LEFT JOIN fin f ON f.sheet_id = s.sheet_id
"""

GLOBAL_BRACKET_BALANCE_SQL = f"""
WITH {_EDIT_DEPTHS_SQL},
depths AS (SELECT d, sum(d) OVER (ORDER BY seq, i ROWS UNBOUNDED PRECEDING) AS depth FROM steps)
SELECT count(*) FILTER (WHERE d = 1)::BIGINT AS n_open, count(*) FILTER (WHERE d = -1)::BIGINT AS n_close,
       coalesce(sum(d), 0)::BIGINT AS final_depth, least(coalesce(min(depth), 0), 0)::BIGINT AS min_depth,
       coalesce(sum(d), 0) = 0 AND least(coalesce(min(depth), 0), 0) = 0 AS balanced
FROM depths
"""

LINE_OF_SIGHT_SQL = """
WITH s AS (SELECT DISTINCT profile_id, pos, height FROM height_profiles WHERE height IS NOT NULL)
SELECT profile_id, pos,
       greatest(coalesce(max(CASE WHEN pos > 0 THEN height / pos END)
                OVER (PARTITION BY profile_id ORDER BY pos ROWS UNBOUNDED PRECEDING), 0), 0) AS max_slope
FROM s
"""

LINE_OF_SIGHT_LONG_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT pos, height FROM height_profiles WHERE height IS NOT NULL AND profile_id = 1)
SELECT pos, greatest(coalesce(max(CASE WHEN pos > 0 THEN height / pos END)
                OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING), 0), 0) AS max_slope
FROM s
"""

LOWEST_POINTS_PER_PROFILE_SQL = """
WITH r AS (
  SELECT profile_id, pos, height,
         row_number() OVER (PARTITION BY profile_id ORDER BY height, pos) AS rank
  FROM height_profiles WHERE height IS NOT NULL
)
SELECT profile_id, rank::INTEGER AS rank, pos, height FROM r WHERE rank <= 5
"""

PROFILE_WITHOUT_LOWEST_SQL = """
WITH r AS (
  SELECT profile_id, pos, height,
         row_number() OVER (PARTITION BY profile_id ORDER BY height, pos) AS rank
  FROM height_profiles WHERE height IS NOT NULL
)
SELECT profile_id, pos, height FROM r WHERE rank > 5
"""

# Ten rounds reach every cell that can be evaluated, since a sheet has ten; the others stay null and become NaN.
SHEET_CELL_VALUES_SQL = r"""
WITH RECURSIVE latest AS (
  SELECT sheet_id, name, arg_max(text, (ts, seq, update_id)) AS text FROM signal_updates
  WHERE name IN ('a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'j') GROUP BY sheet_id, name
), split AS (
  SELECT sheet_id, name, list_filter(list_transform(string_split(text, ' '), lambda p: trim(p, E' \t\n\r')), lambda p: p <> '') AS p
  FROM latest
), cells AS (
  SELECT sheet_id, name, p[1] AS l, p[2] AS o, p[3] AS r,
         (len(p) = 1 OR (len(p) = 3 AND p[2] IN ('+', '-', '*', '/')
                         AND regexp_full_match(p[3], '[a-z]+|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))
         AND regexp_full_match(p[1], '[a-z]+|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS valid
  FROM split
), v AS (
  SELECT sheet_id, name, NULL::DOUBLE AS value, 0 AS n FROM cells
  UNION ALL
  SELECT sheet_id, name,
         CASE WHEN valid IS NOT TRUE THEN 'nan'::DOUBLE WHEN o IS NULL THEN x WHEN o = '+' THEN x + y WHEN o = '-' THEN x - y
              WHEN o = '*' THEN x * y WHEN y <> 0 THEN x / y
              WHEN y = 0 THEN x * CASE WHEN y::VARCHAR LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END, n + 1
  FROM (
    SELECT c.sheet_id, c.name, c.o, c.valid, s.n,
           CASE WHEN regexp_full_match(c.l, '[a-z]+') THEN a.value ELSE try_cast(c.l AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(c.r, '[a-z]+') THEN b.value ELSE try_cast(c.r AS DOUBLE) END AS y
    FROM v s JOIN cells c ON c.sheet_id = s.sheet_id AND c.name = s.name
    LEFT JOIN v a ON a.sheet_id = c.sheet_id AND a.name = c.l
    LEFT JOIN v b ON b.sheet_id = c.sheet_id AND b.name = c.r
    WHERE s.n < 10
  )
)
SELECT sheet_id, name, coalesce(value, 'nan'::DOUBLE) AS value FROM v WHERE n = 10
"""
