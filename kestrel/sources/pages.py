"""Page-dump reader: one article per line, ``<page> <title>T</title><text>X</text>  </page>``.

Lines that lack the fixed prefix, the fixed suffix or the title/text separator
are malformed; they are kept aside with a reason instead of failing the job.
No entity decoding is done: ``&amp;`` stays five characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed framing of a page line: 14-character prefix, separator, 16-character suffix.
PAGE_PREFIX = "<page> <title>"
TEXT_SEPARATOR = "</title><text>"
PAGE_SUFFIX = "</text>  </page>"


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Page lines from a Parquet table with a ``line`` column, or from text files."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).withColumnRenamed("value", "line")


def _separator_offset(line: Column) -> Column:
    # 1-based position of the separator inside the part after the prefix; 0 if absent.
    return F.instr(F.substring(line, len(PAGE_PREFIX) + 1, 1 << 30), F.lit(TEXT_SEPARATOR))


def malformed_reason(line: Column) -> Column:
    """Why a page line cannot be parsed, or null when it is well formed."""
    return (
        F.when(~line.startswith(PAGE_PREFIX), F.lit("missing page prefix"))
        .when(~line.endswith(PAGE_SUFFIX), F.lit("missing page suffix"))
        .when(_separator_offset(line) == 0, F.lit("missing title/text separator"))
    )


def page_title(line: Column) -> Column:
    start = len(PAGE_PREFIX) + 1
    return F.substring(line, start, _separator_offset(line) - 1)


def page_text(line: Column) -> Column:
    start = _separator_offset(line) + len(PAGE_PREFIX) + len(TEXT_SEPARATOR)
    length = F.char_length(line) - len(PAGE_SUFFIX) - start + 1
    return F.substring(line, start, length)


def parse_pages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``title``/``text`` when valid and ``reason`` when malformed.

    The result keeps one row per input line (repeated lines stay separate
    articles), so a single scan can feed both the articles and the quarantine.
    """
    line = F.col(line_col)
    reason = malformed_reason(line)
    return lines.select(
        line.alias("line"),
        reason.alias("reason"),
        F.when(reason.isNull(), page_title(line)).alias("title"),
        F.when(reason.isNull(), page_text(line)).alias("text"),
    )


def articles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid articles only: ``title``, ``text``."""
    parsed = parse_pages(lines, line_col)
    return parsed.where(F.col("reason").isNull()).select("title", "text")


def quarantined(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Malformed lines with the reason they were rejected."""
    parsed = parse_pages(lines, line_col)
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")
