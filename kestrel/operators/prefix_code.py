"""Character statistics and optimal binary prefix codes (Huffman) over a corpus.

Symbol counting is a distributed aggregation.  Only the resulting frequency
table, whose size is bounded by the number of Unicode code points, is brought
to the driver to merge the code tree; coded sizes per document are computed
back on the cluster with the codebook as a join table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on distinct symbols: every Unicode code point.
MAX_SYMBOLS = 0x110000


def code_points(text):
    """Array of the code points of ``text``, one string each (empty for empty text)."""
    return F.when(F.char_length(text) > 0, F.split(text, "", -1)).otherwise(F.array().cast("array<string>"))


def symbol_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``symbol, n``: occurrences of every code point across all texts."""
    return (
        docs.select(F.explode(code_points(F.col(text_col))).alias("symbol"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _collect_frequencies(freqs: DataFrame) -> list[tuple[str, int]]:
    rows = freqs.select("symbol", "n").limit(MAX_SYMBOLS + 1).collect()
    if len(rows) > MAX_SYMBOLS:
        raise ValueError("frequency table has more rows than there are code points")
    return [(r["symbol"], int(r["n"])) for r in rows]


def huffman_cost(weights: Iterable[int]) -> int:
    """Minimum total coded length: the sum of all merge weights (one symbol: 1 bit each)."""
    heap = [w for w in weights if w > 0]
    if not heap:
        return 0
    if len(heap) == 1:
        return heap[0]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        total += merged
        heapq.heappush(heap, merged)
    return total


def huffman_codes(freqs: Iterable[tuple[str, int]]) -> dict[str, str]:
    """Symbol -> bit string.  Ties merge by weight, then by smallest contained symbol.

    A lone symbol gets the 1-bit code ``"0"``; an empty input gives no codes.
    """
    items = sorted((w, s) for s, w in freqs if w > 0)
    if not items:
        return {}
    if len(items) == 1:
        return {items[0][1]: "0"}
    # heap entries: (weight, smallest symbol, node id); nodes are leaves or (left, right)
    nodes: list = []
    heap = []
    for w, s in items:
        nodes.append(s)
        heap.append((w, s, len(nodes) - 1))
    heapq.heapify(heap)
    while len(heap) > 1:
        w1, s1, a = heapq.heappop(heap)
        w2, s2, b = heapq.heappop(heap)
        nodes.append((a, b))
        heapq.heappush(heap, (w1 + w2, min(s1, s2), len(nodes) - 1))
    codes: dict[str, str] = {}
    stack = [(heap[0][2], "")]
    while stack:
        node_id, prefix = stack.pop()
        node = nodes[node_id]
        if isinstance(node, tuple):
            stack.append((node[0], prefix + "0"))
            stack.append((node[1], prefix + "1"))
        else:
            codes[node] = prefix
    return codes


def prefix_code_cost(freqs: DataFrame) -> DataFrame:
    """One row: ``n_symbols, n_chars, total_bits, bits_per_char`` of the optimal code."""
    pairs = _collect_frequencies(freqs)
    n_chars = sum(w for _, w in pairs)
    total = huffman_cost(w for _, w in pairs)
    per_char = (total / n_chars) if n_chars else None
    return freqs.sparkSession.createDataFrame(
        [(len(pairs), n_chars, total, per_char)],
        "n_symbols long, n_chars long, total_bits long, bits_per_char double",
    )


def codebook(spark: SparkSession, freqs: DataFrame) -> DataFrame:
    """``symbol, weight, code, bits`` for every symbol of the frequency table."""
    pairs = _collect_frequencies(freqs)
    codes = huffman_codes(pairs)
    rows = [(s, w, codes[s], len(codes[s])) for s, w in pairs]
    return spark.createDataFrame(rows, "symbol string, weight long, code string, bits int")


def coded_sizes(docs: DataFrame, book: DataFrame, doc_key: str, text_col: str = "text") -> DataFrame:
    """``doc_key, n_chars, n_bits`` of every document under ``book``.

    Each character is looked up in the alphabet-sized codebook (broadcast) and
    the bits are summed per document with map-side partial aggregation, so the
    only shuffle carries one partial sum per document and task.
    """
    chars = docs.select(doc_key, F.explode_outer(code_points(F.col(text_col))).alias("symbol"))
    sized = chars.join(F.broadcast(book.select("symbol", "bits")), "symbol", "left")
    return sized.groupBy(doc_key).agg(
        F.count("symbol").alias("n_chars"),
        F.coalesce(F.sum("bits"), F.lit(0)).cast("long").alias("n_bits"),
    )
