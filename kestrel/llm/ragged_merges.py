"""Byte-pair merging of many sequences at once in flat numpy arrays.

Sequences lie end to end in one array, with the offset of each.  In each round
every unfinished sequence applies its own lowest-ranked adjacent pair, all
sequences in the same numpy calls, until no sequence has a pair left.
"""

import numpy as np

NO_PAIR = np.int32(2**31 - 1)


class PairTable:
    """Ranks and results of mergeable symbol pairs, looked up by binary search."""

    def __init__(self, left, right, rank, merged):
        keys = np.asarray(left, np.int64) << 32 | np.asarray(right, np.int64)
        order = np.argsort(keys, kind="stable")
        # a last entry that no pair equals keeps every search position valid
        self.keys = np.append(keys[order], np.int64(2**63 - 1))
        self.ranks = np.append(np.asarray(rank, np.int32)[order], NO_PAIR)
        self.merged = np.append(np.asarray(merged, np.int32)[order], np.int32(-1))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_PAIR`` if the pair never merges) and merged symbol of each pair."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        found = self.keys[at] == keys
        return np.where(found, self.ranks[at], NO_PAIR), self.merged[at]


def merge_all(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence to its end; returns the surviving symbols and the new lengths.

    The outcome equals merging one pair at a time, always the lowest rank and of
    those the leftmost.  A sequence merges several occurrences of its lowest rank in
    one round only if none of the pairs that this makes could come before them.
    Every length must be at least 1.
    """
    total = len(lengths)
    finished: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    owner = np.arange(total)
    symbols = symbols.astype(np.int32)
    ranks, results = _all_pairs(symbols, lengths, table)
    while total:
        starts = np.cumsum(lengths) - lengths
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == NO_PAIR
        if done.any():
            keep = np.repeat(~done, lengths)
            finished.append((owner[done], lengths[done], symbols[~keep]))
            symbols, ranks, results = symbols[keep], ranks[keep], results[keep]
            owner, lengths, lowest = owner[~done], lengths[~done], lowest[~done]
            total = len(owner)
            if not total:
                break
        segment = np.repeat(np.arange(total), lengths)
        hits = np.flatnonzero(ranks == lowest[segment])
        hits = _apart(hits, segment)
        hits = _safe(hits, segment, symbols, results, lowest, table)
        symbols[hits] = results[hits]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        new_index = np.cumsum(keep) - 1
        changed = new_index[hits]
        segment = segment[keep]
        symbols, ranks, results = symbols[keep], ranks[keep], results[keep]
        lengths = np.bincount(segment, minlength=total)
        before = changed[changed > 0] - 1
        at = np.concatenate([changed, before])
        _refresh(at, symbols, segment, ranks, results, table)
    return _in_order(finished)


def _in_order(finished):
    """The finished sequences laid end to end again in their first order."""
    if not finished:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    owner, lengths, symbols = (np.concatenate(column) for column in zip(*finished))
    order = np.argsort(owner)
    sizes = lengths[order]
    moved = (np.cumsum(lengths) - lengths)[order] - (np.cumsum(sizes) - sizes)
    return symbols[np.repeat(moved, sizes) + np.arange(len(symbols))], sizes


def _all_pairs(symbols, lengths, table):
    ranks = np.full(len(symbols), NO_PAIR)
    results = np.full(len(symbols), -1, np.int32)
    if len(symbols) > 1:
        ranks[:-1], results[:-1] = table.find(symbols[:-1], symbols[1:])
    if len(lengths):
        ranks[np.cumsum(lengths) - 1] = NO_PAIR  # the last symbol of a sequence has no right neighbour
    return ranks, results


def _apart(hits, segment):
    """Of touching occurrences such as those in ``aaaa``, every second one from the left."""
    new_run = np.ones(len(hits), bool)
    new_run[1:] = (np.diff(hits) != 1) | (np.diff(segment[hits]) != 0)
    run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
    return hits[(np.arange(len(hits)) - run_start) % 2 == 0]


def _safe(hits, segment, symbols, results, lowest, table):
    """Keep one occurrence, the leftmost, where merging all at once could change the order of merges."""
    owners = segment[hits]
    first = np.ones(len(hits), bool)
    first[1:] = np.diff(owners) != 0
    if first.all():
        return hits
    several = np.bincount(owners, minlength=len(lowest)) > 1
    check = hits[several[owners]]
    last = len(symbols) - 1
    after = symbols.copy()
    after[hits] = results[hits]
    risky = np.zeros(len(lowest), bool)
    is_second = np.zeros(len(symbols), bool)
    is_second[hits + 1] = True
    previous = np.maximum(check - 1, 0)
    previous_merged = np.where(is_second[previous], np.maximum(check - 2, 0), previous)
    following = np.minimum(check + 2, last)
    for left, right, inside in (
        (after[previous_merged], results[check], (check > 0) & (segment[previous] == segment[check])),
        (results[check], symbols[following], (check + 2 <= last) & (segment[following] == segment[check])),
        (results[check], after[following], (check + 2 <= last) & (segment[following] == segment[check])),
    ):
        rank, _ = table.find(left, right)
        risky[segment[check[inside & (rank <= lowest[segment[check]])]]] = True
    return hits[first | ~risky[owners]]


def _refresh(at, symbols, segment, ranks, results, table):
    right = np.minimum(at + 1, len(symbols) - 1)
    rank, result = table.find(symbols[at], symbols[right])
    inside = (at + 1 < len(symbols)) & (segment[right] == segment[at])
    ranks[at] = np.where(inside, rank, NO_PAIR)
    results[at] = result
