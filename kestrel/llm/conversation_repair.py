"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is an optional system turn followed by user and assistant turns
in alternation, ending with the assistant, or nothing.  Turns can be kept (K), given the
user or assistant role (R), deleted (D), or inserted without text (I).

The edits are found by iterative-deepening A*: depth-first search tries edits in the
order of their letters and gives up beyond a cost bound, which then rises to the least
cost that went over it.  States from which the search failed are remembered.  The first
solution is therefore the cheapest, and the smallest string of letters among equals.
Long conversations are searched in blocks, joined at the few states a block can end in.

Conversations pass through tasks as sorted rows.  A worker holds some 25 bytes for each
turn of one conversation, never its texts.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import job_dir, write_table

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; the last is for a cut-off turn that stays
WHITE_SPACE = " \t\n\v\f\r"
BLOCK = 64  # turns searched at once

# what the repaired turns so far end with
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_KEPT = {(START, SYSTEM): SYSTEM, (START, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT,
              (ASSISTANT, USER): USER}
ENDS = (START, ASSISTANT)
# a turn as one byte: its role (0: none of the three) and two marks
ROLE, USELESS, OPEN = 3, 4, 8
NEVER = 1 << 40


def least_costs(turns: bytes) -> list[int]:
    """For each turn, a cost that no repair of it and the turns after it can undercut.

    Beside each turn's own cost, two neighbours that cannot follow each other need an edit.
    """
    least, following = [0] * (len(turns) + 1), None
    for at in range(len(turns) - 1, -1, -1):
        turn = turns[at]
        own = DELETE if turn & USELESS else CUT_OFF if turn & OPEN else 0
        least[at] = own + least[at + 1]
        if turn & USELESS:
            continue
        role = turn & ROLE
        if following is not None and (role, turns[following] & ROLE) not in AFTER_KEPT:
            edit = DELETE - CUT_OFF if (turn | turns[following]) & OPEN else REROLE
            between = least[at + 1] - least[following]  # all of it useless turns
            other = CUT_OFF if turns[following] & OPEN else 0
            least[at] = max(least[at], own + between + other + edit + least[following + 1])
        following = at
    return least


def within(turns: bytes, state: int, allowed: list[int], last: bool) -> tuple[str | None, int, int]:
    """First edits in letter order that end in a state for no more than ``allowed`` there.

    Returns the edits, or None, the state, and the least cost that went over the bound.
    Edits end with the last turn; only the ``last`` block can insert turns after it.
    """
    least, most, end = least_costs(turns), max(allowed), len(turns)
    failed, edits, over = {}, [], NEVER

    def descend(at: int, state: int, spent: int) -> int | None:
        nonlocal over
        if spent + least[at] > most:
            over = min(over, spent + least[at])
            return None
        if failed.get((at, state), NEVER) <= spent:
            return None
        new = ASSISTANT if state == USER else USER
        options = [("I", at, new, INSERT)]
        if at < end:
            turn = turns[at]
            options.insert(0, ("D", at + 1, state, DELETE))
            if not turn & USELESS:
                stays = CUT_OFF if turn & OPEN else 0
                kept = AFTER_KEPT.get((state, turn & ROLE))
                if kept is not None:
                    options.append(("K", at + 1, kept, stays))
                options.append(("R", at + 1, new, REROLE + stays))
        elif spent <= allowed[state]:
            return state
        else:
            if allowed[state] >= 0:
                over = min(over, spent)
            if not last:
                options = []
        for letter, to, after, cost in options:
            edits.append(letter)
            found = descend(to, after, spent + cost)
            if found is not None:
                return found
            edits.pop()
        failed[at, state] = spent
        return None

    found = descend(0, state, 0)
    return (None, state, over) if found is None else ("".join(edits), found, over)


def _first_bound(turns: bytes, state: int, ends: tuple[int, ...]) -> int:
    """A cost below which no repair gets from ``state`` to one of ``ends``; ``NEVER`` if none does."""
    if ends == (START,) or (ends == (SYSTEM,) and state == SYSTEM):
        return DELETE * len(turns) if state == ends[0] else NEVER
    if ends == (SYSTEM,):  # all turns but one have to go
        opens = state == START and any(turn & ROLE == SYSTEM and not turn & USELESS for turn in turns)
        return DELETE * (len(turns) - 1) if opens else NEVER
    return least_costs(turns)[0]


@lru_cache(1 << 16)
def cheapest(turns: bytes, state: int, ends: tuple[int, ...], last: bool) -> tuple[int, str | None]:
    """Least cost and edits from ``state`` to one of ``ends`` under rising bounds; ``NEVER`` if out of reach."""
    bound, highest = _first_bound(turns, state, ends), DELETE * len(turns) + 2 * INSERT
    while bound <= highest:  # deleting every turn and inserting two reaches all that can be reached
        edits, _, over = within(turns, state, [bound if end in ends else -1 for end in range(4)], last)
        if edits is not None:
            return bound, edits
        bound = over
    return NEVER, None


def repair_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation's turns."""
    blocks = [turns[at:at + BLOCK] for at in range(0, len(turns), BLOCK)]
    if len(blocks) < 2:
        return cheapest(turns, START, ENDS, True)
    # cost from each state before a block to the end of the conversation
    rest = [[cheapest(blocks[-1], state, ENDS, True)[0] for state in range(4)]]
    for block in reversed(blocks[:-1]):
        rest.append([min(cheapest(block, state, (end,), False)[0] + rest[-1][end] for end in range(4))
                     for state in range(4)])
    rest.reverse()
    state, edits = START, []
    for number, block in enumerate(blocks[:-1]):
        part, end, _ = within(block, state, [max(rest[number][state] - after, -1) for after in rest[number + 1]], False)
        edits.append(part)
        state = end
    return rest[0][START], "".join(edits) + cheapest(blocks[-1], state, ENDS, True)[1]


# ---- sorted rows in tasks ---------------------------------------------------------------

PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string")


def conversation_plan(turn: np.ndarray, role: np.ndarray, ending: np.ndarray, content: np.ndarray) -> tuple:
    """Faults and cheapest edits of one conversation, in the order of ``PLAN`` without its id.

    ``turn`` holds the numbers that are not null, ``ending`` 0 for blank, 1 for cut-off and
    2 for finished texts, ``content`` two hashes of role and text.
    """
    first = np.zeros(len(role), bool)
    first[np.unique(content.view([("", np.int64)] * 2), return_index=True)[1]] = True
    blank, repeated = ending == 0, (ending != 0) & ~first
    cut_off = (ending == 1) & first
    legal = np.isin(role[:-1] * 4 + role[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    codes = role + USELESS * (blank | repeated) + OPEN * cut_off
    cost, edits = repair_edits(codes.astype(np.uint8).tobytes())
    gaps = int(turn.max() - turn.min()) + 1 - len(np.unique(turn)) if len(turn) else 0
    return gaps, int(blank.sum()), int(repeated.sum()), int(cut_off.sum()), int((~legal).sum()), cost, edits


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Stretches of rows with one id in the first column, in order; an id may have several."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)] if len(ids) else []
        for start, end in zip(cuts, cuts[1:]):
            yield int(ids[start]), batch.slice(start, end - start)


def _record_batches(rows: Iterable[tuple], names: list[str], kinds: list[pa.DataType],
                    size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for conversation, parts in groupby(_runs(batches), key=lambda run: run[0]):
            columns = zip(*([column.drop_null().to_numpy(zero_copy_only=False) for column in part.columns[1:]]
                            for _, part in parts))
            turn, role, ending, one, two = (np.concatenate(column) for column in columns)
            yield conversation, *conversation_plan(turn, role, ending, np.stack([one, two], axis=1))

    yield from _record_batches(rows(), [field.split()[0] for field in PLAN.split(", ")],
                               [pa.int64()] * 7 + [pa.string()])


REPAIRED = "conv_id long, position long, role string, text string"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted rows in which a conversation's edits precede its turns."""

    def rows():
        for conversation, parts in groupby(_runs(batches), key=lambda run: run[0]):
            edits, at, state, position = "", 0, START, 0
            turns = (turn for _, part in parts for turn in zip(*(column.to_pylist() for column in part.columns[1:])))
            for audit, role, text in turns:
                if audit is not None:
                    edits = audit
                    continue
                while edits[at] == "I":
                    state, position, at = ASSISTANT if state == USER else USER, position + 1, at + 1
                    yield conversation, position, ("user", "assistant")[state == ASSISTANT], ""
                letter, at = edits[at], at + 1
                if letter == "D":
                    continue
                if letter == "K":
                    state = AFTER_KEPT[state, "_sua".index(role[0])]
                else:
                    state = ASSISTANT if state == USER else USER
                    role = ("user", "assistant")[state == ASSISTANT]
                position += 1
                yield conversation, position, role, text
            for _ in edits[at:]:
                state, position = ASSISTANT if state == USER else USER, position + 1
                yield conversation, position, ("user", "assistant")[state == ASSISTANT], ""

    yield from _record_batches(rows(), ["conv_id", "position", "role", "text"],
                               [pa.int64(), pa.int64(), pa.string(), pa.string()], 100)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for conversation, parts in groupby(_runs(batches), key=lambda run: run[0]):
            digest, between = sha256(), b""
            for _, part in parts:
                for role, text in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield conversation, digest.hexdigest()

    yield from _record_batches(rows(), ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()])


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _sorted(rows: DataFrame, *before: Column) -> DataFrame:
    order = ["conv_id", *before, F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and the letters and cost of its cheapest repair.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored, and so
    are rows without ``conv_id``.  Turns are taken by number, null first, then by role and
    text; a null role or text is empty.  ``gaps`` counts missing turn numbers, ``blank``
    texts without content, ``duplicate`` later copies of a role and text, ``truncated``
    other texts that do not end in ``.``, ``!`` or ``?``, and ``illegal`` neighbours whose
    roles cannot follow each other.  Blank and duplicate turns have to be deleted.
    """
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    ending = F.when(trimmed == "", 0).when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), 2).otherwise(1)
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    role = F.when(F.col("role") == "", 0).otherwise(role)
    rows = _sorted(_turns(conversations)).select(
        "conv_id", "turn", role.cast("long").alias("role"), ending.cast("long").alias("ending"),
        F.xxhash64("role", "text").alias("one"), F.xxhash64(F.lit(1), "role", "text").alias("two"))
    return rows.mapInArrow(_plans, PLAN)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``, numbered from 1: ``conv_id, position, role, text``.

    Each conversation's turns lie together and in order in one partition.
    """
    edits = plans.select("conv_id", "audit")
    rows = edits.unionByName(_turns(conversations), allowMissingColumns=True)
    return _sorted(rows, F.col("audit").desc_nulls_last()).select("conv_id", "audit", "role", "text") \
        .mapInArrow(_edited, REPAIRED)


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``ids``: its plan and the SHA-256 of its repaired turns.

    The hash is that of the lines ``role:text``.  Conversations without turns have zeros,
    no edits, and the hash of nothing.
    """
    plans = write_table(repair_plans(conversations), job_dir(conversations.sparkSession, "repair_plans"))
    digests = repaired_turns(conversations, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    found = ids.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
    return found.fillna(0, [name for name in plans.columns if name not in ("conv_id", "audit")]) \
        .fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
