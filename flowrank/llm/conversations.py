"""Repair of conversations whose turns are missing, repeated, blank, cut short or out of order.

A sound conversation has an optional system message and then pairs of a user's
and an assistant's message.  Repairs keep, delete or give another role to each
message, or insert an empty one; the cheapest set of repairs is a shortest path
over the lattice of messages and roles.  It is searched from both ends at once.
When the two searches have met and no equally cheap crossing can be left, the
path whose list of edits comes first in the alphabet is taken.

A search holds a few numbers for each message and no text.  Texts are sorted by
conversation and repaired as a stream, so long conversations need little memory.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .frames import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# What is wrong with a message, the first that holds: only white space, said before in the same role, no end of a sentence.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

# Where a conversation stands: nothing yet, after the system's, a user's or an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
_STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_ENDS = (START, ASSISTANT)
_LEGAL = ("su", "ua", "au")

_FAR = 1 << 60
_ROWS_PER_BATCH = 2000


def _answer(state: int) -> int:
    """The state after a message in the role that is due."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def _edits(initial: str, fault: str) -> tuple[tuple[int, str, int, int], ...]:
    """Every ``(state, edit, cost, next state)`` of a message with this initial of its role and this fault."""
    moves = [(state, DELETE, COSTS[DELETE], state) for state in range(4)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        moves += [(state, KEEP, COSTS[KEEP] + extra, after) for state, after in _STEPS.get(initial, {}).items()]
        moves += [(state, REROLE, COSTS[REROLE] + extra, _answer(state)) for state in range(4)]
    return tuple(moves)


_INSERTS = tuple((state, INSERT, COSTS[INSERT], _answer(state)) for state in range(4))


def cheapest_edits(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of ``(initial of the role, fault)`` messages; of equals, the first by alphabet."""
    n = len(messages)

    def onward(node: int) -> Iterator[tuple[str, int, int]]:
        """Edits from a node: ``4 * messages done + state``."""
        done, state = divmod(node, 4)
        for before, edit, cost, after in _INSERTS:
            if before == state:
                yield edit, cost, 4 * done + after
        if done < n:
            for before, edit, cost, after in _edits(*messages[done]):
                if before == state:
                    yield edit, cost, 4 * (done + 1) + after

    def backward(node: int) -> Iterator[tuple[str, int, int]]:
        done, state = divmod(node, 4)
        for before, edit, cost, after in _INSERTS:
            if after == state:
                yield edit, cost, 4 * done + before
        if done:
            for before, edit, cost, after in _edits(*messages[done - 1]):
                if after == state:
                    yield edit, cost, 4 * (done - 1) + before

    spent, left = array("q", [_FAR]) * (4 * n + 4), array("q", [_FAR]) * (4 * n + 4)
    ahead, back = [(0, START)], [(0, 4 * n + end) for end in _ENDS]
    spent[START] = 0
    for _, node in back:
        left[node] = 0
    best, settled = spent[START] + left[START], []

    while ahead and back and ahead[0][0] + back[0][0] <= best:
        forward = ahead[0][0] <= back[0][0]
        heap, own, other, moves = (ahead, spent, left, onward) if forward else (back, left, spent, backward)
        so_far, node = heapq.heappop(heap)
        if so_far > own[node]:
            continue
        if forward:
            settled.append(node)
        for _, cost, reached in moves(node):
            best = min(best, so_far + cost + other[reached])
            if so_far + cost < own[reached]:
                own[reached] = so_far + cost
                heapq.heappush(heap, (so_far + cost, reached))

    # Nodes of the forward search from which a cheapest path goes on; free edits lead to later nodes, so this order sees those first.
    useful = bytearray(4 * n + 4)

    def cheapest(node: int, cost: int) -> Iterator[tuple[str, int, int]]:
        for edit, more, reached in onward(node):
            if cost + more + left[reached] == best or (useful[reached] and cost + more == spent[reached]):
                yield edit, cost + more, reached

    for node in reversed(settled):
        useful[node] = any(True for _ in cheapest(node, spent[node]))

    node, cost, audit = START, 0, []
    while cost < best or node < 4 * n:
        edit, cost, node = min(cheapest(node, cost))
        audit.append(edit)
    return best, "".join(audit)


def message_fault(text: str) -> Column:
    """The fault that a message has by itself."""
    last = F.regexp_extract(text, r"([^ \t-\r])[ \t-\r]*\z", 1)
    return F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _report(conv_id: object, rows: Iterable[tuple]) -> tuple:
    """One conversation's figures from its ``(conv_id, turn, initial, fault)`` rows in order."""
    turns, low, high, illegal, messages = 0, None, None, 0, []
    for _, turn, initial, fault in rows:
        if turn is not None and turn != high:
            turns, low, high = turns + 1, turn if low is None else low, turn
        if messages and messages[-1][0] + initial not in _LEGAL:
            illegal += 1
        messages.append((initial, fault))
    faults = [sum(f == kind for _, f in messages) for kind in (BLANK, DUPLICATE, TRUNCATED)]
    return conv_id, high - low + 1 - turns if turns else 0, *faults, illegal, *cheapest_edits(messages)


def _ordered(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _messages(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with nulls in role and text as one space, and ``print`` to order messages of one turn."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(text).alias("print"))


def conversation_reports(rows: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation, one row for each ``conv_id``.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count messages by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other; ``cost``
    and ``audit`` are the repair's cost and its edits.  Messages are taken by
    ``turn``, those without one first, and within a turn by role and text hash.
    """
    messages = _messages(rows)
    light = messages.select("conv_id", "turn", "role", "print", F.substring("role", 1, 1).alias("initial"), message_fault("text").alias("fault"))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy("turn")) > 1
    judged = light.withColumn("repeated", repeated).withColumn("fault", F.when(F.col("repeated") & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    kind = rows.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_report(conv_id, own) for conv_id, own in groupby(_rows(batches), itemgetter(0))), schema)

    ordered = _ordered(judged, "turn", "role", "print", "repeated").select("conv_id", "turn", "initial", "fault")
    return ordered.mapInArrow(work, f"conv_id {kind.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The repaired messages of one conversation; its first row carries the edits, the others its messages in order."""
    rows = iter(rows)
    conv_id, _, edits = next(rows)
    state, place = START, 0
    for edit in edits:
        role, text = next(rows)[1:] if edit != INSERT else (None, "")
        if edit == DELETE:
            continue
        if edit == KEEP:
            state = _STEPS[role[0]][state]
        else:
            state = _answer(state)
            role = "assistant" if state == ASSISTANT else "user"
        yield conv_id, place, role, text
        place += 1


def repair_conversations(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of every message after the repairs in ``reports``.

    ``rows`` are those the reports were made from.  The messages of a conversation
    lie together in one partition, in order.
    """
    kind = rows.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    edits = reports.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).cast("long").alias("print"))
    both = edits.unionByName(_messages(rows).withColumn("part", F.lit(1)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(chain.from_iterable(_repaired(own) for _, own in groupby(_rows(batches), itemgetter(0))), schema)

    return _ordered(both, "part", "turn", "role", "print").select("conv_id", "role", "text").mapInArrow(
        work, f"conv_id {kind.simpleString()}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the hash of a repaired conversation's ``role:text`` lines, from :func:`repair_conversations`."""
    kind = repaired.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("repaired_sha256", pa.string())])

    def digest(conv_id: object, own: Iterable[tuple]) -> tuple:
        total = hashlib.sha256()
        for _, place, role, text in own:
            total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return conv_id, total.hexdigest()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(conv_id, own) for conv_id, own in groupby(_rows(batches), itemgetter(0))), schema)

    return repaired.mapInArrow(work, f"conv_id {kind.simpleString()}, repaired_sha256 string")


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Report and digest of every conversation; one that loses all its messages has the digest of an empty text."""
    reports = stored(conversation_reports(rows), "conversation-reports")
    digests = conversation_digests(repair_conversations(rows, reports))
    return reports.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
