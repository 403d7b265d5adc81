"""Best-fit packing of tokenised documents into fixed-size training sequences.

Documents are encoded and cut into pieces no longer than a sequence.  Sequences
have three capacities: tokens, pieces and attention cost (the sum of squared
piece lengths).  Pieces are placed by best fit in falling order of length: a
piece goes to the open sequence that the chosen rule rates best among those
with room under every capacity.

Only a piece's length matters to that choice, so the plan is made on the count
of pieces per length, a table that the capacity bounds whatever the corpus
size, and open sequences with equal room are handled together.  Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import map_batches, stored
from .tokens import encoder
from .words import text_slices

# Pieces that are sorted and numbered together.  Most may be of one length, and with 1,024 ids each they take 16 MB.
ROWS_PER_BUCKET = 4_000


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence; ``pieces`` and ``attention`` of None do not bind."""

    tokens: int = 1024
    pieces: int | None = None
    attention: int | None = None

    def vector(self) -> tuple[int, int, int]:
        return self.tokens, self.pieces or self.tokens, self.attention or self.tokens**2


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int, with_ids: bool = False) -> DataFrame:
    """Encode ``text`` of each document, append ``end_id`` and cut what is longer than ``max_tokens``.

    Every piece but the first has ``max_tokens`` tokens.  A null text counts as
    empty and gives one piece holding only ``end_id``.  Returns ``doc_id, piece,
    start, length, ids_crc32`` and, if asked for, ``ids``.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).encode
        for row, end, texts in text_slices(batch.column(1)):
            ids, bounds = encode(texts)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            totals = np.diff(bounds)
            counts = -(-totals // max_tokens)
            doc = np.repeat(np.arange(len(totals)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            stop = totals[doc] - (counts[doc] - 1 - piece) * max_tokens
            start = np.maximum(stop - max_tokens, 0)
            low, high = bounds[doc] + start, bounds[doc] + stop
            raw = memoryview(ids.tobytes())
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(low.tolist(), high.tolist(), strict=True)]
            columns = [batch.column(0).slice(row, end - row).take(pa.array(doc)), pa.array(piece, pa.int32()),
                       pa.array(start), pa.array(stop - start), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(low, high[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, schema)


def plan_sequences(counts: dict[int, int], capacity: Capacity = Capacity(), rule: str = "norm",
                   weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length by vector best fit.

    ``rule`` is ``norm`` (least weighted norm of the room left after placing) or
    ``dot`` (largest weighted dot product of the piece's demand and the room).
    Demands and room are measured as shares of the capacities.  Returns rows
    ``(length, first, end, sequence, copies, offset)``: of the pieces of a
    length, numbers ``first`` to ``end - 1`` lie ``copies`` to a sequence from
    ``sequence`` on, each sequence's first at ``offset``.
    """
    limits = capacity.vector()
    scale = np.array(weights) / np.square(np.array(limits, float))
    open_runs: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        demand = (length, 1, length * length)
        if any(d > m for d, m in zip(demand, limits, strict=True)):
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        placed, total = 0, counts[length]
        while placed < total:
            rooms = np.array(list(open_runs), np.int64).reshape(-1, 3)
            fits = np.flatnonzero((rooms >= demand).all(axis=1))
            if len(fits):
                room = rooms[fits]
                score = -((room - demand) ** 2.0 @ scale) if rule == "norm" else (room * np.array(demand, float)) @ scale
                key = tuple(int(v) for v in room[int(np.argmax(score))])
                first, size = open_runs[key].pop()
            else:
                key, first, size = limits, sequences, total - placed
            copies = min(r // d for r, d in zip(key, demand, strict=True))
            copies = min(copies, total - placed)
            used = min(size, (total - placed) // copies)
            if not len(fits):
                sequences += used
            elif used < size:
                open_runs[key].append((first + used, size - used))
            if key in open_runs and not open_runs[key]:
                del open_runs[key]
            rows.append((length, placed, placed + used * copies, first, copies, limits[0] - key[0]))
            placed += used * copies
            left = tuple(r - copies * d for r, d in zip(key, demand, strict=True))
            if min(left) > 0:
                open_runs[left].append((first, used))
    return rows


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    ``pieces`` is read twice and should be a stored table.  Other columns stay.
    Repeated rows are packed each on their own; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity, rule)
    buckets = max(1, sum(counts.values()) // ROWS_PER_BUCKET)
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    numbered = (keyed.withColumn("_at", F.row_number().over(order) - 1).join(bases, ["length", "_bucket"])
                .withColumn("_at", F.col("_at") + F.col("_base")))
    places = spark.createDataFrame(plan, "length long, _first long, _end long, _sequence long, _copies long, _offset long")
    inside = F.col("_at") - F.col("_first")
    # The plan's size depends on the capacity alone, so it can always be broadcast.
    found = numbered.join(F.broadcast(places), "length").where((F.col("_at") >= F.col("_first")) & (F.col("_at") < F.col("_end")))
    return found.select(*pieces.columns, (F.col("_sequence") + F.floor(inside / F.col("_copies"))).cast("long").alias("sequence_id"),
                        (F.col("_offset") + inside % F.col("_copies") * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: Capacity = Capacity(),
                   rule: str = "norm", with_ids: bool = False) -> DataFrame:
    """Encode, cut and pack documents; see ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(docs, tokenizer_file, end_id, capacity.tokens, with_ids), "pieces"), capacity, rule)
