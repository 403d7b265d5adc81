"""Token-id files: canonical length-limited Huffman coding from global counts.

Ids are counted over all documents, and one canonical code of at most 16 bits
serves every file.  Each document's code starts at a byte, with the bit offset
of every 1,024th id kept beside it, so a reader can start at any checkpoint and
decode many stretches at once with one table look-up per id.  A file is a row
group of independent blocks, each holding whole documents in ascending order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .frames import map_batches, stored
from .tokens import encoder
from .words import ragged, text_slices

MAX_BITS = 16
CHECKPOINT = 1024
BLOCK_BYTES = 1_000_000
TOKENS_PER_FILE = 20_000_000

BLOCK_SCHEMA = ("file_no int, block_no int, first_token long, doc_ids array<long>, n_tokens array<long>, "
                "byte_starts array<long>, checkpoints binary, payload binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with these counts (package-merge).

    Symbols that never occur get 0.  A lone symbol gets 1.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError("more symbols than codes")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, leaf_flags = weights, [np.ones(len(weights), bool)]
    for _ in range(max_bits - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        leaf_flags.append(rank < len(weights))
    take = 2 * len(weights) - 2
    for flags in reversed(leaf_flags):
        leaves = int(flags[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol, counting upwards."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    steps = np.left_shift(1, MAX_BITS - sizes)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - sizes)
    return codes


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every run of 16 bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
    symbols[:spans.sum()] = np.repeat(order, spans)
    sizes[:spans.sum()] = np.repeat(lengths[order], spans)
    return symbols, sizes


def encode_documents(ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Code documents ``ids[bounds[i]:bounds[i + 1]]``, each from a new byte on.

    Returns all bytes, the byte at which each document starts (with the end),
    and each document's checkpoints: bit offsets as little-endian 32-bit integers.
    """
    sizes = lengths[ids].astype(np.int64)
    bits = np.append(0, np.cumsum(sizes))
    widths = (bits[bounds[1:]] - bits[bounds[:-1]] + 7) // 8
    starts = np.append(0, np.cumsum(widths))
    within = bits[:-1] - np.repeat(bits[bounds[:-1]], np.diff(bounds))
    at = within + np.repeat(starts[:-1] * 8, np.diff(bounds))
    # A code of up to 16 bits touches three bytes at most; no two codes share a bit, so sums join them.
    shifted = codes[ids].astype(np.int64) << (24 - sizes - (at & 7))
    payload = np.zeros(int(starts[-1]) + 3)
    for k in range(3):
        payload += np.bincount((at >> 3) + k, weights=(shifted >> (16 - 8 * k)) & 255, minlength=len(payload))
    marks = [within[a:b:CHECKPOINT].astype("<u4").tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return payload[:int(starts[-1])].astype(np.uint8), starts, marks


def decode_documents(payload: np.ndarray, byte_starts: np.ndarray, n_tokens: np.ndarray, marks: np.ndarray,
                     symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All ids of a block's documents; stretches between checkpoints are decoded side by side."""
    stretches = -(-n_tokens // CHECKPOINT)
    doc = np.repeat(np.arange(len(n_tokens)), stretches)
    number = ragged(np.zeros(len(stretches), np.int64), stretches)
    left = np.minimum(n_tokens[doc] - number * CHECKPOINT, CHECKPOINT)
    at = byte_starts[doc] * 8 + marks
    out = np.zeros(int(n_tokens.sum()), np.uint32)
    to = np.cumsum(left) - left
    data = np.append(payload, np.zeros(3, np.uint8)).astype(np.int64)
    words = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], left[order]
    for step in range(int(left[0]) if len(left) else 0):
        live = int(np.searchsorted(-left, -step, side="left"))
        at, to = at[:live], to[:live]
        run = (words[at >> 3] >> (8 - (at & 7))) & 0xFFFF
        out[to + step] = symbols[run]
        at += sizes[run]
    return out


MAX_ID = (1 << 16) - 1


def token_blobs(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id, n_tokens, ids``: each document's ids and ``end_id`` as little-endian 16-bit integers."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, end, texts in text_slices(batch.column(1)):
            ids, bounds = encoder(tokenizer_file).encode(texts)
            if len(ids) and ids.max() > MAX_ID:
                raise ValueError(f"token files hold ids up to {MAX_ID}, but the tokenizer gave {ids.max()}")
            ids = np.insert(ids, bounds[1:], end_id).astype("<u2")
            bounds = bounds + np.arange(len(bounds))
            blobs = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((bounds * 2).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(np.diff(bounds)), blobs],
                                             names=["doc_id", "n_tokens", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, n_tokens long, ids binary")


def _flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column end to end, and each row's bounds among them."""
    column = column.cast(pa.large_binary())
    width = np.dtype(kind).itemsize
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    values = np.frombuffer(data, kind, (bounds[-1] - bounds[0]) // width, bounds[0]) if bounds[-1] > bounds[0] else np.zeros(0, kind)
    return values, (bounds - bounds[0]) // width


def count_ids(blobs: DataFrame) -> np.ndarray:
    """How often each 16-bit id occurs in all documents: one row per id and task reaches the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            counts += np.bincount(_flat(batch.column(0), "<u2")[0], minlength=1 << 16)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in blobs.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> str:
    """Encode all documents into files of blocks in ascending ``doc_id`` order and return their folder.

    A null text counts as empty and holds only ``end_id``.  The folder has the
    ``blocks`` (``BLOCK_SCHEMA``) and, in ``code_lengths``, how many bits the code of
    each id has, which is all that a reader needs.
    """
    blobs = stored(token_blobs(docs, tokenizer_file, end_id), "token-ids")
    counts = count_ids(blobs)
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def code(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size = max(1, int(batch.num_rows * SLICE_IDS / max(1, batch.column(2).nbytes // 2)))
        for row in range(0, batch.num_rows, size):
            part = batch.slice(row, size)
            ids, bounds = _flat(part.column(2), "<u2")
            payload, starts, marks = encode_documents(ids, bounds, lengths, codes)
            raw = payload.tobytes()
            coded = [raw[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(marks, pa.binary()), pa.array(coded, pa.binary())],
                                             names=["doc_id", "n_tokens", "checkpoints", "payload"])

    # In one pass with the coding, as a second one would need as many Python workers again.
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, block_no, first, held, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def block() -> pa.RecordBatch:
            starts = np.cumsum([0, *(len(r[3]) for r in held)])[:-1]
            values = [[file_no], [block_no], [first], [[r[0] for r in held]], [[r[1] for r in held]], [starts.tolist()],
                      [b"".join(r[2] for r in held)], [b"".join(r[3] for r in held)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)],
                                              names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[3])
                if size >= BLOCK_BYTES:
                    yield block()
                    block_no, first, held, size = block_no + 1, first + sum(r[1] for r in held), [], 0
        if held:
            yield block()

    files = max(1, int(counts.sum() // TOKENS_PER_FILE))
    # Finding the ranges reads the documents once more, so they are put in order before they are coded.
    ordered = blobs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "n_tokens")
    path = fresh_dir(docs.sparkSession, "token-files")
    ordered.mapInArrow(lambda batches: blocks(part for batch in batches if batch.num_rows for part in code(batch)), BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    used = np.flatnonzero(lengths)
    table = docs.sparkSession.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)), "id int, bits int")
    table.coalesce(1).write.parquet(f"{path}/code_lengths")
    return path


SLICE_IDS = 1_000_000


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files to ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts the ids of all documents before."""
    files = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    lengths = np.zeros(1 << 16, np.uint8)
    for row in spark.read.schema("id int, bits int").parquet(f"{path}/code_lengths").collect():
        lengths[row["id"]] = row["bits"]
    symbols, sizes = decode_table(lengths)
    last = F.max(F.struct("block_no", (F.col("first_token") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("end")))
    totals = sorted((r["file_no"], r["end"]) for r in files.groupBy("file_no").agg(last["end"].alias("end")).collect())
    bases, total = {}, 0
    for file_no, tokens in totals:
        bases[file_no], total = total, total + tokens

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            value = {n: row.column(k)[0] for k, n in enumerate(row.schema.names)}
            counts = value["n_tokens"].values.to_numpy(zero_copy_only=False)
            ids = decode_documents(np.frombuffer(value["payload"].as_py(), np.uint8), value["byte_starts"].values.to_numpy(zero_copy_only=False),
                                   counts, np.frombuffer(value["checkpoints"].as_py(), "<u4").astype(np.int64), symbols, sizes)
            bounds = np.append(0, np.cumsum(counts))
            raw = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            start = bounds[:-1] + value["first_token"].as_py() + bases[value["file_no"].as_py()]
            yield pa.RecordBatch.from_arrays([value["doc_ids"].values, pa.array(start), pa.array(counts), pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(files, work, "doc_id long, start long, n_tokens long, ids_crc32 long")
