"""Near-duplicate documents: an exact Jaccard join on word shingles by vertical partitioning.

The global order of shingles, here that of their hashes, is cut into fragments.
Every fragment is counted on its own and the counts are summed, so no task ever
holds whole documents together:

1. Documents with equal shingle sets become one set.  Fragments count how many
   of a set's shingles occur in another set.  A partner must share
   ``threshold`` of them, so most sets end here.
2. The sets left meet in candidate pairs through their rarest shared shingles.
   Each set is first compared with one central set per shingle, which joins
   large groups of near copies without comparing all their members.  Then only
   pairs that no link connects yet are compared.
3. A candidate's overlap is the sum of its overlaps in each fragment.

A shingle counts as equal if its 64-bit hash is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import map_batches, stored
from .words import SPACED, Texts, mix, shingles, split_words, text_slices

SHINGLE_WORDS = 5
THRESHOLD = 80
SHINGLES_PER_FRAGMENT = 2_000_000
SETS_PER_BUCKET = 20_000
OVERLAP_FRAGMENTS = 8


def distinct_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` in that order, each pair once."""
    doc, value = shingles(split_words(texts, SPACED), size)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def _set_ids(texts: Texts, doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and id of each text's set; equal sets have equal ids, the empty set has 0."""
    sizes = np.bincount(doc, minlength=len(texts))
    ids = np.zeros(len(texts), np.uint64)
    has = np.flatnonzero(sizes)
    if len(has):
        ids[has] = mix(np.add.reduceat(mix(value ^ np.uint64(0xA5A5A5A5A5A5A5A5)), np.searchsorted(doc, has))) | np.uint64(1)
    return sizes, ids


def shingle_sets(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of each whole text."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, end, texts in text_slices(batch.column(1)):
            sizes, ids = _set_ids(texts, *distinct_shingles(texts, size))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(sizes), pa.array(ids.view(np.int64))],
                                             names=["doc_id", "n_shingles", "set_id"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, n_shingles long, set_id long")


_FRAGMENT_SCHEMA = "fragment int, tokens binary, sets binary, counts binary, known_sets binary, known_counts binary"


def shared_counts(docs: DataFrame, fragments: int, buckets: int, size: int = SHINGLE_WORDS) -> DataFrame:
    """``set_id, shared``: at least how many of a set's shingles occur in some other set.

    A shingle that several sets of one batch hold is counted there and sent on
    once, so a shingle found in most documents stays small.  The count may be too
    high, for sets met in several batches, but never too low.  Each fragment sends
    its counts on in ``buckets`` packed rows, not in one row for each set.
    """

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for _, _, texts in text_slices(batch.column(0)):
            doc, value = distinct_shingles(texts, size)
            _, ids = _set_ids(texts, doc, value)
            first = np.zeros(len(texts), bool)
            first[np.unique(ids, return_index=True)[1]] = True
            doc, value = doc[first[doc]], value[first[doc]]
            order = np.argsort(value, kind="stable")
            ranked = value[order]
            new = np.ones(len(ranked), bool)
            new[1:] = ranked[1:] != ranked[:-1]
            runs = np.flatnonzero(new)
            repeated = np.diff(np.append(runs, len(ranked))) > 1
            several = np.zeros(len(value), bool)
            several[order] = np.repeat(repeated, np.diff(np.append(runs, len(ranked))))
            place = ((value >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
            once = ranked[runs[repeated]]
            once_place = ((once >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
            by_place = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[by_place], np.arange(fragments + 1))
            columns: list[list] = [[] for _ in range(6)]
            for fragment in np.flatnonzero(np.diff(bounds)).tolist():
                rows = by_place[bounds[fragment]:bounds[fragment + 1]]
                alone, known = rows[~several[rows]], rows[several[rows]]
                docs_alone, counts = np.unique(doc[alone], return_counts=True)
                docs_known, known_counts = np.unique(doc[known], return_counts=True)
                flagged = once[once_place == fragment]
                for column, item in zip(columns, (
                        fragment, np.concatenate([value[alone], flagged]).astype("<u8").tobytes(),
                        np.append(ids[docs_alone], np.uint64(0)).tobytes(), np.append(counts, len(flagged)).astype("<u4").tobytes(),
                        ids[docs_known].tobytes(), known_counts.astype("<u4").tobytes()), strict=True):
                    column.append(item)
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                             names=[c.split()[0] for c in _FRAGMENT_SCHEMA.split(", ")])

    def count(table: pa.Table) -> pa.Table:
        def flat(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        token = flat("tokens", "<u8")
        owner = np.repeat(flat("sets", "<u8"), flat("counts", "<u4"))
        order = np.lexsort((owner, token))
        token, owner = token[order], owner[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
        # Flagged shingles have owner 0 and are shared even if no other batch has them.
        token, owner = token[new], owner[new]
        starts = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.zeros(0, np.int64)
        widths = np.diff(np.append(starts, len(token)))
        shared = owner[np.repeat(widths > 1, widths)]
        sets, counts = np.unique(shared[shared != 0], return_counts=True)
        sets, counts = np.concatenate([sets, flat("known_sets", "<u8")]), np.concatenate([counts, flat("known_counts", "<u4")])
        bucket = ((sets >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        packed = [[x[order][a:b].astype(kind).tobytes() for a, b in zip(starts, [*starts[1:], len(order)], strict=True)] for x, kind in ((sets, "<u8"), (counts, "<u4"))]
        return pa.table({"bucket": found, "sets": pa.array(packed[0], pa.binary()), "counts": pa.array(packed[1], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        sets, counts = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("sets", "<u8"), ("counts", "<u4")))
        total, which = np.unique(sets, return_inverse=True)
        return pa.table({"set_id": total.view(np.int64), "shared": np.bincount(which, weights=counts, minlength=len(total)).astype(np.int64)})

    parts = map_batches(docs.select("text"), work, _FRAGMENT_SCHEMA)
    counted = parts.groupBy("fragment").applyInArrow(count, "bucket long, sets binary, counts binary")
    return counted.groupBy("bucket").applyInArrow(add, "set_id long, shared long")


def _fragmented(docs: DataFrame, size: int) -> DataFrame:
    """``id, fragment, tokens``: each document's shingles, cut at the same hashes for all."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, end, texts in text_slices(batch.column(1)):
            doc, value = distinct_shingles(texts, size)
            group = doc * OVERLAP_FRAGMENTS + (value >> np.uint64(61)).astype(np.int64)
            groups, starts = np.unique(group, return_index=True)
            tokens = pa.ListArray.from_arrays(pa.array(np.append(starts, len(value)), pa.int32()), pa.array(value.view(np.int64)))
            ids = batch.column(0).slice(row, end - row).take(pa.array(groups // OVERLAP_FRAGMENTS))
            yield pa.RecordBatch.from_arrays([ids, pa.array(groups % OVERLAP_FRAGMENTS, pa.int32()), tokens], names=["id", "fragment", "tokens"])

    return map_batches(docs.select("doc_id", "text"), work, "id long, fragment int, tokens array<long>")


def _least_overlap(one: Column, other: Column, threshold: int) -> Column:
    """The smallest intersection of sets of these sizes that reaches the threshold."""
    return F.ceil(threshold * (one + other) / (100 + threshold))


def _parities(token: str) -> Column:
    """An aggregate of 512 bits in 8 numbers: for each bit, whether an odd number of the tokens falls on it."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(token).bitwiseAND(63).cast("int"))
    words = [F.bit_xor(F.when(F.shiftrightunsigned(token, 61) == i, bit)) for i in range(8)]
    return F.array(*(F.coalesce(w, F.lit(0).cast("long")) for w in words))


def _least_difference(one: str, other: str) -> Column:
    """At least how many tokens are in only one of two sets, by their parities: each such token flips one bit."""
    return reduce(lambda a, b: a + b, [F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(8)])


def _linked(pairs: DataFrame, parts: DataFrame, threshold: int) -> DataFrame:
    """Those of the pairs ``a, b, n_a, n_b`` that reach the threshold, by summed overlaps of the fragments."""
    left = parts.select(F.col("id").alias("a"), "fragment", F.col("tokens").alias("tokens_a"))
    right = parts.select(F.col("id").alias("b"), "fragment", F.col("tokens").alias("tokens_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("overlap"))
    # Repeated rows of a document have each fragment more than once.
    once = partial.groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max("overlap").alias("overlap"))
    summed = once.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))
    return summed.where(100 * F.col("overlap") >= threshold * (F.col("n_a") + F.col("n_b") - F.col("overlap"))).select("a", "b")


def linked_sets(docs: DataFrame, sets: DataFrame, threshold: int = THRESHOLD, size: int = SHINGLE_WORDS) -> DataFrame:
    """``id, component`` of the documents in ``sets`` (``doc_id, n``) that link with another one there."""
    parts = stored(_fragmented(docs.join(sets.select("doc_id"), "doc_id"), size), "shingle-fragments")
    tokens = parts.select("id", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("documents")).where("documents > 1")
    ranked = (tokens.join(common, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("documents", "token"))).alias("ranked"), _parities("token").alias("marks"))
              .join(sets.select(F.col("doc_id").alias("id"), "n"), "id").withColumn("common", F.size("ranked")))
    # Partners share one of the rarest shingles that remain if the smallest possible overlap took all others.
    prefix = F.slice("ranked", F.lit(1), F.greatest(F.lit(0), F.col("common") - F.ceil(threshold * F.col("n") / 100).cast("int") + 1))
    probes = stored(ranked.select("id", "n", "common", "marks", F.posexplode(prefix).alias("at", "entry"))
                    .select("id", "n", "common", "marks", "at", F.col("entry.token").alias("token")), "shingle-probes")

    centre = F.min(F.struct((F.col("n") - F.col("common")).alias("own"), "id", "n"))
    centres = probes.groupBy("token").agg(centre.alias("centre"), F.count("*").alias("rows")).where("rows > 1")
    first = (probes.join(centres, "token").where("id != centre.id")
             .select(F.col("centre.id").alias("a"), F.col("id").alias("b"), F.col("centre.n").alias("n_a"), F.col("n").alias("n_b")).distinct())
    links = stored(_linked(first, parts, threshold), "near-links")
    groups = connected_components(links)

    grouped = probes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # In each shingle's list, every pair of different groups has a member outside the list's largest group.
    sizes = grouped.groupBy("token", "component").agg(F.count("*").alias("rows"))
    main = sizes.groupBy("token").agg(F.max(F.struct("rows", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    lists = grouped.join(main.select("token", F.col("main.component").alias("main")), "token")
    fields = ("id", "n", "common", "marks", "at", "component")
    one, other = (side.select("token", *(F.col(c).alias(f"{c}_{end}") for c in fields)) for side, end in ((lists.where("component != main"), "a"), (lists, "b")))
    reach = F.least(F.col("common_a") - F.col("at_a"), F.col("common_b") - F.col("at_b"))
    least = _least_overlap(F.col("n_a"), F.col("n_b"), threshold)
    # Sets that differ in too many shingles show it in their parities; such pairs are never emitted.
    possible = (reach >= least) & (_least_difference("marks_a", "marks_b") <= F.col("common_a") + F.col("common_b") - 2 * least)
    rest = (one.join(other, "token").where((F.col("component_a") != F.col("component_b")) & possible)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"),
                    F.when(F.col("id_a") < F.col("id_b"), F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
                    F.when(F.col("id_a") < F.col("id_b"), F.col("n_b")).otherwise(F.col("n_a")).alias("n_b")).distinct())
    more = stored(_linked(rest, parts, threshold), "near-links")
    return connected_components(links.unionByName(more)) if more.take(1) else groups


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link if the intersection of their sets of ``size``-word shingles is
    at least ``threshold`` percent of the union.  ``component_id`` is the smallest
    ``doc_id`` that links lead to.  A text with fewer words is one shingle; a null
    text or one without words has none and links with nothing.  Repeated rows change
    no link.
    """
    sets = stored(shingle_sets(docs, size), "shingle-sets")
    rows, total = sets.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    fragments, buckets = max(1, int(total // SHINGLES_PER_FRAGMENT)), max(1, rows // SETS_PER_BUCKET)
    distinct = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.count("*").alias("copies"))
    left = distinct.join(shared_counts(docs, fragments, buckets, size), "set_id").where(F.col("shared") * 100 >= F.col("n") * threshold)
    groups = linked_sets(docs, stored(left.select("doc_id", "n"), "near-sets"), threshold, size)
    # Only sets with copies or links need a look-up; every other document stands alone.
    moved = (distinct.join(groups, distinct["doc_id"] == groups["id"], "left").where("copies > 1 or component is not null")
             .select("set_id", F.coalesce("component", "doc_id").alias("component_id")))
    return sets.join(moved, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
