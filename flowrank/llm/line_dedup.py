"""Line deduplication: repeated lines, and lines a few words apart, by a segment-partition edit join.

Two lines within ``k`` edits leave at least one of ``k + 1`` equal segments of
the shorter line untouched, only moved by a few places.  So each line is indexed
by its segments and probes the index with those of its substrings that such a
segment could be, given both lengths.  What meets there is verified with a
banded bit-parallel edit distance.  Edits are counted in words, so a changed word
is one edit however long it is, and the allowed number grows with the line.  All
steps are built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import small_enough, stored

# Edits that two lines may be apart, by the least number of words of the shorter one.
EDITS_FROM_WORDS = {8: 1}
MIN_CHARS = 10

# Where a line is cut into the units that edits are counted in; an empty pattern gives characters.
WORD_BREAKS = " "

# Line ids that may be broadcast to fetch their texts, about 32 MB.
BROADCAST_IDS = 1_000_000


def _segment(words: Column, length: Column, number: int, shift: int, pieces: int) -> Column:
    """Hash of the part of ``words`` where segment ``number`` of a line of ``length`` would lie, moved by ``shift``."""
    start, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
    return F.xxhash64(length.cast("int"), F.lit(number), F.slice(words, (start + 1 + shift).cast("int"), (end - start).cast("int")))


def segment_keys(words: Column, size: Column, levels: Mapping[int, int]) -> tuple[list[Column], list[Column]]:
    """Index keys of a line and the further keys it probes with; null where a level does not apply.

    A probe for lines ``longer`` words shorter tries the shifts that up to
    ``number`` edits before the segment, and the rest after it, can cause.
    """
    index, probes = [], []
    starts = sorted(levels)
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        edits = levels[start]

        def where(length: Column, key: Column, start: int = start, end: int | None = end) -> Column:
            return F.when((length >= start) & (length < end) if end else length >= start, key)

        index += [where(size, _segment(words, size, i, 0, edits + 1)) for i in range(edits + 1)]
        for longer in range(edits + 1):
            for i in range(edits + 1):
                for shift in range(max(-i, longer - (edits - i)), min(i, longer + edits - i) + 1):
                    if longer or shift:
                        probes.append(where(size - longer, _segment(words, size - longer, i, shift, edits + 1)))
    return index, probes


def parity_bits(words: Column) -> Column:
    """For each of 64 classes of words, whether their number is odd; an edit changes two bits at most."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))))


def allowed_edits(size: Column, levels: Mapping[int, int]) -> Column:
    return reduce(lambda before, start: F.when(size >= start, levels[start]).otherwise(before), sorted(levels), F.lit(-1))


def within_edits(one: Column, other: Column, edits: int) -> Column:
    """Whether two arrays are at most ``edits`` insertions, deletions or replacements apart.

    For each number of edits so far, one bit per diagonal of the band tells
    whether the prefixes that end there match; a word moves all bits at once.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1
    names = [f"r{e}" for e in range(edits + 1)]

    def step(state: Column, same: Column) -> Column:
        rows: list[Column] = []
        for e, name in enumerate(names):
            row = state[name].bitwiseAND(same)
            if e:
                before = state[names[e - 1]]
                row = row.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(rows[-1], 1).bitwiseAND(full))
            rows.append(row)
        return F.struct(*(r.alias(n) for r, n in zip(rows, names, strict=True)))

    def same(word: Column, i: Column) -> Column:
        return reduce(lambda x, y: x + y, [F.when(F.get(other, i + d) == word, 1 << (d + edits)).otherwise(0) for d in range(-edits, edits + 1)])

    start = F.struct(*(F.lit(sum(1 << (edits + d) for d in range(e + 1))).alias(n) for e, n in enumerate(names)))
    band = F.aggregate(F.transform(one, same), start, step, lambda s: s[names[-1]])
    gap = F.size(other) - F.size(one)
    end = F.greatest(F.lit(0), F.least(F.lit(width - 1), gap + edits))
    return (F.abs(gap) <= edits) & F.call_function("getbit", band.cast("long"), end).eqNullSafe(1)


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, at, line, id`` of every line of at least ``min_chars`` characters; ``id`` is its hash."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.char_length("line") >= min_chars).withColumn("id", F.xxhash64("line"))


def near_lines(lines: DataFrame, distinct: DataFrame, levels: Mapping[int, int], breaks: str) -> DataFrame:
    """``id`` of each distinct line that has an earlier one within the allowed edits.

    ``distinct`` has ``id, first, size, parity, index, probes``; texts are read from
    ``lines`` for the candidates alone.
    """
    fields = ("id", "first", "size", "parity")
    one, other = (distinct.select(*(F.col(c).alias(f"{c}_{n}") for c in fields), F.explode(F.array_compact(keys)).alias("key"))
                  for n, keys in (("a", F.col("index")), ("b", F.concat("index", "probes"))))
    allowed = allowed_edits(F.least("size_a", "size_b"), levels)
    met = one.join(other, "key").where((F.col("id_a") != F.col("id_b")) & (F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= 2 * allowed))
    earlier = F.col("first_a") < F.col("first_b")
    pairs = stored(met.select(F.least("first_a", "first_b").alias("place"), allowed.alias("edits"),
                              F.when(earlier, F.col("id_a")).otherwise(F.col("id_b")).alias("early"),
                              F.when(earlier, F.col("id_b")).otherwise(F.col("id_a")).alias("late")).distinct(), "line-pairs")
    wanted = stored(pairs.select(F.explode(F.array("early", "late")).alias("id")).distinct(), "line-ids")
    texts = stored(lines.select("id", "line").join(small_enough(wanted, BROADCAST_IDS), "id").dropDuplicates(["id"]).select("id", F.split("line", breaks).alias("words")), "line-texts")

    def verified(some: DataFrame) -> DataFrame:
        compared = (some.join(texts.select(F.col("id").alias("early"), F.col("words").alias("early_words")), "early")
                    .join(texts.select(F.col("id").alias("late"), F.col("words").alias("late_words")), "late"))
        near = reduce(lambda x, y: x | y, [(F.col("edits") == n) & within_edits(F.col("early_words"), F.col("late_words"), n) for n in sorted(set(levels.values()))])
        return compared.where(near).select(F.col("late").alias("id")).distinct()

    # One earlier neighbour is enough.  Most lines have the earliest candidate as theirs, which spares large groups all other pairs.
    earliest = pairs.groupBy("late").agg(F.min(F.struct("place", "early", "edits")).alias("_first")).select("late", "_first.early", "_first.edits")
    found = stored(verified(earliest), "near-lines")
    rest = pairs.join(found.withColumnRenamed("id", "late"), "late", "left_anti").join(earliest, ["late", "early"], "left_anti")
    return found.unionByName(verified(rest)).distinct()


def deduplicate_lines(docs: DataFrame, levels: Mapping[int, int] = EDITS_FROM_WORDS, min_chars: int = MIN_CHARS, breaks: str = WORD_BREAKS) -> DataFrame:
    """Remove every line that an earlier line equals or nearly equals.

    Lines are ordered by ``doc_id`` and place.  Lines nearly equal if they are no
    more inserted, deleted or replaced words apart than ``levels`` allows for the
    number of words of the shorter one; below its least number only equal lines
    go.  Lines shorter than ``min_chars`` always stay.  All columns stay, with the
    new ``text``, and ``n_lines`` and ``n_removed`` are added, in place of columns
    that have these names.  A null text stays null with 0 lines.  Rows that repeat
    a ``doc_id`` keep the same lines as one another.
    """
    lines = document_lines(docs, min_chars)
    words, size = F.col("words"), F.col("size")
    index, probes = segment_keys(words, size, levels)
    keys = {f"key{i}": k for i, k in enumerate([*index, *probes])}
    split = lines.select("id", "doc_id", "at", F.split("line", breaks).alias("words")).withColumn("size", F.size("words"))
    # Equal lines have equal keys, so any aggregate may carry them; numbers keep the rows small.
    distinct = stored(split.select("id", "doc_id", "at", "size", F.when(size >= min(levels), parity_bits(words)).alias("parity"), *(k.alias(n) for n, k in keys.items()))
                      .groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"), *(F.max(n).alias(n) for n in ("size", "parity", *keys))), "distinct-lines")
    names = list(keys)
    indexed = distinct.where("parity is not null").select("id", "first", "size", "parity", F.array(*names[:len(index)]).alias("index"), F.array(*names[len(index):]).alias("probes"))
    near = near_lines(lines, indexed, levels, breaks)
    kept = distinct.select("id", "first").join(near, "id", "left_anti").groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list("first.at").alias("kept"))
    # As one column, the documents' own names cannot clash with those used here.
    whole = docs.select("doc_id", F.struct("*").alias("row"))
    parts = F.split("row.text", "\n")
    stays = F.filter(parts, lambda part, at: (F.char_length(part) < min_chars) | F.array_contains(F.coalesce("kept", F.array().cast("array<int>")), at))
    # Only the short side is hashed, so texts need no sorting.
    joined = whole.join(kept.hint("shuffle_hash"), "doc_id", "left").select("row", stays.alias("stays"))
    count = F.coalesce(F.size(parts), F.lit(0))
    return joined.select(*(F.array_join("stays", "\n").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
                         F.when(F.col("row.text").isNull(), 0).otherwise(count).alias("n_lines"),
                         F.when(F.col("row.text").isNull(), 0).otherwise(count - F.size("stays")).alias("n_removed"))
