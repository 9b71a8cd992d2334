"""Collocations: phrases whose words occur together more often than their parts suggest.

A suffix tree over word positions, cut off at the longest phrase, has a node for
every phrase; the total of a node's leaves is the phrase's frequency. The tree is
never built as a whole. Its upper part, the words with their counts, divides it:

* first words are dealt into fine bins, and neighbouring bins are joined into
  groups that stay within a memory budget;
* a word too frequent for one group is extended: each phrase that begins with it
  is dealt by itself, as a subtree of one node;
* each group's suffixes are sorted into its subtree by one task, independently.

A suffix ends before a word that is itself too rare for any phrase. Workers know
these words by a bitmap of bounded size; a word that it mistakes for a frequent one
costs room, not correctness. Suffixes are counted within each slice of texts before
they are shuffled, so repeated passages travel once for each slice.

A null language counts as ``und``, and a null or empty text has no words. Repeated
rows count as often as they occur. Columns other than ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.llm.frames import documents, written

GROUP_SUFFIXES = 300_000  # a group's subtree is built in memory
MAX_BINS = 1 << 22
MAX_FILTER_BITS = 1 << 28  # 32 MB
BITMAP_BITS = 32768  # of one value of bitmap_construct_agg
SLICE_BYTES = 2 << 20
# A word on the right or left of more phrases than this share allows is looked up by broadcast.
COMMON_WORDS = 10_000

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# 0: part of a word, 1: between words, 2: between pieces
KIND = np.array([2 if b in PIECE_ENDS else int(b in SPACES) for b in range(256)], dtype=np.uint8)


class Words(NamedTuple):
    """``distinct[code[i]]`` are the words of several texts; words of one piece of a text share ``piece[i]``."""

    distinct: pa.Array
    code: np.ndarray
    piece: np.ndarray


def words_of(texts: pa.LargeStringArray) -> Words:
    """The lower-cased words of ``texts``, which holds no nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    begins = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    kind = KIND[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[begins] = inside[begins]
    ends = kind == 2
    ends[begins] = True
    at = np.flatnonzero(first)
    piece = np.cumsum(ends, dtype=np.int32)[at]
    letters = data[inside].tobytes().translate(LOWER)
    start = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(start.tobytes()), pa.py_buffer(letters))
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), piece)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """Words of the batch's texts by language, in slices of bounded size (or one longer text)."""
    batch = pa.table({"lang": batch["lang"].fill_null("und"), "text": batch["text"].cast(pa.large_string()).fill_null("")})
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang)).combine_chunks()
        size = np.cumsum(pc.binary_length(texts).to_numpy())
        begin = 0
        while begin < len(texts):
            before = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
            yield lang, words_of(texts.slice(begin, end - begin))
            begin = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words in _slices(batch):
            counts = np.bincount(words.code, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(counts)).cast(pa.string()), words.distinct, pa.array(counts, pa.int64())],
                names=["lang", "phrase", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``n``, its occurrences."""
    counted = docs.select("lang", "text").mapInArrow(_count_words, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _checksum(lang: Column, phrase: Column) -> Column:
    return F.crc32(F.encode(F.concat(lang, F.lit("\t"), phrase), "UTF-8"))


def _checksums(lang: str, phrases: pa.Array) -> np.ndarray:
    """What ``_checksum`` gives, for Arrow values."""
    begin = zlib.crc32(f"{lang}\t".encode())
    return np.fromiter((zlib.crc32(p, begin) for p in phrases.cast(pa.binary()).to_pylist()), np.int64, len(phrases))


class Division(NamedTuple):
    """How the tree is divided: a bitmap of frequent words, the words that are extended, and the group of each bin."""

    frequent: np.ndarray
    extended: np.ndarray
    groups: np.ndarray

    def is_frequent(self, checksums: np.ndarray) -> np.ndarray:
        slot = checksums % (8 * len(self.frequent))
        return (self.frequent[slot >> 3] >> (slot & 7)) & 1 == 1


def divide_tree(words: DataFrame, min_count: int, group_suffixes: int = GROUP_SUFFIXES) -> Division:
    """Divide the tree under ``words`` (lang, phrase, n) into groups of about ``group_suffixes`` suffixes.

    The driver gets a bitmap of at most ``MAX_FILTER_BITS``, a total for each of at
    most ``MAX_BINS`` bins, and the words that fill a group alone, of which there are no
    more than groups. A corpus too large for that many bins gets larger groups.
    """
    frequent = words.where(F.col("n") >= min_count).withColumn("checksum", _checksum(F.col("lang"), F.col("phrase")))
    count, total = frequent.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = min(MAX_FILTER_BITS, max(BITMAP_BITS, 1 << (16 * count).bit_length()))
    slot = F.col("checksum") % bits + 1  # these functions count from 1
    known = np.zeros((bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in frequent.groupBy(F.bitmap_bucket_number(slot).alias("b")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        known[row["b"] - 1] = np.frombuffer(row["bits"], np.uint8)
    most = max(group_suffixes, total * 8 // MAX_BINS)
    bins = min(MAX_BINS, 1 << (8 * total // most).bit_length())
    extended = [r[0] for r in frequent.where(F.col("n") > most).select("checksum").distinct().collect()]
    sizes = np.zeros(bins)
    for row in frequent.where(F.col("n") <= most).groupBy((F.col("checksum") % bins).alias("b")).agg(F.sum("n").alias("n")).collect():
        sizes[row["b"]] = row["n"]
    sizes += (total - sizes.sum()) / bins
    return Division(known.ravel(), np.sort(np.array(extended, np.int64)), (np.cumsum(sizes) // most).astype(np.int32))


def _suffixes(words: Words, frequent: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of two to ``depth`` frequent words, as rows of codes, with their counts; -1 follows a shorter one."""
    code = np.where(frequent[words.code], words.code, -1)
    none = len(frequent)
    key = code[code >= 0].astype(np.int64)
    at = np.flatnonzero(code >= 0)
    rows = key[:, None]
    for step in range(1, depth):
        # the next word of the same piece, unless the suffix has ended
        after = np.minimum(at + step, len(code) - 1)
        goes_on = (rows[:, -1] >= 0) & (at + step < len(code)) & (words.piece[after] == words.piece[at])
        following = np.where(goes_on, code[after], -1)
        if step == 1:  # single words are counted already
            at, rows, following = at[following >= 0], rows[following >= 0], following[following >= 0]
        pair = rows[:, -1] if step == 1 else key
        key = pair * (none + 1) + np.where(following < 0, none, following)
        rows = np.column_stack([rows, following])
        _, key = np.unique(key, return_inverse=True)
    _, where, count = np.unique(key, return_index=True, return_counts=True)
    return rows[where], count


def _phrases(words: Words, rows: np.ndarray) -> pa.Array:
    taken = [words.distinct.take(pa.array(c, mask=c < 0)) for c in rows.T]
    return pc.binary_join_element_wise(*taken, " ", null_handling="skip")


def _each_phrase(rows: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every phrase of two or more words that suffixes begin with, with the sum of their counts."""
    found, key = [(rows[:0], count[:0])], rows[:, 0]
    for length in range(2, rows.shape[1] + 1):
        long = rows[:, length - 1] >= 0
        rows, count, key = rows[long], count[long], key[long]
        _, first, key = np.unique(key * (rows.max(initial=0) + 1) + rows[:, length - 1], return_index=True, return_inverse=True)
        phrases = np.where(np.arange(rows.shape[1]) < length, rows[first], -1)
        found.append((phrases, np.bincount(key, count, len(first)).astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _packed(values: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """The bytes between each two of ``bounds`` as one value."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), values])


def _deal_suffixes(shared, depth: int):
    """Emit each slice's suffixes by group, those of one group packed into one row (two, if first words were extended)."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        division = shared.value
        for batch in batches:
            for lang, words in _slices(batch):
                checksum = _checksums(lang, words.distinct)
                rows, count = _suffixes(words, division.is_frequent(checksum), depth)
                if not len(rows):
                    continue
                extended = np.isin(checksum[rows[:, 0]], division.extended)
                single = _each_phrase(rows[extended], count[extended])
                rows, count = np.concatenate([rows[~extended], single[0]]), np.concatenate([count[~extended], single[1]])
                extended = np.arange(len(rows)) >= len(rows) - len(single[0])
                bins = checksum[rows[:, 0]]
                bins[extended] = _checksums(lang, _phrases(words, single[0]))
                part = 2 * division.groups[bins % len(division.groups)] + extended
                order = np.argsort(part)
                part, phrase = part[order], _phrases(words, rows[order])
                bounds = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
                ends = np.frombuffer(phrase.buffers()[1], np.int32, len(phrase) + 1, phrase.offset * 4)
                part = part[bounds[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part // 2), pa.repeat(lang, len(part)).cast(pa.string()), pa.array(part % 2 == 1),
                     _packed(phrase.buffers()[2], ends[bounds]), _packed(pa.py_buffer(np.diff(ends).tobytes()), 4 * bounds),
                     _packed(pa.py_buffer(count[order].astype(np.int64).tobytes()), 8 * bounds)],
                    names=["part", "lang", "extended", "letters", "lengths", "counts"])
    return deal


def _unpacked_suffixes(packed: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The row that each suffix comes from, its phrase and its count."""
    letters, lengths, counts = (b"".join(packed[c].to_pylist()) for c in ("letters", "lengths", "counts"))
    ends = np.append(0, np.cumsum(np.frombuffer(lengths, np.int32))).astype(np.int32)
    phrase = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters))
    each = np.repeat(np.arange(len(packed)), pc.binary_length(packed["lengths"]).to_numpy() // 4)
    return each, phrase, np.frombuffer(counts, np.int64)


def _subtree(packed: pa.Table, depth: int) -> Iterator[pa.Table]:
    """Sort suffixes into their subtree and give the phrases at its nodes with the totals of their leaves."""
    each, phrase, count = _unpacked_suffixes(packed)
    langs = packed["lang"].combine_chunks().dictionary_encode()
    lang = langs.indices.to_numpy()[each]
    split = pc.split_pattern(phrase, " ")
    length = pc.list_value_length(split).to_numpy()
    coded = split.flatten().dictionary_encode()
    code = np.full((len(length), depth), -1, np.int32)
    code[np.arange(depth) < length[:, None]] = coded.indices.to_numpy()
    order = np.lexsort([*code.T[::-1], lang])
    code, lang, count = code[order], lang[order], count[order]
    new = np.append(True, lang[1:] != lang[:-1])
    for level in range(depth):
        new[1:] |= code[1:, level] != code[:-1, level]
        if level:
            node = np.flatnonzero(new)
            total = np.add.reduceat(count, node)
            node, total = node[code[node, level] >= 0], total[code[node, level] >= 0]
            words = [coded.dictionary.take(pa.array(code[node, i])) for i in range(level + 1)]
            yield pa.table({"lang": langs.dictionary.take(pa.array(lang[node])), "phrase": pc.binary_join_element_wise(*words, " "), "n": total})


def _subtree_totals(depth: int, min_count: int):
    """The frequent phrases of a group: of the subtree of its suffixes, and those dealt by themselves."""
    def totals(packed: pa.Table) -> pa.Table:
        single = packed.filter(packed["extended"])
        each, phrase, count = _unpacked_suffixes(single)
        alone = pa.table({"lang": single["lang"].take(pa.array(each)), "phrase": phrase, "n": count})
        found = [alone.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])]
        if len(single) < len(packed):
            found += _subtree(packed.filter(pc.invert(packed["extended"])), depth)
        frequent = pa.concat_tables(t.filter(pc.greater_equal(t["n"], min_count)) for t in found)
        words = pc.add(pc.count_substring(frequent["phrase"], " "), pa.scalar(1, pa.int32()))
        return pa.table({"lang": frequent["lang"], "phrase": frequent["phrase"], "words": words, "n": frequent["n"]})
    return totals


def phrase_counts(docs: DataFrame, words: DataFrame, max_words: int = 3, min_count: int = 10,
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of every phrase of 2 to ``max_words`` words that occurs ``min_count`` times.

    Occurrences may overlap but do not cross the end of a piece. ``words`` is what ``word_counts`` gives.
    """
    division = docs.sparkSession.sparkContext.broadcast(divide_tree(words, min_count, group_suffixes))
    suffixes = docs.select("lang", "text").mapInArrow(
        _deal_suffixes(division, max_words),
        "part int, lang string, extended boolean, letters binary, lengths binary, counts binary")
    return suffixes.groupBy("part").applyInArrow(
        _subtree_totals(max_words, min_count), "lang string, phrase string, words int, n long")


def _with_count(rows: DataFrame, part: str, counts: DataFrame, common: DataFrame, out: str) -> DataFrame:
    """Add ``out``, the count of the phrase in column ``part``; parts that very many rows share are joined by broadcast."""
    key = ["lang", part]
    rows = rows.join(F.broadcast(common.toDF("lang", part, out)), key, "left")
    rare = rows.where(F.col(out).isNull()).drop(out).join(counts.toDF("lang", part, out), key)
    return rows.where(F.col(out).isNotNull()).unionByName(rare)


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Score each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its
    two parts at the cut that explains it best), ``n`` (words in the language) and
    ``score``, which is floor(1000000 * a * a / (l * r)). A phrase is left out if a
    longer one that contains it occurs ``covered_percent`` percent as often.
    """
    words = written(word_counts(docs), "word-counts")
    phrases = written(phrase_counts(docs, words, max_words, min_count, group_suffixes), "phrase-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    singles = words.where(F.col("n") >= min_count)
    counts = singles.unionByName(phrases.select("lang", "phrase", "n"))
    every = singles.agg(F.sum("n")).first()[0] or 0
    common = singles.where(F.col("n") > every // COMMON_WORDS)

    split = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.array_join(F.slice(split, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(split, F.col("k") + 1, F.col("words")), " ").alias("right"))
    cuts = _with_count(_with_count(cuts, "left", counts, common, "l"), "right", counts, common, "r")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.withColumns({"top": (1000000 * exact["a"] * exact["a"]).cast("decimal(38,0)"),
                             "under": (exact["l"] * exact["r"]).cast("decimal(38,0)")})
    scored = cuts.withColumn("score", F.expr("top div under")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    # every shorter phrase inside a phrase, with the highest count that a phrase around it has
    length = F.col("inner")
    inside = phrases.where("words > 2").withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "begin", F.explode(F.sequence(F.lit(1), F.col("words") - length + 1)))
    around = inside.select("lang", F.array_join(F.slice(split, F.col("begin"), length), " ").alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("around"))
    covered = 100 * F.coalesce("around", F.lit(0)) >= covered_percent * F.col("a")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~covered)
    return kept.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def top_collocations(docs: DataFrame, top: int = 2000, **options) -> DataFrame:
    """Each language's ``top`` collocations, with their ``rank`` by score, count and phrase.

    Phrases are first counted by steps of their score, so that only those down to the step
    that completes the ``top`` are ranked, and a language with many phrases costs no more than others.
    """
    found = written(collocations(docs, **options).withColumn("step", F.floor(8 * F.log2(F.col("score") + 1))), "collocations")
    above = Window.partitionBy("lang").orderBy(F.desc("step"))
    steps = found.groupBy("lang", "step").count().withColumn("above", F.sum("count").over(above) - F.col("count"))
    last = steps.where(F.col("above") < top).groupBy("lang").agg(F.min("step").alias("last"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.join(F.broadcast(last), "lang").where("step >= last").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents table."""
    return top_collocations(documents(spark, folder))
