"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of about ``LEAF_CHARS`` characters at places where
the tokenizer always starts a new piece: before a space that a word follows.
The leaves' counts are the bottom row of a segment tree, which is kept with
the document. An edit re-encodes the leaves that it touches, and one more
where the edit reaches their start, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlierscope.llm.encoding import encoder, shared_vocabulary
from outlierscope.llm.frames import id_and_text

LEAF_CHARS = 400


def cut_leaves(text: str, size: int = LEAF_CHARS) -> list[int]:
    """Where the leaves of ``text`` end."""
    ends, place = [], size
    while (place := text.find(" ", place)) >= 0:
        if place + 1 < len(text) and not text[place + 1].isspace():
            ends.append(place)
            place += size
        else:
            place += 1
    return [*ends, len(text)]


def build_tree(counts: list[int]) -> list[int]:
    """Sums over pairs of nodes, root at 1; the leaves are the second half. Node 0 is not used."""
    half = 1 << max(0, len(counts) - 1).bit_length()
    tree = [0] * half + counts + [0] * (half - len(counts))
    for node in range(half - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def set_leaf(tree: list[int], leaf: int, count: int) -> None:
    node = len(tree) // 2 + leaf
    change = count - tree[node]
    while node:
        tree[node] += change
        node //= 2


def touched(text: str, ends: list[int], edits: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """(first leaf, last leaf, new text of these leaves) for ``edits``: (start, removed characters, inserted text).

    Edits are in places of the old text and do not overlap; those that touch the same leaves are taken together.
    """
    starts = [0, *ends[:-1]]
    spans: list[tuple[int, int, list]] = []
    for start, removed, inserted in sorted(edits):
        # a leaf stays as it is only if its first two characters do, as they make its start
        first = max(0, int(np.searchsorted(starts, start - 1)) - 1)
        last = max(first, min(int(np.searchsorted(ends, start + removed)), len(ends) - 1))
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(last, spans[-1][1]), [*spans[-1][2], (start, removed, inserted)])
        else:
            spans.append((first, last, [(start, removed, inserted)]))
    out = []
    for first, last, own in spans:
        parts, place = [], starts[first]
        for start, removed, inserted in own:
            parts += [text[place:start], inserted]
            place = start + removed
        out.append((first, last, "".join([*parts, text[place:ends[last]]])))
    return out


def _count(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            cuts = [cut_leaves(t) for t in texts]
            leaves = [t[a:b] for t, ends in zip(texts, cuts) for a, b in zip([0, *ends[:-1]], ends)]
            sizes = iter(map(len, encoder(vocabulary).encode(leaves)))
            trees = [build_tree([next(sizes) for _ in ends]) for ends in cuts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(cuts, pa.list_(pa.int32())), pa.array(trees, pa.list_(pa.int32()))],
                ["doc_id", "version", "ends", "tree"])
    return count


def _with_version(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("version", F.xxhash64("text"))


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, version, ends, tree`` of every row; ``tree[1]`` is the text's number of tokens.

    A null or empty text has none. ``version`` is a hash of the text that was
    counted. Columns other than doc_id and text are ignored.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary)
    return _with_version(docs).mapInArrow(_count(shared), "doc_id long, version long, ends array<int>, tree array<int>")


def _recount(vocabulary):
    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, cuts, trees, edits = (c.to_pylist() for c in batch.columns)
            changes = [touched(t or "", ends, [(e["start"], e["removed"], e["inserted"]) for e in own])
                       for t, ends, own in zip(texts, cuts, edits)]
            sizes = iter(map(len, encoder(vocabulary).encode([c[2] for own in changes for c in own])))
            before, after, again = [], [], []
            for tree, own in zip(trees, changes):
                before.append(tree[1])
                for first, last, _ in own:
                    set_leaf(tree, first, next(sizes))
                    for leaf in range(first + 1, last + 1):
                        set_leaf(tree, leaf, 0)
                after.append(tree[1])
                again.append(sum(len(c[2]) for c in own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (docs, before, after, again)],
                ["doc_id", "n_before", "n_tokens", "chars_encoded"])
    return recount


def recount_tokens(docs: DataFrame, counted: DataFrame, edits: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the documents that ``edits`` change, before and after: ``doc_id, n_before, n_tokens,
    chars_encoded``.

    ``docs`` hold the old texts and ``counted`` is what ``count_tokens`` gave for
    them. ``edits`` has ``doc_id, start, removed, inserted``: at character
    ``start`` of the old text, ``removed`` characters give way to ``inserted``.
    Edits of a document must not overlap; places beyond its end mean its end,
    and nulls mean 0 and the empty text. Equal rows of ``edits`` count once.
    Documents without edits, and edits without a document, give no row.
    """
    length = F.length(F.coalesce("text", F.lit("")))
    each = edits.select("doc_id", F.struct(F.coalesce("start", F.lit(0)).cast("int").alias("start"),
                                           F.coalesce("removed", F.lit(0)).cast("int").alias("removed"),
                                           F.coalesce("inserted", F.lit("")).alias("inserted")).alias("edit"))
    each = each.groupBy("doc_id").agg(F.array_sort(F.collect_set("edit")).alias("edits"))

    def inside(e):
        start = F.least(F.greatest(e["start"], F.lit(0)), "length")
        return F.struct(start.alias("start"), F.least(F.greatest(e["removed"], F.lit(0)), F.col("length") - start).alias("removed"),
                        e["inserted"].alias("inserted"))

    shared = shared_vocabulary(docs.sparkSession, vocabulary)
    # trees and edits first, so that texts are shuffled once; as they come out by both keys, the last join moves texts only
    changed = counted.join(each, "doc_id").dropDuplicates(["doc_id", "version"])
    joined = _with_version(docs).join(changed, ["doc_id", "version"]).withColumn("length", length)
    return (joined.select("doc_id", "text", "ends", "tree", F.transform("edits", inside).alias("edits"))
            .mapInArrow(_recount(shared), "doc_id long, n_before long, n_tokens long, chars_encoded long"))
