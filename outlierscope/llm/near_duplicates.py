"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

Each distinct shingle set gets a signature. SuperMinHash gives each element
its own random order of the registers and hands it their ranks one after the
other, so the values within a signature are correlated and estimates vary less
than with independent hashes; as ranks only grow, a set stops as soon as no
register can improve, mostly after one step. Sets that agree on a whole band of
registers are candidates. Every group of candidates is then checked on its full
shingle sets, and confirmed links are joined into components.

Texts with equal shingle sets are one set throughout, so exact copies cost one
row. A large group of candidates is cut into blocks, and each block is checked
together with a few members that all blocks of the group share. In a group of
near copies this already joins nearly all of them; the few that stay outside the
group's largest component are then checked against the whole group, so no link
is lost and the work grows with the group, not with its square. Of the links
found in a block only a spanning forest leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.llm.components import connected_components
from outlierscope.llm.frames import documents, id_and_text, written

BANDS, ROWS = 20, 5
BLOCK = 2048
SHARED = 64  # members of a large group, on average, that are in all of its blocks
COLUMNS = 4096  # shingles compared in one matrix product
M1, M2, GOLDEN = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words of ``text``.

    Words are what ASCII white space separates, A-Z in lower case. A text with
    fewer words has one shingle, the whole sequence; one without words has none.
    """
    raw = np.frombuffer((text or "").encode().lower() + b" ", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    end = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    if not len(end):
        return np.zeros(0, np.uint64)
    start = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    # a word's hash sums a random function of (byte, place in the word)
    place = np.arange(len(raw), dtype=np.uint64)
    place[start[0]:] -= np.repeat(start, np.diff(np.append(start, len(raw)))).astype(np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix((place << np.uint64(8) | raw) * GOLDEN))])
    word = mix(total[end] - total[start] + (end - start).astype(np.uint64))
    n = min(words, len(word))
    runs = np.full(len(word) - n + 1, n, np.uint64)
    for i in range(n):
        runs = mix(runs * GOLDEN + word[i:len(word) - n + 1 + i])
    return np.unique(runs)


def super_minhash(elements: np.ndarray, size: int) -> np.ndarray:
    """The signature of a set of 64-bit hashes: ``size`` values, comparable between sets."""
    least = np.full(size, np.inf)
    for step in range(size):
        draw = mix(elements + np.uint64((step + 1) * int(GOLDEN) % 2**64))
        part = (draw >> np.uint64(32)).astype(np.float64) / 2.0**32
        pick = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            register = first = pick
        else:
            if step == 1:  # only few sets need more than a step, and so each element's own order
                order = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
                rows = np.arange(len(elements))
                order[rows, 0], order[rows, first] = order[rows, first], 0
            register = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, step]
            order[rows, step] = register
        np.minimum.at(least, register, step + part)
        if least.max() < step + 1:
            break
    return least


def _signatures(words: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, high, keys = [], [], [], np.zeros((batch.num_rows, bands), np.int64)
            for i, text in enumerate(batch.column(1)):
                own = shingles(text.as_py(), words)
                n.append(len(own))
                low.append(int(own.sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                if len(own):
                    bits = super_minhash(own, bands * rows).view(np.uint64).reshape(bands, rows)
                    key = np.arange(1, bands + 1, dtype=np.uint64)
                    for j in range(rows):
                        key = mix(key * GOLDEN + bits[:, j])
                    keys[i] = key.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), bands).cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "low", "high", "bands"])
    return sign


def _sets(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "elements"])
    return make


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], similar: Callable) -> list[tuple[int, int]]:
    """A spanning forest of the pairs for which ``similar(shared, size, size)`` holds, by exact counts."""
    size = np.array([len(s) for s in sets], np.int64)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    if len(sets) == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))], [0, 0]])
    else:
        values, code, count = np.unique(flat, return_inverse=True, return_counts=True)
        column = np.cumsum(count > 1) - 1  # an element in one set only is shared with none
        keep = count[code] > 1
        owner, code = owner[keep], column[code[keep]]
        by_column = np.argsort(code, kind="stable")
        owner, code = owner[by_column], code[by_column]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
            a, b = np.searchsorted(code, [first, first + COLUMNS])
            table = np.zeros((len(sets), COLUMNS), np.float32)
            table[owner[a:b], code[a:b] - first] = 1
            shared += table @ table.T
    linked = np.triu(similar(shared.astype(np.int64), size[:, None], size[None, :]), 1)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, others in ((i, np.flatnonzero(row)) for i, row in enumerate(linked) if row.any()):
        for j in others:
            a, b = find(i), find(int(j))
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(ids[i]), int(ids[j])))
    return links


def _check_groups(similar: Callable):
    """Rows (group, set_id, elements), sorted by group, to links."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = confirmed_links(np.array(ids), sets, similar) if len(ids) > 1 else []
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            offsets, flat = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
            for i, (name, set_id) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if name != group:
                    if len(ids) > 1:
                        yield links()
                    group, ids, sets = name, [], []
                ids.append(set_id)
                sets.append(flat[offsets[i]:offsets[i + 1]].copy())
        yield links()
    return check


def _candidates(sets: DataFrame) -> DataFrame:
    """Rows (band, n, set_id): the ``n`` sets that agree on a band, each distinct group once."""
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    groups = (banded.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(20)")).alias("who"))
              .where("n > 1").groupBy("n", "who").agg(F.min("band").alias("band")).select("band", "n"))
    return banded.join(groups, "band").select("band", "n", "set_id")


def _blocks(n):
    return F.ceil(n / (BLOCK / 2)).cast("int")


def _own_block(blocks):
    return F.pmod(F.xxhash64("set_id", F.lit(1)), blocks).cast("int")


def _in_blocks(candidates: DataFrame) -> DataFrame:
    """Rows (group, set_id): small groups whole, large ones in blocks with some members in common."""
    blocks = F.when(F.col("n") <= BLOCK, 1).otherwise(_blocks(F.col("n")))
    shared = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("n")) < SHARED
    places = F.when(shared, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_own_block(blocks)))
    return (candidates.select("band", "set_id", F.explode(places).alias("block"))
            .select(F.xxhash64("band", "block").alias("group"), "set_id"))


def _still_apart(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Rows (group, set_id) that bring each member outside a large group's largest component together with all others."""
    large = (candidates.where(F.col("n") > BLOCK).join(components, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    parts = large.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = (parts.groupBy("band").agg(F.max(F.struct("size", "component")).alias("most"), F.sum("size").alias("all"))
               .select("band", F.col("most.component").alias("main"), F.col("most.size").alias("inside"),
                       (F.col("all") - F.col("most.size")).alias("outside")).where("outside > 0"))
    # the blocks of outside members come first; they meet all blocks, the others only these
    apart, first = F.col("component") != F.col("main"), _blocks(F.col("outside"))
    own = F.when(apart, _own_block(first)).otherwise(first + _own_block(_blocks(F.col("inside"))))
    met = F.sequence(F.lit(0), F.when(apart, first + _blocks(F.col("inside"))).otherwise(first) - 1)
    return (large.join(largest, "band").select("band", "set_id", own.alias("own"), F.explode(met).alias("other"))
            .select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "set_id"))


def _links(members: DataFrame, docs: DataFrame, words: int, similar: Callable) -> DataFrame:
    """Confirmed links (a, b) within the groups of ``members``; the sets are made anew from the texts."""
    # written first: with its size known, Spark can send a small table to the texts rather than shuffle them
    wanted = written(members.select(F.col("set_id").alias("doc_id")).distinct(), "wanted")
    elements = (docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, elements array<long>")
                .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "set_id"))
    grouped = members.join(elements, "set_id").select("group", "set_id", "elements")
    return (grouped.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_check_groups(similar), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS,
                    rows: int = ROWS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when the shared part of their sets of ``words``-word
    shingles is at least ``percent`` per cent of the union. ``component_id`` is
    the smallest doc_id reachable over links and ``kept`` marks that document.
    Null and empty texts have no shingles and link with nothing. Only ``doc_id``
    and ``text`` are read. Rows that repeat a doc_id stay, all with one result
    if their texts agree. An empty table gives an empty result. With the default
    bands, a pair at 80 per cent becomes a candidate with probability 0.9996,
    and one at 85 per cent with 0.99999.
    """
    docs = id_and_text(docs)
    signed = written(docs.mapInArrow(_signatures(words, bands, rows),
                                     "doc_id long, n_shingles long, low long, high long, bands array<long>"), "signatures")
    key = ["n_shingles", "low", "high"]
    filled = signed.where("n_shingles > 0")
    # equal sets have equal bands, so any of them will do
    sets = written(filled.groupBy(*key).agg(F.min("doc_id").alias("set_id"), F.first("bands").alias("bands")), "sets")
    candidates = written(_candidates(sets), "candidates")

    def similar(shared, a, b):
        return 100 * shared >= percent * (a + b - shared)

    found = connected_components(_links(_in_blocks(candidates), docs, words, similar))
    apart = written(_still_apart(candidates, found.withColumnRenamed("node", "set_id")), "apart")
    if not apart.isEmpty():
        found = connected_components(found.toDF("a", "b").union(_links(apart, docs, words, similar)))
    found = found.withColumnRenamed("node", "set_id")
    classes = sets.select(*key, "set_id").join(found, "set_id", "left")
    return (signed.join(classes, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "set_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one for each doc_id; rows without a doc_id all stay."""
    groups = near_duplicates(docs.where("doc_id is not null"), **options)
    kept = docs.join(groups.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles agree to 85 per cent."""
    return near_duplicates(documents(spark, sf_dir), words=3, percent=85)
