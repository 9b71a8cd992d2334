"""Toxic documents by a learned lexicon, misspellings and context.

Terms are words that labelled toxic documents use in many different contexts
and clean ones do not. A word matches a term within a number of edits that grows with the
term's length: the Levenshtein automaton of all terms is run over a trie of
them, and its states are made as words need them. Spellings that clean documents
use themselves are no misspellings. Matches between quotation
marks count apart from direct ones, so that quoting is not taken for abuse. A
logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlierscope.llm.frames import documents, fold, id_and_text, written
from outlierscope.llm.words import CodedTexts, coded_texts

SAMPLE_TOXIC, SAMPLE_CLEAN = 4000, 8000  # labelled documents to learn from
CHANCE = 0.1  # terms expected to be chosen by chance alone
MIN_ODDS = 20.0  # times the usual odds that a context is toxic
CONTEXT = 8  # words on either side in which a quotation must open and close
OPENING, CLOSING = "\"“„«‹‘", "\"”“»›’"
MOST_HELD = 300_000  # trie nodes that the automaton's states may hold before they are made anew
COMMON = 3  # contexts in clean documents that make a word an ordinary one


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 4 else 1 if len(term) < 10 else 2


def bare(word: str) -> str:
    """The word in lower case, without leading and trailing characters that are no letter or digit."""
    if not word.isalnum():
        inner = [i for i, letter in enumerate(word) if letter.isalnum()]
        word = word[inner[0]:inner[-1] + 1] if inner else ""
    return word.lower()


class TermMatcher:
    """Finds the term that a word spells, exactly (1) or within its allowed edits (2), save ``ordinary`` words."""

    def __init__(self, terms: list[str], ordinary: Iterable[str] = ()):
        self.ordinary = frozenset(ordinary)
        self.children: list[dict[str, int]] = [{}]
        self.end: list[int] = [-1]  # edits allowed for the term that ends at the node
        self.deepest: list[int] = [0]  # most edits allowed for a term below the node
        for term in terms:
            node, allowed = 0, edits_allowed(term)
            self.deepest[0] = max(self.deepest[0], allowed)
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.end):
                    self.children.append({})
                    self.end.append(-1)
                    self.deepest.append(0)
                self.deepest[node] = max(self.deepest[node], allowed)
            self.end[node] = allowed
        self._forget()

    def _forget(self) -> None:
        """Start without states, so that many different words do not fill the memory."""
        self.states: dict[tuple, int] = {}
        self.members: list[tuple] = []
        self.result: list[int] = []
        self.moves: list[dict[str, int]] = []
        self.held = 0
        self.start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """Number of the automaton state that holds each trie node with its fewest edits; -1 if none is left."""
        todo = list(edits)
        while todo:  # letters of a term that the word leaves out
            node = todo.pop()
            for child in self.children[node].values():
                cost = edits[node] + 1
                if cost <= self.deepest[child] and cost < edits.get(child, 99):
                    edits[child] = cost
                    todo.append(child)
        if not edits:
            return -1
        key = tuple(sorted(edits.items()))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.held += len(key)
            self.members.append(key)
            self.moves.append({})
            hits = [n for node, n in key if n <= self.end[node]]
            self.result.append(0 if not hits else 1 if min(hits) == 0 else 2)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        edits: dict[int, int] = {}

        def reach(node: int, cost: int) -> None:
            if cost <= self.deepest[node] and cost < edits.get(node, 99):
                edits[node] = cost

        for node, cost in self.members[state]:
            reach(node, cost + 1)  # an extra letter
            for own, child in self.children[node].items():
                reach(child, cost + (own != letter))
        self.moves[state][letter] = target = self._state(edits)
        return target

    def match(self, word: str) -> int:
        if word in self.ordinary:
            return 0
        if self.held > MOST_HELD:
            self._forget()
        state, moves = self.start, self.moves
        for letter in word:
            target = moves[state].get(letter)
            state = self._move(state, letter) if target is None else target
            if state < 0:
                return 0
        return self.result[state]


def _features(coded: CodedTexts, matcher: TermMatcher) -> np.ndarray:
    """Per text: direct matches, the misspelled ones among them, and quoted matches, on a logarithmic scale.

    So a misspelling counts like the term itself, unless the labels tell otherwise.
    """
    n = len(coded.offsets) - 1
    kind = np.fromiter((matcher.match(bare(w)) for w in coded.words), np.int8, len(coded.words))
    places, text = np.flatnonzero(kind[coded.code]), None
    counts = np.zeros((n, 3))
    if len(places):
        text = np.searchsorted(coded.offsets, places, "right") - 1
    for place, t in zip(places, text if text is not None else ()):
        own = kind[coded.code[place]]
        before = [coded.words[c] for c in coded.code[max(coded.offsets[t], place - CONTEXT):place + 1]]
        after = [coded.words[c] for c in coded.code[place:min(coded.offsets[t + 1], place + CONTEXT + 1)]]
        quoted = _opens(before) and any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in after)
        counts[t, 2 if quoted else 0] += 1
        counts[t, 1] += own == 2 and not quoted
    return np.log1p(counts)


def _opens(words: list[str]) -> bool:
    """Whether a quotation that opens in ``words`` is still open before the last of them ends."""
    for i in range(len(words) - 1, -1, -1):
        if words[i][:1] in tuple(OPENING):
            return True
        if i < len(words) - 1 and words[i].rstrip(".,;:!?")[-1:] in tuple(CLOSING):
            return False
    return False


def _batch_features(terms, texts: pa.Array) -> np.ndarray:
    held = terms.value  # the worker's own copy
    if "matcher" not in held:
        held["matcher"] = TermMatcher(held["terms"], held["ordinary"])
    return np.concatenate([np.zeros((0, 3)), *(_features(c, held["matcher"]) for c in coded_texts(texts))])


def learn_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words of rows ``toxic, text`` with many different neighbours in toxic texts and few in clean ones.

    Also returns the ordinary words that would pass for misspellings of these.

    Counting contexts, not occurrences, keeps out the ordinary words of texts
    that were copied many times.
    """
    words = F.transform(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    each = (sample.select("toxic", words.alias("words")).select("toxic", "words", F.posexplode("words").alias("i", "word"))
            .select("toxic", "word", F.xxhash64(F.get("words", F.col("i") - 1), F.get("words", F.col("i") + 1)).alias("context"))
            .where(F.length("word") > 0).distinct())
    counts = written(each.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")), "contexts")
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("words")).first()
    if not total["bad"] or total["bad"] == total["n"]:
        return [], []
    # Chernoff's bound on a word of average use reaching its share of toxic contexts
    usual, share = total["bad"] / total["n"], F.col("bad") / F.col("n")
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0)
    surprise = F.col("n") * (share * F.log(share / usual) + rest)
    odds = F.col("bad") / (F.col("n") - F.col("bad") + 0.25) / (usual / (1 - usual))
    found = counts.where((odds >= MIN_ODDS) & (surprise > math.log(total["words"] / CHANCE)))
    terms = [r["word"] for r in found.orderBy(F.desc(surprise), "word").select("word").collect()]

    def misspelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for batch in batches:
            yield batch.filter(pa.array([matcher.match(w) == 2 for w in batch.column(0).to_pylist()], pa.bool_()))

    common = counts.where((F.col("n") - F.col("bad") >= COMMON) & (odds < MIN_ODDS)).select("word")
    return terms, [r["word"] for r in common.mapInArrow(misspelled, "word string").collect()]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 0.05)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (p - y) + ridge * weight
        weight -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return weight


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> dict:
    """Terms and weights from up to ``toxic`` documents labelled 1 and ``clean`` ones labelled 0.

    Without labelled documents there are no terms, and every text is clean.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # each class by itself: with a plain limit, every task keeps only its own first rows
    bad, good = (known.where(F.col("toxic") == label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
                 for label, most in ((1, toxic), (0, clean)))
    chosen = bad.union(good)
    sample = written(id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")
    terms, ordinary = learn_terms(sample)
    shared = docs.sparkSession.sparkContext.broadcast({"terms": terms, "ordinary": ordinary})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _batch_features(shared, batch.column(1)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts)], ["toxic", "direct", "misspelled", "quoted"])

    rows = sample.mapInArrow(describe, "toxic int, direct double, misspelled double, quoted double").collect()
    data = np.array([tuple(r) for r in rows], float).reshape(-1, 4)
    return {"terms": terms, "ordinary": ordinary, "weights": _logistic(data[:, 1:], data[:, 0]) if len(data) else np.array([0.0, 0, 0, -5])}


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id, score, predicted`` of every row of ``docs``; score is from 0 to 1, predicted 1 from 0.5.

    Null and empty texts score as texts without a match. Repeated rows each get
    a result; columns other than doc_id and text are ignored; an empty table
    gives an empty result.
    """
    shared, weights = docs.sparkSession.sparkContext.broadcast(
        {"terms": model["terms"], "ordinary": model["ordinary"]}), model["weights"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = _scores(weights, _batch_features(shared, batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(value), pa.array((value >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose ``text`` scores under 0.5."""
    shared, weights = docs.sparkSession.sparkContext.broadcast(
        {"terms": model["terms"], "ordinary": model["ordinary"]}), model["weights"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(weights, _batch_features(shared, batch.column("text"))) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, labels = documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
