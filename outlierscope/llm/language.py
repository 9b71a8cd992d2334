"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word, with a space on either side, from
both ends and gives every byte a probability for each language. A document's
probabilities pool those of all its letters. It is trained in numpy by
backpropagation through time on words of a bounded sample of labelled
documents. Words recur, so workers keep the answers for those they have met.

A network can also learn a class for everything that is in none of its languages,
from made-up words: shuffled and random letters, repeated ones and other scripts. How
likely that class may be in a text is set on labelled documents held out of the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlierscope.llm.frames import documents, fold, id_and_text
from outlierscope.llm.words import coded_texts

HIDDEN = 16
SAMPLE_DOCUMENTS = 300  # per language, to learn from
SAMPLE_WORDS = 60  # of each, evenly spread over the text
EPOCHS = 6
LONGEST = 30  # bytes read at once; longer words are read in parts
MAX_KNOWN = 250_000
UNKNOWN = "und"
OTHER_SHARE = 0.33  # made-up words for each word to learn from
HELD_OUT = 5  # one in so many of the sampled documents sets the limit for other text
# First and last letters of some scripts: Cyrillic, Greek, Hebrew, Arabic, Devanagari, Thai, kana, Han, Hangul, Latin.
SCRIPTS = ("Ѐџ", "Ας", "את", "ءي", "अह", "กฮ", "ぁヾ", "一龥", "가힣", "az")
LETTERS = re.compile(r"[^\W\d_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_network(languages: int, hidden: int = HIDDEN, seed: int = 7) -> dict[str, np.ndarray]:
    r = np.random.default_rng(seed)
    net = {"out": r.normal(0, 0.1, (2 * hidden, languages)), "bias": np.zeros(languages)}
    for side in ("f", "b"):
        net["in_" + side] = r.normal(0, 0.3, (256, 3 * hidden))
        net["re_" + side] = r.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden))
    return {k: v.astype(np.float32) for k, v in net.items()}


def _read(net: dict, side: str, seq: np.ndarray) -> list[tuple]:
    """States after each byte of ``seq`` (steps, batch), with what the gradient needs."""
    enter, again = net["in_" + side], net["re_" + side]
    n = again.shape[0]
    state, steps = np.zeros((seq.shape[1], n), np.float32), []
    for byte in seq:
        x = enter[byte]
        gates = _sigmoid(x[:, :2 * n] + state @ again[:, :2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(x[:, 2 * n:] + (reset * state) @ again[:, 2 * n:])
        steps.append((state, update, reset, fresh))
        state = state + update * (fresh - state)
    steps.append((state,))
    return steps


def label_bytes(net: dict, seq: np.ndarray) -> tuple[np.ndarray, list, list]:
    """Log-probabilities (steps, batch, languages) for words of one length, and both readings."""
    ahead, back = _read(net, "f", seq), _read(net, "b", seq[::-1])
    states = np.concatenate([np.stack([s[0] for s in ahead[1:]]), np.stack([s[0] for s in back[1:]])[::-1]], 2)
    score = states @ net["out"] + net["bias"]
    score -= score.max(2, keepdims=True)
    return score - np.log(np.exp(score).sum(2, keepdims=True)), ahead, back


def gradient(net: dict, seq: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean loss over all bytes, by backpropagation through time."""
    logp, ahead, back = label_bytes(net, seq)
    error = np.exp(logp)
    error[:, np.arange(len(label)), label] -= 1
    error /= error.shape[0] * error.shape[1]
    states = np.concatenate([np.stack([s[0] for s in ahead[1:]]), np.stack([s[0] for s in back[1:]])[::-1]], 2)
    grad = {"out": np.einsum("tbh,tbl->hl", states, error), "bias": error.sum((0, 1))}
    into = error @ net["out"].T
    n = into.shape[2] // 2
    for side, steps, order, later in (("f", ahead, seq, into[:, :, :n]), ("b", back, seq[::-1], into[::-1, :, n:])):
        again = net["re_" + side]
        enter, repeat = np.zeros_like(net["in_" + side]), np.zeros_like(again)
        carry = np.zeros_like(later[0])
        for t in reversed(range(len(order))):
            state, update, reset, fresh = steps[t]
            d = carry + later[t]
            d_fresh = d * update * (1 - fresh**2)
            d_kept = d_fresh @ again[:, 2 * n:].T
            d_gates = np.concatenate([d * (fresh - state) * update * (1 - update),
                                      d_kept * state * reset * (1 - reset)], 1)
            carry = d * (1 - update) + d_kept * reset + d_gates @ again[:, :2 * n].T
            repeat[:, :2 * n] += state.T @ d_gates
            repeat[:, 2 * n:] += (reset * state).T @ d_fresh
            np.add.at(enter, order[t], np.concatenate([d_gates, d_fresh], 1))
        grad["in_" + side], grad["re_" + side] = enter, repeat
    return grad


def _by_length(parts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and bytes (steps, batch) of the parts of each length."""
    length = np.fromiter(map(len, parts), np.int64, len(parts))
    for n in np.unique(length):
        own = np.flatnonzero(length == n)
        yield own, np.frombuffer(b"".join([parts[i] for i in own]), np.uint8).reshape(-1, n).T


def _parts(word: str) -> list[bytes]:
    """What the network reads of a word: its letters in lower case, spaces around, in parts of LONGEST bytes."""
    letters = " ".join(w for w in LETTERS.findall(word.lower()) if any(map(str.isalpha, w))).encode()
    return [b" " + letters[i:i + LONGEST] + b" " for i in range(0, len(letters), LONGEST)]


def train(words: list[tuple[str, int]], languages: int, epochs: int = EPOCHS, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit a network to (word, language number) pairs with Adam."""
    net = new_network(languages, seed=seed)
    pairs = [(part, label) for word, label in words for part in _parts(word)]
    label = np.array([y for _, y in pairs], np.int64)
    groups = list(_by_length([x for x, _ in pairs]))
    r = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        batches = [(own[i], seq[:, i]) for own, seq in groups
                   for order in [r.permutation(len(own))] for i in np.split(order, range(256, len(own), 256))]
        for k in r.permutation(len(batches)):
            own, seq = batches[k]
            step += 1
            for name, g in gradient(net, seq, label[own]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                net[name] -= (0.01 * mean[name] / (1 - 0.9**step)
                              / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def other_words(words: list[str], count: int, seed: int = 7) -> list[str]:
    """Words of no language: shuffled ones, letters of one script at random, and one letter over and over."""
    r = np.random.default_rng(seed)
    made = []
    for word in r.choice(np.array(words, dtype=object), count) if words else ():
        kind = r.integers(4)
        if kind == 0:
            made.append("".join(r.permutation(list(word))))
        elif kind == 1:
            made.append(chr(r.integers(ord("a"), ord("z") + 1)) * int(r.integers(2, LONGEST)))
        else:  # Latin letters in half of the cases
            first, last = map(ord, SCRIPTS[r.integers(len(SCRIPTS))] if kind == 2 else "az")
            made.append("".join(map(chr, r.integers(first, last + 1, r.integers(2, LONGEST)))))
    return made


def score_words(net: dict, words: list[str]) -> np.ndarray:
    """Per word: the sum over its letters' bytes of each language's log-probability, and their number."""
    out = np.zeros((len(words), len(net["bias"]) + 1), np.float32)
    parts, owner = [], []
    for i, word in enumerate(words):
        for part in _parts(word):
            parts.append(part)
            owner.append(i)
    owner = np.array(owner, np.int64)
    for own, seq in _by_length(parts) if parts else ():
        for a in range(0, len(own), 4096):
            logp = label_bytes(net, seq[:, a:a + 4096])[0][1:-1]
            np.add.at(out, owner[own[a:a + 4096]],
                      np.concatenate([logp.sum(0), np.full((logp.shape[1], 1), len(logp), np.float32)], 1))
    return out


def _known_scores(held: dict, words: list[str]) -> np.ndarray:
    """``score_words``, asking the network for new words only; ``held`` is the worker's own copy."""
    known, table = held.setdefault("known", {}), held.setdefault("table", [])
    if len(known) > MAX_KNOWN:
        known.clear()
        table.clear()
    new = [w for w in words if w not in known]
    if new:
        start = sum(map(len, table))
        known.update(zip(new, range(start, start + len(new))))
        table[:] = [np.concatenate([*table, score_words(held["net"], new)])]
    return table[0][np.fromiter(map(known.__getitem__, words), np.int64, len(words))]


def _languages(model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and its probability for each text."""
    held = model.value  # the worker's own copy
    names = np.array([*held["languages"], UNKNOWN], dtype=object)
    best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
    for coded in coded_texts(texts):
        each, text = _known_scores(held, coded.words)[coded.code], coded.text_of_word()
        n = len(coded.offsets) - 1
        total = np.stack([np.bincount(text, each[:, k], n) for k in range(each.shape[1])], 1)
        letters = total[:, -1]
        mean = total[:, :-1] / np.maximum(letters, 1)[:, None]
        if "limit" in held:
            letters = np.where(_otherness(mean) > held["limit"], 0, letters)
            mean = mean[:, :-1]
        p = np.exp(mean - mean.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        best.append(np.where(letters > 0, p.argmax(1), len(names) - 1))
        score.append(np.where(letters > 0, p.max(1), 0.0))
    return names[np.concatenate(best)], np.concatenate(score)


def _otherness(mean: np.ndarray) -> np.ndarray:
    """How much likelier a text's bytes are to be other text, the last class, than the best language."""
    return mean[:, -1] - mean[:, :-1].max(1)


def _fit_with_others(samples: list[tuple[int, list[str]]], languages: int) -> dict:
    """A network with a class for other text, and the ``limit`` of otherness up to which a text counts as known.

    The limit lies halfway between held-out documents and the same documents with their letters shuffled.
    """
    learned = [sample for i, sample in enumerate(samples) if i % HELD_OUT]
    pairs = [(word, label) for label, words in learned for word in words]
    net = train(pairs + [(w, languages) for w in other_words([w for w, _ in pairs], int(OTHER_SHARE * len(pairs)))], languages + 1)
    r = np.random.default_rng(7)

    def otherness(texts: list[list[str]]) -> np.ndarray:
        totals = np.array([score_words(net, words).sum(0) for words in texts]).reshape(-1, languages + 2)
        totals = totals[totals[:, -1] > 0]
        return _otherness(totals[:, :-1] / totals[:, -1:])

    held = [words for _, words in samples[::HELD_OUT]]
    known, shuffled = otherness(held), otherness([["".join(r.permutation(list(w))) for w in words] for words in held])
    if not len(known):
        return {"net": net, "limit": np.inf}
    most = np.quantile(known, 0.99)
    return {"net": net, "limit": float(max(most, (most + np.quantile(shuffled, 0.01)) / 2))}


def fit_languages(labelled: DataFrame, documents_each: int = SAMPLE_DOCUMENTS, words_each: int = SAMPLE_WORDS, others: bool = False) -> dict:
    """A model from rows ``doc_id, text, lang``: up to ``documents_each`` per language, spread by a hash of doc_id.

    With ``others`` it also knows text in none of its languages, and calls it ``und``. Rows without a language are left out. Without any labelled row the model
    knows no language and calls every text ``und``.
    """
    rows = labelled.where("lang is not null and doc_id is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= documents_each).select("doc_id").distinct())
    words = F.split("text", r"\s+")
    spread = F.transform(F.sequence(F.lit(0), F.lit(words_each - 1)),
                         lambda i: F.element_at("words", F.floor(i * F.size("words") / words_each).cast("int") + 1))
    picked = (rows.join(F.broadcast(chosen), "doc_id", "left_semi").where("text is not null").withColumn("words", words)
              .select("lang", "doc_id", F.array_distinct(spread).alias("words")).collect())
    picked.sort(key=lambda row: (row["lang"], row["doc_id"], row["words"]))
    languages = sorted({row["lang"] for row in picked})
    if others and languages:
        return {"languages": languages} | _fit_with_others([(languages.index(row["lang"]), row["words"]) for row in picked], len(languages))
    pairs = [(word, languages.index(row["lang"])) for row in picked for word in row["words"]]
    return {"languages": languages, "net": train(pairs, max(1, len(languages)))}


def predict_languages(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``docs``.

    Texts without a letter, null ones included, get ``und`` with score 0.
    Repeated rows each get a result; columns other than doc_id and text are
    ignored; an empty table gives an empty result.
    """
    if not model["languages"]:
        return id_and_text(docs).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(dict(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score = _languages(shared, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(language, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose ``text`` is in a language that the model can tell.

    Without a letter, a text is in no language. With a model that knows other text, encoded data, random
    letters and languages it did not learn go too. Repeated rows stay or go together; a model without languages keeps all.
    """
    if not model["languages"]:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(dict(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_languages(shared, batch.column("text"))[0] != UNKNOWN))
        for held in ("known", "table"):  # the worker goes on to other steps, which need the room
            shared.value.get(held, {}).clear()

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of the labelled ones."""
    docs = documents(spark, sf_dir)
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
