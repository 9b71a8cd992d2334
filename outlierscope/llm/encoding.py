"""Token ids of whole texts, encoding each distinct word once.

Byte-level BPE never merges across the pieces its pattern splits a text into,
so a text's ids are those of its pieces, one after the other. Words recur, so
a batch is cut into words, only words that the worker has not met go to the
tokenizers library, and the ids are gathered with numpy. A Python worker keeps
its encoder, and with it the known words, from task to task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

SLICE_CHARS = 4 << 20
MAX_KNOWN = 400_000  # words, and as many pieces, kept by a worker; then it starts anew
START = "\0"

# The pieces of the byte-level pattern, for plain texts.
PIECES = re.compile(r" ?[^\W\d_]++| ?\d++|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)++|\s+(?!\S)|\s+")
# Latin-1 characters on which libraries' character classes differ, white space other than space and line feed,
# and START.
RARE = bytes([0, 9, 11, 12, 13, 28, 29, 30, 31, 0x85, 0xA0]) + "ª²³¹º¼½¾".encode("latin-1")


def is_plain(text: str) -> bool:
    """Whether ``text`` splits into its words at single spaces, without characters to be careful with."""
    try:
        raw = text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return (b"  " not in raw and b" \n" not in raw and not raw.endswith(b" ")
            and len(raw.translate(None, RARE)) == len(raw))


def _byte_letters() -> dict[int, str]:
    """The printable stand-in for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TextEncoder:
    """Ids of texts under a byte-level BPE vocabulary.

    ``definition`` is the content of a tokenizers JSON file. No special tokens
    are added; their strings in a text become their ids, as the library does
    by default.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None

    def _load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[str, bytes] = {}  # by word
        self.pieces: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= MAX_KNOWN:
                self.pieces.clear()
            spelled = piece.encode("utf-8").decode("latin-1").translate(self.letters)
            ids = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a word is led by a space unless START leads it."""
        packed = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(packed) if ids is None]
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known.clear()
        find, encode_piece = PIECES.findall, self._encode_piece
        for i in new:
            word = words[i]
            pieces = find(word[1:] if word[:1] == START else " " + word)
            packed[i] = self.known[word] = b"".join([encode_piece(p) for p in pieces])
        return packed

    def _encode_plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        words = pc.split_pattern(pa.array([START + t for t in texts], pa.large_string()), " ")
        coded = words.flatten().dictionary_encode()
        code = coded.indices.to_numpy()
        packed = self._encode_words(coded.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(packed), dtype=np.uint32)
        length = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        start = np.cumsum(length) - length
        each = length[code]
        end = np.cumsum(each)
        flat = ids[np.arange(end[-1]) + np.repeat(start[code] - (end - each), each)]
        return iter(np.split(flat, end[words.offsets.to_numpy()[1:-1] - 1]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if self.tokenizer is None:
            self._load()
        out: list[np.ndarray] = []
        begin = 0
        while begin < len(texts):
            end, chars = begin, 0
            while end < len(texts) and (end == begin or chars + len(texts[end]) <= SLICE_CHARS):
                chars += len(texts[end])
                end += 1
            part = texts[begin:end]
            plain = [is_plain(t) and not self.special.search(t) for t in part]
            simple = [t for t, p in zip(part, plain) if p]
            done = self._encode_plain(simple) if simple else iter(())
            out += [next(done) if p else np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32)
                    for t, p in zip(part, plain)]
            begin = end
        return out


def shared_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file at ``path``, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR, for all workers."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast({"definition": f.read()})


def encoder(vocabulary: Broadcast) -> TextEncoder:
    """This worker's encoder, kept in its copy of the broadcast value."""
    held = vocabulary.value
    if "encoder" not in held:
        held["encoder"] = TextEncoder(held["definition"])
    return held["encoder"]
