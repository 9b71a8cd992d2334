"""Batches of texts as codes of their distinct words, so that per-word work is done once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 4 << 20


class CodedTexts(NamedTuple):
    """``words[code[i]]`` for i from ``offsets[t]`` to ``offsets[t + 1]`` are the words of text t."""

    words: list[str]
    code: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def coded_texts(texts: pa.Array) -> Iterator[CodedTexts]:
    """Cut ``texts`` at white space, in slices of bounded size; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    size = np.cumsum(pc.binary_length(texts).to_numpy())
    begin = 0
    while begin < len(texts):
        before = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, before + SLICE_CHARS, "right")))
        split = pc.utf8_split_whitespace(texts.slice(begin, end - begin))
        coded = split.flatten().dictionary_encode()
        offsets = split.offsets.to_numpy()
        yield CodedTexts(coded.dictionary.to_pylist(), coded.indices.to_numpy(), offsets - offsets[0])
        begin = end
