"""Texts as arrays of word numbers, for comparing them with a small set of reference texts."""

from __future__ import annotations

import itertools
import string

import numpy as np

_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def folded_words(text: str | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation; none for NULL."""
    return (text or "").lower().encode(errors="replace").translate(_PUNCTUATION).split()


class Vocabulary:
    """Numbers for the words of the reference texts; every other word is -1."""

    def __init__(self, texts: list[str | None]):
        words = dict.fromkeys(itertools.chain.from_iterable(map(folded_words, texts)))
        self.numbers = {word: i for i, word in enumerate(words)}

    def read(self, text: str | None) -> np.ndarray:
        words = folded_words(text)
        return np.fromiter(map(self.numbers.get, words, itertools.repeat(-1)), "i8", len(words))
