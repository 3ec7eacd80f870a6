"""Token ids of whole texts, with a bounded cache of words.

Byte-level and word-end BPE tokenizers cut a text before they merge, and no piece reaches over
a boundary between a non-blank and the white space after it.  A text can therefore be encoded
word by word, each with the white space before it, and natural text repeats its words.  The
cache holds the ids of one word as bytes, so a text's ids are one ``bytes.join``.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Characters of the words whose ids a worker keeps.
CACHED_CHARS = 12_000_000

_BLANK_RUN = re.compile(r"\s\s")
_WORDS = re.compile(r"(?<=\S)(?=\s)")
#: ASCII punctuation but for the apostrophe, which starts pieces such as ``'s``.
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_LATIN_1 = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable character that byte-level BPE writes for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {chr(b if b in printable else next(rest)): b for b in range(256)}


class TextEncoder(dict):
    """Encodes texts as a tokenizer file says.

    Maps a word to its ids.  The merges of plain words run in tiktoken, whose ranks are the ids
    of the same vocabulary; every other word goes through the tokenizer itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.held = 0
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.typecode = "H" if self.dtype.itemsize == 2 else "I"
        byte_of = _byte_letters()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        #: Stands for the end of a word in the ranks; no plain word holds this character.
        self.end = "\0" if "a</w>" in vocabulary else ""
        ranks = {}
        for token, rank in vocabulary.items():
            stem = token.removesuffix("</w>") if self.end else token
            if all(letter in byte_of for letter in stem):
                ranks[bytes(map(byte_of.get, stem)) + b"\0" * (stem != token)] = rank
                self.edge[rank] = stem != token if self.end else stem[0] == "Ġ"  # stands for a space
        words = r"[^\x00]*\x00" if self.end else " ?[^ ]+"
        merges = tiktoken.Encoding("words", pat_str=words, mergeable_ranks=ranks, special_tokens={})
        self.merged = merges.encode_ordinary
        self.marks = functools.lru_cache(10_000)(lambda marks: array(self.typecode, self.merged(marks + self.end)).tobytes())

    def whole(self, text: str) -> bytes:
        """Ids by the tokenizer itself."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.typecode, ids).tobytes()

    def learn(self, words: set[str]) -> None:
        """Add the ids of words after one space or, where they start with white space, as they are."""
        self.held += sum(map(len, words))
        plain, stems = [], []
        for word in words:
            letters = word.rstrip(_MARKS)
            if _LATIN_1.fullmatch(letters):
                plain.append(word)
                stems.append(letters)
            else:
                self[word] = self.whole(word if word[:1].isspace() else " " + word)
        if not plain:
            return
        # All at once; each word's tokens end (or start) with one that has the mark (or the space).
        text = "\0".join(stems).lower() + "\0" if self.end else " " + " ".join(stems)
        ids = np.array(self.merged(text), self.dtype)
        edges = np.flatnonzero(self.edge[ids])
        ends = edges + 1 if self.end else np.append(edges[1:], len(ids))
        data, start = ids.tobytes(), 0
        for word, letters, end in zip(plain, stems, (ends * ids.itemsize).tolist(), strict=True):
            found = data[start:end]
            self[word] = found + self.marks(word[len(letters) :]) if len(letters) < len(word) else found
            start = end

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, little-endian, ``dtype`` wide; none for NULL."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return self.whole(text)
        if self.end:  # such a vocabulary drops white space
            first, *rest = text.replace("\n", " ").split(" ")
        elif _BLANK_RUN.search(text):
            first, *rest = _WORDS.split(text)
            rest = [word[1:] if word[0] == " " and not word[1:2].isspace() else word for word in rest]
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        if self.held >= CACHED_CHARS:
            self.clear()
            self.held = 0
        found = list(map(self.get, rest))
        if None in found:
            self.learn({word for word, ids in zip(rest, found, strict=True) if ids is None})
            found = map(self.__getitem__, rest)
        return self.whole(first) + b"".join(found)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker."""
    return TextEncoder(path)
