"""Token ids of whole texts, with each distinct word encoded once per process.

No byte-pair merge of the supported tokenizers crosses a point where a letter or digit is
followed by something else, or where white space begins.  A text's ids are therefore those
of its pieces in order, and a worker process remembers the ids of the pieces it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

# An underscore is punctuation to the tokenizers and a letter to Python.
_PIECE = re.compile(r"\s*(?:[^\w\s]|_)*[^\W_]+|\s*(?:[^\w\s]|_)+|\s+")
_LETTERS = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_WORDS, _PIECES, _LONGEST = 1_000_000, 400_000, 64


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in the vocabularies: printable Latin-1
    characters stand for themselves, the other bytes take the characters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(others)}


_ALPHABET = _byte_alphabet()


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids, without begin or end tokens.

    Two memories serve a text: the ids of its words, as split at spaces, and, for words
    not seen before, those of their smaller pieces.  Both are emptied when full.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Such texts are encoded in one go: special strings, and characters that Python takes
        # for white space or puts in lower case otherwise than the tokenizers do.
        self._whole = re.compile("|".join([*special, "[\x1c-\x1f\u0130\u1c89\u1c8a]"]))
        normalizer = self._tokenizer.normalizer
        self._folds = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._model = self._tokenizer.model
        self._words: dict[str, bytes | None] = {}
        self._pieces: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merge(self, word: str) -> bytes:
        """The ids of letters alone, which need only the merges."""
        if self._folds:  # case and white space make no difference
            word = word.lstrip().lower()
        shown = word.encode().decode("latin-1").translate(_ALPHABET)
        return array("I", [t.id for t in self._model.tokenize(shown)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece) or piece[0] == " " and self._words.get(piece[1:])
        if not ids:
            ids = self._merge(piece) if _LETTERS.fullmatch(piece) else self._encode(piece)
            if len(piece) <= _LONGEST:
                if len(self._pieces) >= _PIECES:
                    self._pieces.clear()
                self._pieces[piece] = ids
        return ids

    def _by_piece(self, text: str) -> bytes:
        if self._whole.search(text) or not is_normalized("NFC", text):
            return self._encode(text)
        return b"".join(map(self._piece, _PIECE.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as bytes."""
        first, *words = text.split(" ")
        known = self._words
        if len(known) >= _WORDS:
            known.clear()
        for word in sorted(set(words).difference(known), key=len):  # a word before those that hold it
            if _LETTERS.fullmatch(word):
                known[word] = self._merge(" " + word)
                continue
            # A space that follows white space or a special string can't be cut off there.
            cut = word and not word[-1].isspace() and not self._whole.search(word)
            known[word] = self._by_piece(" " + word) if cut else None
        if not first or first[-1].isspace() or self._whole.search(first):
            return self._by_piece(text)
        try:
            return self._by_piece(first) + b"".join(map(known.__getitem__, words))
        except TypeError:  # some word can't be cut off
            return self._by_piece(text)


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The process's encoder for a tokenizer definition (the text of its JSON file)."""
    return WordEncoder(definition)


def definition(path: str) -> str:
    """The tokenizer definition in a local file, read where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()
