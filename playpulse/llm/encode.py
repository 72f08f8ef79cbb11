"""Token ids of texts, with a bounded memory of words already encoded.

A tokenizer that first splits a text into words gives each word the same ids
wherever it stands. So a text is cut at places where such a split always falls,
known pieces are looked up, and the tokenizer encodes only new ones. The ids
are those it gives for the whole text.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np

MEMORY = 900_000  # pieces remembered by one worker, some 250 MB; beyond it the memory starts anew

_UNEVEN_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")

#: How byte-level vocabularies write bytes as characters: visible ones as themselves, the others from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: b for b in _VISIBLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}
_AFTER_LATIN = "\u0250"


class WordEncoder:
    """Encodes texts with a `tokenizers` file whose words are split at white space.

    `drops_space`: white space and the case of letters have no ids of their own
    (word-end vocabularies); otherwise a word's ids include the space before it
    (byte-level vocabularies).
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.drops_space = self._encode(["a b"])[0] == self._encode(["A \n b"])[0]
        self.known: dict = {}
        self.model = self.tokenizer.model
        self.marks = {mark: self._encode([mark])[0] for mark in ".,"}
        self.line_end = self._encode(["\n"])[0]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _pieces(self, text: str) -> list:
        """Keys of the text's pieces: a word stands for itself after a space; "\\0" marks the start of the text."""
        if self.drops_space:
            raw = text.encode()
            return (raw if b"<|" in raw else raw.lower()).split()
        if not text:
            return []
        if "\0" in text:  # rare; encoded as one piece, because "\0" marks a start here
            return ["\0" + text]
        if _UNEVEN_SPACE.search(text):
            return [x[1:] if x[0] == " " else x for x in _SAFE_CUT.split("\0" + text)]
        return ("\0" + text.replace("\n", " \n")).split(" ")

    def _source(self, key) -> str:
        if self.drops_space:
            return key.decode()
        return key[1:] if key[0] == "\0" else key if key[0] == "\n" else " " + key

    def _word(self, word: str, space: str) -> bytes | None:
        """Ids of a word of Latin letters, which needs none of the tokenizer's splitting; None for any other."""
        if not word.isalpha() or max(word) >= _AFTER_LATIN or (self.drops_space and word != word.lower()):
            return None
        written = space + word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        ids = [token.id for token in self.model.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, keys: set) -> None:
        """Encode new pieces. A full stop or comma after a letter is a token of its own, as is a single line end."""
        others = []
        for key in keys:
            before, space, after = b"", "", b""
            if self.drops_space:
                word = key.decode()
            elif key[0] == "\0":
                word = key[1:]
            elif key[0] == "\n":
                word, before = key[1:], self.line_end
            else:
                word, space = key, chr(_BYTE_CHARACTERS[0x20])
            if word[-1:] in self.marks and word[-2:-1].isascii() and word[-2:-1].isalpha():
                word, after = word[:-1], self.marks[word[-1]]
            ids = self._word(word, space)
            if ids is None:
                others.append(key)
            else:
                self.known[key] = before + ids + after
        self.known.update(zip(others, self._encode([self._source(key) for key in others])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null is an empty text."""
        pieces = [self._pieces(text or "") for text in texts]
        known = self.known
        used = set().union(*pieces)
        new = used.difference(known)
        if len(known) + len(new) > MEMORY:
            known.clear()
            new = used
        if new:
            self._learn(new)
        return [b"".join(map(known.__getitem__, keys)) for keys in pieces]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
