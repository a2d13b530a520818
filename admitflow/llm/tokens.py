"""Token ids of whole texts, with a cache of space-separated pieces.

Byte-level BPE splits a text before every space that follows a visible
character, or that a visible character follows, so the pieces between spaces
can be encoded once and joined. Texts where a space has white space (or the
end) on both sides, or that may spell out a special token, are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re

from tokenizers import Tokenizer

CACHE_SIZE = 500_000
_WHOLE = re.compile(r"\s (?!\S)|<\|")
_MARKS = frozenset(".,;:!?")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> list[str]:
    """Byte-level BPE writes each byte as one letter: visible Latin-1 characters
    stand for themselves, the others take code points from 256 in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._marks = {m: self._whole(m) for m in _MARKS}
        self._pieces: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        """Ids of a space followed by ``piece``. A run of letters is one unit of
        the vocabulary's merges; a closing mark is a unit of its own."""
        if piece.isalpha():
            spelled = (" " + piece).encode().decode("latin-1").translate(self._letters)
            return _as_bytes([t.id for t in self._merge(spelled)])
        if piece[-1:] in _MARKS and piece[:-1].isalpha():
            return self._known(piece[:-1]) + self._marks[piece[-1]]
        return self._whole(" " + piece)

    def _known(self, piece: str) -> bytes:
        found = self._pieces.get(piece)
        if found is None:
            if len(self._pieces) >= CACHE_SIZE:
                self._pieces.clear()
            found = self._pieces[piece] = self._piece(piece)
        return found

    def encode(self, text: str) -> bytes:
        if _WHOLE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        found = list(map(self._pieces.get, rest))
        if None in found:
            found = [self._known(p) if ids is None else ids for p, ids in zip(rest, found)]
        return (self._whole(first) if first else b"") + b"".join(found)


def _as_bytes(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, so its cache serves all its tasks."""
    return PieceEncoder(path)
