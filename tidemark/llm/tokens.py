"""Token ids of whole texts, with the ids of each distinct piece of text kept.

Byte-pair vocabularies encode the pieces between blanks independently, so a
text's ids are its pieces' ids joined. Most pieces of a corpus repeat, and
looking one up costs far less than merging it again.
"""

from __future__ import annotations

import struct

from tokenizers import Tokenizer


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself where it is
    visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


_LETTERS = _byte_letters()


class _Pieces(dict):
    """Piece of text -> its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, before: str, lower: bool) -> None:
        super().__init__()
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.before, self.lower = before, lower
        self.letters_before = "".join(_LETTERS[b] for b in before.encode())
        self.marks = {mark: self._encoded(mark) for mark in ".,"}

    def _encoded(self, text: str) -> bytes:
        ids = self.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        mark = self.marks.get(piece[-1:], b"")
        word = piece[:-1] if mark else piece
        if word.isascii() and word.isalpha():
            word = word.lower() if self.lower else word
        elif word.isalpha() and max(word) < "\u0100":
            word = "".join([_LETTERS[b] for b in (word.lower() if self.lower else word).encode()])
        else:
            self[piece] = found = self._encoded(self.before + piece)
            return found
        # Letters alone are one word, which the vocabulary's merges take as it is.
        ids = [token.id for token in self.merge(self.letters_before + word)]
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids) + mark
        return found


class TextEncoder:
    """Encodes texts with a tokenizer file, as ``add_special_tokens=False`` would.

    ``blanks``: whether blanks are part of the vocabulary's tokens (byte-level
    vocabularies) or are dropped, with letters lower-cased. ``kept``: distinct
    pieces held in memory before starting anew.
    """

    def __init__(self, path: str, blanks: bool, kept: int = 300_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.blanks, self.kept = blanks, kept
        self.first = _Pieces(self.tokenizer, "", lower=not blanks)
        self.spaced = _Pieces(self.tokenizer, " ", lower=False) if blanks else self.first
        self.line = struct.pack("<I", self.tokenizer.encode("\n", add_special_tokens=False).ids[0]) if blanks else b""

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        for pieces in (self.first, self.spaced):
            if len(pieces) > self.kept:
                pieces.clear()
        if not self.blanks:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        # A run of white space is split by what follows it, and some runs are tokens of their own.
        if len(" ".join(text.split())) != len(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return self.line.join(lines)


_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, blanks: bool) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    if (path, blanks) not in _ENCODERS:
        _ENCODERS[path, blanks] = TextEncoder(path, blanks)
    return _ENCODERS[path, blanks]
