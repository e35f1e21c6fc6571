"""The text normalisation that a SentencePiece model asks for, with source alignment.

A model holds a compiled character map: a double-array trie whose keys are
character sequences, and the texts that replace them.  At each place of a text
the longest key that fits is replaced; all else stays.  Blanks are then put in
the form that the model's pieces expect.  Each written character keeps the place
of the source character from which it comes.
"""

from __future__ import annotations

import re

import numpy as np

BLANK = "▁"


class CharacterMap:
    """A compiled character map: which sequence to replace, and by what."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], np.uint32).tolist()
        self.texts = compiled[4 + size :]
        # Only characters that begin a key are looked up.
        first = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000 and self._begins(chr(code).encode())] if self.units else []
        self.starts = re.compile(f"[{''.join(map(re.escape, first))}]" if first else r"(?!)")

    def _step(self, node: int, value: int) -> int | None:
        """The node below ``node`` for a byte, if there is one."""
        node ^= _offset(self.units[node]) ^ value
        return node if self.units[node] & 0x800000FF == value else None

    def _begins(self, data: bytes) -> bool:
        node: int | None = 0
        for value in data:
            node = self._step(node, value)
            if node is None:
                return False
        return True

    def longest(self, data: bytes) -> tuple[int, str] | None:
        """The length in bytes of the longest key that ``data`` starts with, and what replaces it."""
        node, found = 0, None
        for length, value in enumerate(data, 1):
            node = self._step(node, value)
            if node is None:
                break
            unit = self.units[node]
            if unit >> 8 & 1:  # a key ends here, and its value is the place of its text
                found = length, self.units[node ^ _offset(unit)] & 0x7FFFFFFF
        if found is None:
            return None
        length, place = found
        return length, self.texts[place : self.texts.index(0, place)].decode()

    def replace(self, text: str) -> tuple[str, np.ndarray]:
        """The text with all keys replaced, and the source character of each written one."""
        written, source, done = [], [], 0
        for start in self.starts.finditer(text):
            at = start.start()
            if at < done:
                continue
            found = self.longest(text[at : at + 64].encode())
            if found:
                length = len(text[at : at + 64].encode()[: found[0]].decode())
                written += text[done:at], found[1]
                source += np.arange(done, at), np.full(len(found[1]), at)
                done = at + length
        return "".join(written) + text[done:], np.concatenate([*source, np.arange(done, len(text))]).astype(np.int64)


def _offset(unit: int) -> int:
    """How far a node's children lie from it."""
    return unit >> 10 << ((unit & 0x200) >> 6)


class Normaliser:
    """Writes texts as a model's pieces expect them."""

    def __init__(self, spec, blank_last: bool = False):
        """``spec`` is the normalizer_spec of a model, ``blank_last`` whether its pieces end with their blank."""
        if blank_last:
            raise ValueError("models whose pieces end with a blank are not supported")
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.first_blank, self.single_blanks, self.visible_blanks = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The written text, and the source character of each of its characters; at the end stands where the source ends."""
        written, source = self.map.replace(text)
        source = np.append(source, len(text))
        if self.single_blanks:
            blank = np.frombuffer(written.encode("utf-32-le"), np.uint32) == 32
            kept = np.flatnonzero(~(blank & np.concatenate(([True], blank[:-1]))))
            if not len(kept):
                return "", np.zeros(1, np.int64)
            written, source = "".join(map(written.__getitem__, kept)), source[np.append(kept, kept[-1] + 1)]
        if self.first_blank and written:
            written, source = " " + written, np.concatenate((source[:1], source))
        if self.visible_blanks:
            written = written.replace(" ", BLANK)
        if self.single_blanks:
            written = written.rstrip(BLANK if self.visible_blanks else " ")
        return written, source[: len(written) + 1]
