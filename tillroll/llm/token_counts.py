"""Exact token counts of texts and of all their prefixes, for byte-level BPE.

Dynamic programming over prefixes: the tokens of a text, without the last one,
are the tokens of a shorter prefix, and two tokens may stand side by side only
if no merge joins their edges first.  So the last token of each prefix follows
from the last tokens of shorter ones, and with it the prefix's count.  Once the
counts are stored, how much of a text fits a budget is a lookup; nothing is
encoded again.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillroll.llm.frames import text_slices

cloudpickle.register_pickle_by_value(sys.modules[text_slices.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How the vocabulary's words are told apart before any merge; {0} leaves out characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}{0}]+| ?[\p{{N}}{0}]+| ?(?:[^\s\p{{L}}\p{{N}}]{1})+|\s+(?!\S)|\s+"
SPLIT_CONTRACTIONS = {"'re", "'ve", "'ll"}
# A word always ends at these places, whatever follows.
WORD_END = regex.compile(r"\p{L}(?!\p{L})|\p{N}(?!\p{N})|\S(?=\s)")
SPACES = regex.compile(r"\s{2,}(?=\S)")
STRETCH = 1 << 20
NEVER = 1 << 60
END = -1


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def unknown_letters() -> str:
    """Letters and numbers, as ranges for a character class, that the tokenizers library takes for symbols.

    They are those of a later Unicode version than the library's."""
    from tokenizers import Regex, normalizers

    ours = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))))
    theirs = set(normalizers.Replace(Regex(r"[^\p{L}\p{N}]"), "").normalize_str(ours))
    codes = [ord(c) for c in ours if c not in theirs]
    runs = [[code for _, code in run] for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


class _Remembered(dict):
    """Results by key, computed when first asked for; all are forgotten when there are too many."""

    def __init__(self, compute, most: int = 1 << 19):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        result = self.compute(key)
        if len(self) >= self.most:
            self.clear()
        # Long words are rare and large.
        if isinstance(key, int) or len(key) <= 64:
            self[key] = result
        return result


class PrefixCounter:
    """Token counts of all prefixes under a byte-level BPE file of the tokenizers library."""

    def __init__(self, definition: str, unknown: str = ""):
        spec = json.loads(definition)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        added = [token["content"] for token in spec["added_tokens"]]
        plain = not any(token[flag] for token in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip"))
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"] or model.get("ignore_merges") or not plain:
            raise ValueError("only byte-level BPE without a normalizer or prefix space can be counted")
        if any(a != b and a in b for a in added for b in added):
            raise ValueError("an added token holds another one")
        byte = byte_characters()
        ids = {bytes(byte[c] for c in token): n for token, n in model["vocab"].items() if token not in added}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        vocabulary = model["vocab"]
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.halves.setdefault(vocabulary[left + right], (*pair, rank))
        # A tree of bytes; where a token ends, END leads to its id.
        self.tree: dict = {}
        for token, n in ids.items():
            if n not in self.halves or self.stays_whole(n):
                node = self.tree
                for value in token:
                    node = node.setdefault(value, {})
                node[END] = n
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.split = regex.compile(SPLIT.format("", ""), regex.V1)
        self.unknown = re.compile(f"[{unknown}]" if unknown else r"(?!)")
        self.split_unknown = regex.compile(SPLIT.format(f"--[{unknown}]", f"|[{unknown}]"), regex.V1) if unknown else self.split
        self.words = _Remembered(self.word_counts)
        self.beside = _Remembered(lambda pair: self.side_by_side(pair >> 32, pair & 0xFFFFFFFF), 1 << 20)

    def side_by_side(self, before: int, after: int, until: int = NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins the edges of two tokens.

        An edge part is there until it is merged into a longer one.  Of merges of equal rank, the leftmost comes first."""
        left, left_gone = before, until
        while True:
            right, right_gone = after, until - 1
            while True:
                if (rank := self.rank.get((left, right))) is not None and rank < left_gone and rank <= right_gone:
                    return False
                if right not in self.halves:
                    break
                right, _, right_gone = self.halves[right]
            if left not in self.halves:
                return True
            _, left, left_gone = self.halves[left]

    def stays_whole(self, token: int) -> bool:
        """Whether the token's own bytes are merged into it."""
        left, right, rank = self.halves[token]
        return self.side_by_side(left, right, rank)

    def word_counts(self, word: str) -> bytes:
        """The counts of the prefixes of 1, 2, ... characters of a word, as 32-bit numbers."""
        data = word.encode()
        size = len(data)
        last, count = [-1] * (size + 1), array("i", bytes(4 * size + 4))
        tree, beside = self.tree, self.beside
        for start in range(size):
            node, before, total = tree, last[start] << 32, count[start] + 1
            for end, value in enumerate(data[start:], start + 1):
                node = node.get(value)
                if node is None:
                    break
                if not count[end] and END in node and (start == 0 or beside[before | node[END]]):
                    last[end], count[end] = node[END], total
        if word in SPLIT_CONTRACTIONS:
            count[2] = 2
        if size == len(word):
            return count[1:].tobytes()
        return array("i", [count[end] for end in range(1, size + 1) if end == size or data[end] & 0xC0 != 0x80]).tobytes()

    def prefix_counts(self, text: str) -> np.ndarray:
        """Entry ``n`` is the number of tokens that the text's first ``n`` characters have by themselves."""
        found, start = np.zeros(len(text) + 1, np.int32), 0
        for special in self.added.finditer(text):
            # Until it is complete, an added token is ordinary text.
            self._count(text[start : special.end() - 1], found[start:])
            found[special.end()] = found[special.start()] + 1
            start = special.end()
        self._count(text[start:], found[start:])
        return found

    def _count(self, text: str, found: np.ndarray) -> None:
        """Fill ``found`` for ordinary text; its first entry is the count of what stands before."""
        split = self.split_unknown if not text.isascii() and self.unknown.search(text) else self.split
        at = 0
        while at < len(text):
            cut = WORD_END.search(text, at + STRETCH)
            end = cut.end() if cut else len(text)
            words = [*map(self.words.__getitem__, split.findall(text, at, end))]
            inside = np.frombuffer(b"".join(words), np.int32)
            sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
            whole = inside[np.cumsum(sizes) - 1]
            found[at + 1 : end + 1] = inside + np.repeat(found[at] + np.cumsum(whole) - whole, sizes)
            # The last of several spaces belongs to the next word, unless the prefix ends with it.
            for spaces in SPACES.finditer(text, at, end):
                found[spaces.end()] = found[spaces.start()] + np.frombuffer(self.words[spaces[0]], np.int32)[-1]
            at = end


def count_tokens(docs: DataFrame, tokenizer_file: str, budgets: tuple[int, ...] = (), prefixes: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, fitting[, counts]) for every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; its
    added tokens count as one where a text holds them.  ``fitting`` has an entry
    for each of ``budgets``: the characters of the longest prefix with at most
    so many tokens.  With ``prefixes``, ``counts[n]`` is the number of tokens of
    the text's first ``n`` characters.  A null text is empty and has no tokens.
    Repeated rows and rows with a null doc_id are counted like others, and
    further columns are ignored.  The file is read here and travels with the job.
    """
    counter = PrefixCounter(Path(tokenizer_file).read_text(encoding="utf-8"), unknown_letters())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            n_tokens, fitting, counts = [], [], []
            for text in part.column("text").to_pylist():
                found = counter.prefix_counts(text or "")
                n_tokens.append(int(found[-1]))
                fitting.append([int(np.flatnonzero(found <= budget)[-1]) for budget in budgets])
                if prefixes:
                    counts.append(found)
            n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            columns = [part.column("doc_id"), n_bytes, pa.array(n_tokens, pa.int64()), pa.array(fitting, pa.list_(pa.int64()))]
            if prefixes:
                columns.append(pa.array(counts, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "fitting", "counts"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, fitting array<long>" + (", counts array<int>" if prefixes else "")
    return docs.select("doc_id", "text").mapInArrow(rows, schema)
