"""Plain Python versions of what the operators compute, without regard to speed."""

from __future__ import annotations

import math
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    kinds = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    order = list(kinds)
    found = [(m.start(), kind, m.end()) for kind, (p, g, n) in kinds.items() for m in re.finditer(p, text, re.ASCII) if len(m[g]) >= n]
    return sorted(found, key=lambda s: (s[0], order.index(s[1])))


def quality_counts(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def fingerprint(text: str) -> int:
    words = WORD.findall(lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, links) -> dict[int, int]:
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def unigram_scores(texts: dict[int, str], held_out: set[int]) -> dict[int, tuple[int, int, int, float]]:
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text in texts.items()}
    counts = Counter(t for i, found in tokens.items() if i not in held_out for t in found)
    total, distinct = sum(counts.values()), len(counts)
    return {
        i: (len(found), sum(counts[t] > 0 for t in found), total, sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in found))
        for i, found in tokens.items()
    }
