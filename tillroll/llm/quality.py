"""Quality rules: simple counts, and how far a text strays from its language.

Every language gets two references: how often each class of characters occurs in
its ordinary texts, and how often each common word does.  Texts that fail the
simple rules count for them only where hardly any others exist, copies count
once, and of the rest only the half nearest to the median does, so that no group
of similar texts can shift them.  A document is compared with its language's references by Jensen-Shannon
distance (0: equal, 1: nothing in common).  Text in capitals, symbol noise and lists of
names or links are far from ordinary prose in at least one of the two.  Short
texts stray by chance, so each distance counts only from a minimum length on.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.frames import stored, text_slices, utf8

cloudpickle.register_pickle_by_value(sys.modules[text_slices.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words of English, German, French and Spanish.  Each is counted for itself.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont la ou elle avec",
    "de la que el en y a los del se las por un para con no una su al lo como más o pero sus le ya este si esta",
)

# Characters by the UTF-8 byte that starts them; other bytes continue a character.
CHARACTER_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\r\x0b\x0c",
    "stop": b".,;:?'\"-()",
    "mark": bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:?'\"-()"),
    "control": bytes(c for c in range(32) if c not in b" \t\n\r\x0b\x0c") + b"\x7f",
    "latin": bytes(range(0xC2, 0xCA)),
    "greek": b"\xCE\xCF",
    "cyrillic": bytes(range(0xD0, 0xD4)),
    "hebrew": b"\xD6\xD7",
    "arabic": bytes(range(0xD8, 0xDC)),
    "indic": b"\xE0",
    "typographic": b"\xE2",
    "kana": b"\xE3",
    "han": bytes(range(0xE4, 0xEA)),
    "hangul": bytes(range(0xEA, 0xEE)),
    "script": bytes([*range(0xCA, 0xCE), 0xD4, 0xD5, *range(0xDC, 0xE0), 0xE1, *range(0xEE, 0xF5)]),
}

# Distances beyond which a text is rejected, and the lengths from which they count.
MAX_CHARACTER_DISTANCE = 0.28
MIN_CHARACTERS = 200
MAX_WORD_DISTANCE = 0.31
MIN_COMPARED_WORDS = 50

# All texts of a language together weigh as much in its reference as this many that pass the base rules.
PRIOR_TEXTS = 20

MILLION = 1_000_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    # Equal windows have equal hashes: hash words, then pairs, fours and eights.
    hashes, factor, width = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), np.uint64(0x9E3779B97F4A7C15), 1
    while width < WINDOW_WORDS:
        hashes = hashes[:-width] * factor + hashes[width:]
        factor, width = factor * factor, 2 * width
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return 0
    places = np.union1d(order[1:][equal], order[:-1][equal]).tolist()
    windows = [tuple(words[i : i + WINDOW_WORDS]) for i in places]
    times = Counter(windows)
    edges = np.zeros(len(words) + 1, np.int64)
    for i, window in zip(places, windows):
        if times[window] > 1:
            edges[i] += 1
            edges[i + WINDOW_WORDS] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_features(docs: DataFrame, *carried: str) -> DataFrame:
    """(row, lang, the counts, characters, words) for every row of ``docs``; ``row`` holds its ``carried`` columns.

    If ``text`` is carried, it is a column of its own instead.

    ``characters`` has the share of each class of CHARACTER_CLASSES; ``words``
    that of each common word, then of all others.  Shares are whole parts per
    million, so they add up alike in any order."""
    common = {word: n for n, word in enumerate(dict.fromkeys(" ".join(COMMON_WORDS).encode().split()))}

    def shares(histogram: np.ndarray) -> list[int]:
        return np.rint(histogram * (MILLION / max(1, histogram.sum()))).astype(np.int64).tolist()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other = len(common)
        start = np.array([byte & 0xC0 != 0x80 for byte in range(256)])
        classes = np.array([[byte in members for byte in range(256)] for members in CHARACTER_CLASSES.values()]).astype(np.int64)
        spaces, symbols = list(CHARACTER_CLASSES["space"]), list(SYMBOLS)
        with np.errstate(over="ignore"):
            for part in text_slices(batches):
                counts, characters, used = [], [], []
                for text in utf8(part.column("text")):
                    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
                    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    counts.append((
                        len(words), int(seen[start].sum() - seen[spaces].sum()), int(seen[symbols].sum()),
                        len(lines) - len(set(lines)), repeated_words(words),
                    ))
                    characters.append(shares(classes @ seen))
                    used.append(shares(np.bincount([common.get(w, other) for w in text.lower().split()], minlength=other + 1)))
                columns = [pa.array(column, pa.int64()) for column in zip(*counts)]
                arrays = [pa.array(column, pa.list_(pa.int64())) for column in (characters, used)]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *columns, *arrays], [*kept, *COUNTS, "characters", "words"])

    kept = ["row", "lang", *(["text"] if "text" in carried else [])]
    given = docs.select(F.struct(*(docs[f"`{c}`"] for c in carried if c != "text")).alias("row"), "lang", "text")
    schema = T.StructType([T.StructField(c, given.schema[c].dataType) for c in kept])
    for name in COUNTS:
        schema = schema.add(name, T.LongType())
    return given.mapInArrow(rows, schema.add("characters", T.ArrayType(T.LongType())).add("words", T.ArrayType(T.LongType())))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def jensen_shannon(a: Column, b: Column) -> Column:
    """The Jensen-Shannon distance of two histograms in parts per million, from 0 to 1."""

    def part(x: Column, both: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / both)).otherwise(0.0)

    parts = F.zip_with(a, b, lambda x, y: part(x, x + y) + part(y, x + y))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda x, y: x + y) / (2 * MILLION)))


def _medians(values: DataFrame, *keys: str) -> DataFrame:
    """(keys, n): the median ``n`` of each group; equal numbers are counted first, so no task holds a whole group."""
    counted = values.groupBy(*keys, "n").agg(F.count("*").alias("times"))
    return counted.groupBy(*keys).agg(F.percentile("n", F.lit(0.5), F.col("times")).alias("n"))


def _histograms(bins: DataFrame, name: str) -> DataFrame:
    """(_lang, name): the rows (lang, bin, n) of each language as one array."""
    ordered = bins.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bin", "n"))).alias("bins"))
    return F.broadcast(ordered.select(F.col("lang").alias("_lang"), F.transform("bins", lambda b: b["n"]).alias(name)))


def language_reference(texts: DataFrame, histogram: str) -> DataFrame:
    """(_lang, reference): the mean histogram of the half of a language's ``texts`` nearest to their median.

    Each text weighs the same, however long."""
    same_language = F.col("lang").eqNullSafe(F.col("_lang"))
    bins = texts.select("lang", F.posexplode(histogram).alias("bin", "n"))
    # The median needs no more than four digits, which bounds how many numbers are counted.
    middle = _histograms(_medians(bins.withColumn("n", F.round(F.col("n"), -2)), "lang", "bin"), "middle")
    distance = F.round(1000 * jensen_shannon(F.col(histogram), F.col("middle"))).cast("long")
    placed = texts.join(middle, same_language).select("lang", histogram, distance.alias("n"))
    limits = F.broadcast(_medians(placed, "lang").select(F.col("lang").alias("_lang"), F.col("n").alias("limit")))
    near = placed.join(limits, same_language).where("n <= limit").select("lang", F.posexplode(histogram).alias("bin", "n"))
    return _histograms(near.groupBy("lang", "bin").agg((F.sum("n") / F.count("n")).alias("n")), "reference")


def language_references(features: DataFrame) -> DataFrame:
    """(_lang, references): the references (characters, words) with which a language's documents are compared.

    A language has one, from its texts that pass the base rules.  As few texts may
    be unusual ones, a reference from all its texts is mixed in, which counts the
    less the more texts pass.  Documents without a language have those of all
    languages, or one of their own if no document has a language."""
    texts = stored(features.where("n_words > 0").select("lang", "characters", "words", (~_base_failed()).alias("good")).distinct(), "quality-texts")
    passed = F.broadcast(texts.groupBy(F.col("lang").alias("_good")).agg(F.count_if("good").alias("n_good")))

    def mixed(histogram: str) -> DataFrame:
        every, good = language_reference(texts, histogram), language_reference(texts.where("good"), histogram)
        good = good.select(F.col("_lang").alias("_same"), F.col("reference").alias("usual")).join(passed, F.col("_same").eqNullSafe(F.col("_good")))
        both = F.zip_with("reference", "usual", lambda a, g: (PRIOR_TEXTS * a + F.col("n_good") * g) / (PRIOR_TEXTS + F.col("n_good")))
        return every.join(good, F.col("_lang").eqNullSafe(F.col("_same")), "left").select("_lang", F.coalesce(both, "reference").alias(histogram))

    characters, words = mixed("characters"), mixed("words")
    each = characters.join(words.withColumnRenamed("_lang", "_same"), F.col("_lang").eqNullSafe(F.col("_same"))).select("_lang", F.struct("characters", "words").alias("one"))
    each = stored(each, "quality-references")
    named, every = F.collect_list(F.when(F.col("_lang").isNotNull(), F.col("one"))), F.collect_list("one")
    unnamed = each.agg(F.when(F.size(named) > 0, named).otherwise(every).alias("references"))
    return each.where("_lang is not null").select("_lang", F.array("one").alias("references")).union(unnamed.select(F.lit(None).cast(each.schema["_lang"].dataType), "references"))


def _judged(features: DataFrame) -> DataFrame:
    """Stored ``features`` with base_failed, character_distance, word_distance and kept."""
    distances = F.transform("references", lambda r: F.struct(
        jensen_shannon(F.col("words"), r["words"]).alias("words"), jensen_shannon(F.col("characters"), r["characters"]).alias("characters")))
    judged = features.join(F.broadcast(language_references(features)), F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("nearest", F.when(F.col("n_words") > 0, F.array_min(distances)))
    judged = judged.withColumns({"character_distance": F.col("nearest.characters"), "word_distance": F.col("nearest.words"), "base_failed": _base_failed()})
    strange = F.greatest(
        (F.col("character_distance") > MAX_CHARACTER_DISTANCE) & (F.col("word_chars") >= MIN_CHARACTERS),
        (F.col("word_distance") > MAX_WORD_DISTANCE) & (F.col("n_words") >= MIN_COMPARED_WORDS),
        F.lit(False),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~strange)


def judge_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, the counts, base_failed, character_distance, word_distance, kept) for every row of ``docs``.

    Needs doc_id, text and lang.  A null text is empty and fails.  Documents
    without a language are compared with the language whose words are nearest.
    A text fails the base rules with fewer than 20 words or if over 30% of them
    repeat; else it is kept unless it is long enough and too far from its
    language.  Texts without words have no distances.  Repeated rows get the same verdict."""
    judged = _judged(stored(text_features(docs, "doc_id"), "quality-features"))
    return judged.select("row.doc_id", *COUNTS, "base_failed", "character_distance", "word_distance", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject, each judged by its own text, whatever its doc_id."""
    kept = _judged(stored(text_features(docs, *docs.columns), "quality-features")).where("kept")
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
