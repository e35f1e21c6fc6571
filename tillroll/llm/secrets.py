"""Find and mask secrets in documents with regular expressions over a trigram index.

A rule's pattern implies letters that every match must hold.  From these follow
trigram queries: alternatives, each a set of trigrams that must all occur.  The
index lists, for each trigram the rules ask for, the documents that hold it.
Intersecting these lists gives each rule's candidates, and only they are
searched with the rule's pattern.  A rule whose pattern implies no trigram
searches every document.

Spans count code points from 0, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored, whole_text

MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    ignore_case: bool = False

    @property
    def regex(self) -> str:
        return ("(?i)" if self.ignore_case else "") + self.pattern


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{0,40}PRIVATE KEY-----)?"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def _strings(node: tuple) -> set[str] | None:
    """All strings that a node of a parsed pattern matches; None if too many to list."""
    kind, value = node
    if kind is sre.LITERAL:
        return {chr(value)}
    if kind is sre.IN:
        found: set[str] = set()
        for part, what in value:
            if part is sre.LITERAL:
                found.add(chr(what))
            elif part is sre.RANGE and what[1] - what[0] < 8:
                found |= {chr(c) for c in range(what[0], what[1] + 1)}
            else:
                return None
        return found
    if kind is sre.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is sre.BRANCH:
        options = [_sequence_strings(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind is sre.MAX_REPEAT and value[1] <= 1:
        inner = _sequence_strings(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        strings = _strings(node)
        if strings is None or len(found) * len(strings) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in strings}
    return found


def trigram_queries(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match holds in full.

    Empty if the pattern implies none.  Stretches of the pattern that match few
    strings give the alternatives; the longest such stretch is used."""
    stretches, current = [], {""}
    for node in [*sre_parser.parse(pattern), None]:
        strings = _strings(node) if node else None
        if strings is None or len(current) * len(strings) > MAX_STRINGS:
            stretches.append(current)
            current = {""} if strings is None else strings
        else:
            current = {a + b for a in current for b in strings}
    best = max(stretches, key=lambda strings: min(map(len, strings)))
    if min(map(len, best)) < 3:
        return []
    queries = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in best}
    return sorted((q for q in queries if not any(other < q for other in queries)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id): the documents that hold each of ``trigrams``, in either case."""
    every = F.array(*map(F.lit, trigrams))
    # The outer function holds the lower-case text, so that it is made once and not for each trigram.
    held = F.transform(F.array(F.lower(whole_text())), lambda text: F.filter(every, lambda t: text.contains(t)))[0]
    return docs.select("doc_id", F.explode(held).alias("trigram")).select("trigram", "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram queries each document satisfies."""
    queries = [(rule.kind, n, sorted(query)) for rule in rules for n, query in enumerate(trigram_queries(rule.pattern))]
    trigrams = sorted({t for _, _, query in queries for t in query})
    asked = docs.sparkSession.createDataFrame(
        [(kind, n, len(query), t) for kind, n, query in queries for t in query], "kind string, n int, size int, trigram string"
    )
    return (
        stored(postings(docs, trigrams).distinct(), "postings")
        .join(F.broadcast(asked), "trigram")  # a row for each trigram of the rules
        .groupBy("doc_id", "kind", "n", "size").count()
        .where("count = size")
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def match_spans(text: Column, rule: Rule) -> Column:
    """The rule's leftmost non-overlapping matches, as an array of (start, kind, end)."""
    regex = F.lit(rule.regex)
    hits = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(rule.group))
    pieces = F.zip_with(
        F.slice(F.split(text, rule.regex, -1), 1, F.size(hits)),
        F.zip_with(hits, values, lambda hit, value: F.struct(F.length(hit).alias("hit"), F.length(value).alias("value"))),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), found["hit"].alias("hit"), found["value"].alias("value")),
    )
    span = "struct<start:int,kind:string,end:int>"
    walked = F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda state, piece: F.struct(
            (state["at"] + piece["gap"] + piece["hit"]).alias("at"),
            F.when(
                piece["value"] >= rule.min_length,
                F.array_append(
                    state["spans"],
                    F.struct((state["at"] + piece["gap"]).alias("start"), F.lit(rule.kind).alias("kind"), (state["at"] + piece["gap"] + piece["hit"]).alias("end")),
                ),
            ).otherwise(state["spans"]).alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return F.when(text.rlike(rule.regex), walked).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, kind, end) in order of start, then of the rules.

    Needs doc_id and text.  A null text is empty.  Rows that repeat a doc_id are
    searched each by itself; rows without one are searched with every rule.
    """
    indexed = [rule.kind for rule in rules if trigram_queries(rule.pattern)]
    found = candidates(docs.where("doc_id is not null"), rules).withColumnRenamed("doc_id", "_id")
    joined = docs.join(found, docs["doc_id"] == found["_id"], "left")
    text = whole_text()

    def spans(rule: Rule) -> Column:
        if rule.kind not in indexed:
            return match_spans(text, rule)
        possible = F.col("doc_id").isNull() | F.coalesce(F.array_contains(found["kinds"], rule.kind), F.lit(False))
        return F.when(possible, match_spans(text, rule)).otherwise(F.array().cast("array<struct<start:int,kind:string,end:int>>"))

    order = F.create_map(*(F.lit(x) for n, rule in enumerate(rules) for x in (rule.kind, n)))
    every = F.transform(
        F.flatten(F.array(*(spans(rule) for rule in rules))),
        lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rule"), s["kind"].alias("kind"), s["end"].alias("end")),
    )
    secrets = F.transform(F.array_sort(every), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    kept = [docs[f"`{c}`"] for c in docs.columns if c.lower() != column]
    return joined.select(*kept, secrets.alias(column))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask.

    Texts without secrets, null among them, stay as they are.  A column
    ``n_chars`` follows the new text."""
    found = find_secrets(docs, rules, "_secrets")
    text = F.col("text")
    masked = F.aggregate(
        "_secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, s: F.when(s["end"] <= state["at"], state).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.when(s["start"] < state["at"], state["out"])
                .otherwise(F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask)))
                .alias("out"),
            )
        ),
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    changed = found.withColumn("text", F.when(F.size("_secrets") > 0, masked).otherwise(text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))
