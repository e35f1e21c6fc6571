"""Format conversations as training text, with the parts that a model is to learn.

A template marks the turns with control strings.  A text may hold such strings
itself; they are escaped, so that the formatted text has control strings only
where the template put them, and every turn can be read back exactly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import templates

cloudpickle.register_pickle_by_value(templates)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, END = "<|im_start|>", "<|im_end|>"
TEMPLATE = (
    "{% for turn in turns %}"
    "<|im_start|>{{ escape_role(turn.role) }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ escape(turn.text) }}{% endgeneration %}{% else %}{{ escape(turn.text) }}{% endif %}"
    "<|im_end|>\n"
    "{% endfor %}"
)


def escape(text: str) -> str:
    r"""``text`` without ``<|``: a backslash is put before the bar, and one more where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: its backslashes and line ends are escaped as well."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation that was formatted with TEMPLATE."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part.split("\n", 1)
        turns.append((unescape_role(role), unescape(text[: text.rindex(END)])))
    return turns


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, formatted, learned): one row per conversation.

    ``turns`` has conv_id, turn, role and text.  ``learned`` holds the (start,
    end) spans of ``formatted``, in code points, that the template marks for
    learning.  Turns come in order of turn, then role and text; null turns
    first.  A null role or text is empty.  Null conv_ids are one conversation.
    A conversation is one string, so one task holds it whole, but no more than
    a batch of them.
    """
    functions = {"escape": escape, "escape_role": escape_role}
    templates.compile_template(template, functions)  # errors show before the job runs

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = templates.compile_template(template, functions)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [render(turns=turns) for turns in part.column("turns").to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([text for text, _ in found], pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["conv_id", "formatted", "learned"],
                )

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(rows, f"conv_id {kind}, formatted string, learned array<struct<start:int,end:int>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and hashes.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    ``turns_sha256`` covers role, line end, text, line end of every turn; the
    loss columns cover the learned texts, one after the other."""
    from hashlib import sha256

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned"))):
                turns = read_back(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                found.append((conv_id, len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), *(pa.array(column) for column in list(zip(*found))[1:])],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
                )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(rows, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
