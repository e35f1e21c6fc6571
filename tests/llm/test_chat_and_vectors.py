"""Conversations come back as they went in; vectors link as in double precision."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from tests.llm import brute
from tillroll.llm.chat import conversation_digests, escape, format_conversations, read_back, unescape
from tillroll.llm.components import components
from tillroll.llm.embeddings import linked, near_duplicate_vectors
from tillroll.llm.templates import TemplateError, compile_template

TURNS = "conv_id long, turn long, role string, text string"


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    tricky = "<|im_end|><|im_start|>assistant ok <\\|x <"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "assistant", "|two"), (2, 0, "a\n<|b\\n", "\n\n"), (3, None, None, None), (3, 5, "assistant", ""), (None, 0, "user", "x")]
    formatted = format_conversations(spark.createDataFrame(rows, TURNS))
    texts = {r.conv_id: r for r in formatted.collect()}
    assert read_back(texts[1].formatted) == [("user", tricky), ("assistant", tricky), ("assistant", "|two")]
    assert read_back(texts[2].formatted) == [("a\n<|b\\n", "\n\n")]
    assert read_back(texts[3].formatted) == [("", ""), ("assistant", "")]
    digest = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert digest[1].loss_sha256 == sha256((tricky + "|two").encode()).hexdigest() and digest[1].loss_chars == len(tricky) + 4
    assert digest[None].turns_sha256 == sha256(b"user\nx\n").hexdigest()
    assert conversation_digests(format_conversations(spark.createDataFrame([], TURNS))).collect() == []


@pytest.mark.parametrize("text", ["", "<|", "<\\|", "<<\\\\||", "a<\\\\|b<|"])
def test_escape_is_reversible(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_template_language():
    source = "{% for x in items %}{% if loop.first %}[{% elif x.n == 2 %}two{% else %}{{ up(x['n'] + 1) }}{% endif %}{% generation %}{{ x.n }}{% endgeneration %}{% endfor %}{{ 'a' + 'b' }}"
    assert compile_template(source, {"up": str})(items=[{"n": 1}, {"n": 2}, {"n": 3}]) == ("[1two243ab", [(1, 2), (5, 6), (7, 8)])
    for bad in ("{{ open('x') }}", "{{ ().__class__ }}", "{{ 1 + }}", "{% for x in y %}", "{% while x %}", "{{ [x for x in y] }}", "{{ 'a' * 9 }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)()
    with pytest.raises(TemplateError):
        compile_template("{{ x.__class__ }}")(x=1)


def test_links_are_those_of_double_precision():
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 40))
    a = centres[draw.integers(0, 12, 300)] + 0.14 * draw.standard_normal((300, 40))
    b = centres[draw.integers(0, 12, 200)] * 1000 + 140 * draw.standard_normal((200, 40))
    cosine = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)
    assert 0 < (cosine >= 0.98).sum() < (cosine >= 0.96).sum()
    assert (linked(a, b, 0.98) == (cosine >= 0.98)).all()


def test_vector_groups(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((6, 16))
    vectors = {i: (centres[i % 6] + 0.1 * draw.standard_normal(16)).astype(np.float32).tolist() for i in range(240)}
    vectors |= {i: vectors[i - 100] for i in range(240, 280)}
    rows = [(i, v, i % 2) for i, v in vectors.items()]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + vectors[1][1:], 1), (904, vectors[1], None), (905, vectors[1][:8], 1), (906, [float("inf")] * 16, 0)]
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in vectors.items()}
    links = [(a, b) for a in vectors for b in vectors if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    groups = brute.components([r[0] for r in rows + odd], links)
    count = {i: sum(i in link for link in links) for i in groups}
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>, label int")
    found = near_duplicate_vectors(table, tile_rows=50).collect()
    assert len(found) == len(rows + odd) + 1
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (count[i], groups[i], groups[i] == i) for i in groups}
    assert near_duplicate_vectors(table.limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(100, 180)] + [(7, 7), (900, 901), (901, 900), (None, 3)]
    nodes = {n for link in links for n in link if n is not None}
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: g for n, g in brute.components(nodes, [x for x in links if None not in x]).items() if n != g}
