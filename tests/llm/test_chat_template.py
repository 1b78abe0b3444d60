import random

import pytest

from strata.llm import chat_template as chat


def rendered(template, **names):
    return "".join(text for text, _ in chat.compile_template(template)(names, False))


def test_template_language():
    loop = "{% for x in xs %}{{ loop.index }}{{ x.a }}{% if loop.last %}.{% elif x.a == 'q' %}!{% else %},{% endif %}{% endfor %}"
    assert rendered(loop, xs=[{"a": "p"}, {"a": "q"}, {"a": "r"}]) == "1p,2q!3r."
    assert rendered("{{ 'a' + 'b' | upper }}{% if 1 == 2 or not true %}x{% endif %}{{ missing.key }}") == "AB"
    learned = list(chat.compile_template("a{% generation %}b{% endgeneration %}c")({}, False))
    assert learned == [("a", False), ("b", True), ("c", False)]


@pytest.mark.parametrize("bad", ["{{ x.__class__() }}", "{{ open('f') }}", "{% for x %}", "{% if x %}", "{{ [1][0] }}", "{% import os %}"])
def test_nothing_else_can_be_used(bad):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(bad)


def test_escaping_is_reversible():
    pick = random.Random(9)
    for _ in range(5000):
        text = "".join(pick.choices(["<", "s>", "/s>", "[", "INST]", "/INST]", "\\", "a", "</s>"], k=9))
        marked = chat.escape(text)
        assert chat.unescape(marked) == text and not any(c in marked for c in chat.CONTROL)


def test_conversations_read_back_in_parts(spark, monkeypatch):
    # Made-up chat turns; some look like the template's own marks.
    rows = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "[INST] yes"), (1, 2, "assistant", None), (2, None, None, "x"), (2, 1, "user", "long " * 300_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert (got[1].n_turns, got[1].loss_chars) == (3, len("[INST] yes"))
    assert (got[2].n_turns, got[2].loss_chars) == (2, 0)
    assert got[2].formatted_chars > 1_500_000
    assert chat.format_conversations(turns.where("false")).count() == 0
