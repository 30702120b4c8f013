"""The template language, its limits, and exact round trips of formatted conversations."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from railyard.llm import chat_templates as c


@given(st.text(alphabet="<s>/t\\ a", max_size=12))
def test_escapes_are_reversible(text):
    hidden = c.escape(text)
    assert c.unescape(hidden) == text
    assert not any(control in hidden for control in c.CONTROLS)


def test_language():
    render = c.compile_template(
        "{# names #}{% set sep = ',' + ' ' %}{% if 1 == 2 %}never{% elif true %}Hi {% endif %}"
        "{%- for m in messages %}{{ m['role'] | upper }}{% if not loop.last %}{{ sep }}{% endif %}"
        "{% generation %}{{ m.text }}{% endgeneration %}{% endfor -%}   .")
    text, learned = render([{"role": "a", "text": "x"}, {"role": "b", "text": None}])
    assert text == "Hi A, xB."
    assert [text[a:b] for a, b in learned] == ["x", ""]


@pytest.mark.parametrize("template", [
    "{{ f() }}", "{{ other }}", "{{ 2 ** 9 }}", "{{ 'a' * 9 }}", "{{ messages.pop() }}", "{{ messages is strange }}", "{% for x in messages %}", "{% endif %}", "{{ 1 + }}",
    "{% include 'x' %}", "{{ 'a' | shell }}", "{{ [x for x in messages] }}", "{{ (lambda: 1) }}"])
def test_refuses_what_the_language_lacks(template):
    with pytest.raises(c.TemplateError):
        c.compile_template(template)


def test_loops_keep_their_own_names():
    render = c.compile_template("{% set n = 'out' %}{% for a in messages %}{% set n = a.text %}{% for b in messages %}{{ loop.index }}"
                                "{% endfor %}{{ loop.index }}/{{ loop.length }}{{ n }} {% endfor %}{{ n }}")
    assert render([{"text": "x"}, {"text": "y"}])[0] == "121/2x 122/2y out"


@pytest.mark.parametrize("expression,shown", [
    ("'a' + ' b ' | trim + 'c'", "abc"), ("' a' | trim | upper", "A"), ("1 ~ 'x' + 'y'", "1xy"), ("7 % 4", "3"),
    ("'yes' if other is defined else 'no'", "no"), ("messages[1:][0].text", "two"), ("messages[0].text[::-1]", " eno "),
    ("messages[0].text.strip()", "one"), ("messages[0].tools is not defined", "True"), ("messages[0].text is string", "True"),
    ("none is none and 3 is odd", "True"), ("'a|~b'", "a|~b"), ("messages[0]['text'].strip().startswith('on')", "True")])
def test_expressions(expression, shown):
    render = c.compile_template("{{ " + expression + " }}")
    assert render([{"text": " one "}, {"text": "two"}])[0] == shown


# Made-up templates in the three common styles, and a made-up chat.
HEADERS = """{{- bos -}}
{%- for m in messages -%}
    {%- set head = '<|head|>' + m['role'] + '<|end|>\n\n' -%}
    {{ head + m['content'] | trim + '<|stop|>' }}
{%- endfor -%}
{%- if add_prompt is defined and add_prompt %}{{ '<|head|>assistant<|end|>\n\n' }}{% endif -%}"""
BRACKETS = """{%- if messages[0]['role'] == 'system' -%}
    {%- set system = messages[0]['content'].strip() ~ '\n' -%}{%- set rest = messages[1:] -%}
{%- else -%}{%- set system = '' -%}{%- set rest = messages -%}{%- endif -%}
{%- for m in rest -%}
    {%- if (m['role'] == 'user') != (loop.index0 % 2 == 0) -%}{{ raise_exception('turns must alternate') }}{%- endif -%}
    {%- if m['role'] == 'user' -%}{{ bos + '[ASK] ' + (system if loop.first else '') + m['content'] + ' [/ASK]' }}
    {%- else -%}{% generation %}{{ ' ' + m['content'] | trim }}{% endgeneration %}{%- endif -%}
{%- endfor -%}"""
COUNTED = """{%- set ns = namespace(asked=0) -%}
{%- for m in messages -%}{%- if m.role == 'user' -%}{%- set ns.asked = ns.asked - -1 -%}{%- endif -%}{%- endfor -%}
{{ ns.asked }} asked"""
CHAT = [{"role": "system", "content": " Be kind. "}, {"role": "user", "content": "Hi"}, {"role": "assistant", "content": " Hello "}]


def test_published_styles():
    values = {"bos": "<B>", "add_prompt": True}
    assert c.compile_template(HEADERS, values=values)(CHAT)[0] == (
        "<B><|head|>system<|end|>\n\nBe kind.<|stop|><|head|>user<|end|>\n\nHi<|stop|><|head|>assistant<|end|>\n\nHello<|stop|>"
        "<|head|>assistant<|end|>\n\n")
    text, learned = c.compile_template(BRACKETS, values=values)(CHAT)
    assert text == "<B>[ASK] Be kind.\nHi [/ASK] Hello" and [text[a:b] for a, b in learned] == [" Hello"]
    with pytest.raises(c.TemplateError, match="alternate"):
        c.compile_template(BRACKETS, values=values)(CHAT[1:2] * 2)
    with pytest.raises(c.TemplateError, match="no namespace"):
        c.compile_template("{% for m in messages %}{% set m.role = 'x' %}{% endfor %}")(CHAT)


def test_namespaces_outlast_loops():
    assert c.compile_template(COUNTED)(CHAT * 2)[0] == "2 asked"


def test_attributes_reach_keys_only():
    with pytest.raises(c.TemplateError):
        c.compile_template("{{ messages.__class__ }}")([])


def test_conversations_round_trip(spark):
    # Made-up turns, some with the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<s>x<t>\\</s>"), (2, 1, "assistant", "second"),
             (2, 0, "system", None), (2, 1, "assistant", "second"), (3, None, None, ""), (None, 0, "user", "no id"),
             (4, 0, "<t>user", "a\nb" * 50_000)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, messages string")
    got = {r.conv_id: r for r in c.summarize(c.format_conversations(table)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {t[0] for t in turns}:
        said = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        learned = "".join(text for _, role, text in said if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(said), digest("".join(f"{r}\n{t}\n" for _, r, t in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
    assert c.summarize(c.format_conversations(table.where("false"))).count() == 0
