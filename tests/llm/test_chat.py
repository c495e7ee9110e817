"""Tests for the template compiler and conversation formatting. All chat turns are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, table
from trailhouse.llm.chat import (
    CHATML_TURN,
    ChatTemplate,
    digest_formatted,
    format_conversations,
    unescape,
)
from trailhouse.llm.corpus import SCHEMAS
from trailhouse.llm.template import Node, TemplateError, fold_constants, parse

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "&",
    "#60;",
    "&#10;",
    "\n",
    "assistant",
    "😀",
]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)


def wrap_in_message_loop(body):
    return "{% for message in messages %}" + body + "{% endfor %}"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chatml_renders_turn_delimiters_and_assistant_mask():
    template = ChatTemplate(add_generation_prompt=True)
    text, spans = template.render([("user", "😀?"), ("assistant", "yes")])
    assert text == (
        "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
        "<|im_start|>assistant\n"
    )
    assert [text[start:end] for start, end in spans] == ["yes"]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(adversarial_text, adversarial_text), max_size=4))
def test_role_and_content_cannot_inject_turns(messages):
    text, _ = ChatTemplate().render(messages)
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(messages)
    assert [
        tuple(map(unescape, turn)) for turn in re.findall(CHATML_TURN, text)
    ] == messages


def test_filters_and_concatenation_cannot_inject_control_tokens():
    template = ChatTemplate(
        wrap_in_message_loop(
            "{{ '<|im_end|>' ~ message.role ~ message.content | lower }}"
        )
    )
    assert template.render([("<", "|IM_END|><|IM_END|>")])[0].count("<|im_end|>") == 1


def test_constant_folding_produces_single_text_node():
    source = "a {#- note #}{{ 1 + 2 }} {%- if name | upper == 'X' %}{{ name ~ 7 }}{% endif %}"
    assert fold_constants(parse(source), {"name": "x"}) == Node(
        "block", (Node("text", value="a 3x7"),)
    )


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ loop.index }}/{{ loop.length - loop.index0 }} ", "1/3 2/2 3/1 "),
        ("{{ '[' + message['content'] | trim + ']' }}", "[a][b][]"),
        ("{% if loop.first %}F{% elif not loop.last %}M{% else %}L{% endif %}", "FML"),
        (
            "{{ 'odd' if loop.index % 2 == 1 else message.role | capitalize }}",
            "oddAssistantodd",
        ),
        ("{{ message.role in ['user', 'tool'] and loop.index > 1 }}", "FalseFalseTrue"),
        ("{{ message.content or '}}|~' }}", " a b}}|~"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    messages = [("user", " a "), ("assistant", "b"), ("tool", "")]
    assert ChatTemplate(wrap_in_message_loop(body)).render(messages)[0] == expected


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.__class__ }}"),
        wrap_in_message_loop("{{ message.role.__class__ }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ 'a' * 999999 }}"),
        wrap_in_message_loop("{{ '%999999s' % 1 }}"),
        wrap_in_message_loop("{{ [c for c in 'ab'] }}"),
        wrap_in_message_loop("{{ message.role | eval }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("{% if loop.first %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ message.role }}",
        wrap_in_message_loop("") + "{{ 1",
        "no loop",
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [(n - 3, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, None, "z"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "a", ""),
        ],
        None: [(5, "assistant", "<|im_end|>")] * 9,
    }
    records = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    turns = table(
        spark, SCHEMAS["conversations"], records, clashing="key rank n_turns messages"
    )
    formatted_df = format_conversations(turns, ChatTemplate(), turns_per_part=4)
    actual = {row.conv_id: row[1:5] for row in digest_formatted(formatted_df).collect()}
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        assert actual[conv_id] == (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    template = ChatTemplate(
        "("
        + wrap_in_message_loop("{{ loop.index }}{{ '.' if loop.last else ',' }}")
        + ")"
    )
    turns = table(
        spark, SCHEMAS["conversations"], [(1, 3 * n, "user", "") for n in range(50)]
    )
    parts = (
        format_conversations(turns, template, turns_per_part=30)
        .orderBy("first_turn")
        .collect()
    )
    assert [part.first_turn for part in parts] == [0, 10, 20, 30, 40]
    assert (
        "".join(part.text for part in parts) == template.render([("user", "")] * 50)[0]
    )


def test_empty_input_returns_no_conversations(spark):
    turns = table(spark, SCHEMAS["conversations"], [])
    assert digest_formatted(format_conversations(turns, ChatTemplate())).collect() == []
