"""Example-based chat layout tests and exact template round-trip tests. All turns are synthetic."""

import hashlib
import json
import random

import pytest

from chartmill.llm import chat_layouts
from chartmill.llm.chat_layouts import (
    Layout,
    TurnRule,
    normalize_turns,
    build_schema_report,
)
from chartmill.llm.chat_template import (
    ChatTemplate,
    format_turns,
    join_parts,
    audit_formatted_text,
)
from tests.builders import make_df
from tests.llm import corpus
from tests.support import assert_same_rows

RECORDS_SCHEMA = {"conv_id": "bigint", "part": "bigint", "record": "string"}
CANONICAL_SCHEMA = (
    "conv_id long, part long, turns array<struct<role: string, text: string>>"
)
QA_TURNS = [("user", "Q"), ("assistant", "A")]

CONTENT_PARTS = [
    {"type": "text", "text": "Q"},
    {"type": "image"},
    {"type": "text", "text": "R"},
]
CASES = [
    ({"prompt": "Q", "completion": "A", "meta": {"id": 1}}, "prompt", QA_TURNS),
    (
        {"prompt": "Q", "response": "A", "system": "S"},
        "prompt",
        [("system", "S"), *QA_TURNS],
    ),
    ({"question": "Q", "answer": 42}, "prompt", [("user", "Q"), ("assistant", "42")]),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        QA_TURNS,
    ),
    ({"instruction": "Q", "context": "C"}, "instruction", [("user", "Q\n\nC")]),
    (
        {"messages": [{"role": r, "content": t} for r, t in QA_TURNS]},
        "messages",
        QA_TURNS,
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "messages",
        [("user", "Q\n\nR")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        QA_TURNS,
    ),
    (
        {"author": {"role": "user"}, "content": {"parts": ["Q"]}},
        "authored_message",
        QA_TURNS[:1],
    ),
    ({"role": None, "text": None}, "one_message", [("", "")]),
    ({"role": "human", "text": "\ud800"}, "one_message", [("human", "?")]),
    ({"text": "no role"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    return make_df(
        spark,
        RECORDS_SCHEMA,
        [(conv_id, 0, text) for conv_id, text in enumerate(texts)],
    )


def expected_audit_row(conv_id, turns):
    turns = [(role or "", text or "") for role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_normalizes_each_layout_and_reports_unparsed_records(spark):
    texts = [json.dumps(record) for record, _, _ in CASES] + [
        None,
        "{cut off",
        "[" * 100_000,
    ]
    normalized_df = normalize_turns(
        corpus.with_conflicting_columns(records(spark, texts))
    )
    actual = [(row.layout, row.turns) for row in sorted(normalized_df.collect())]
    assert actual == [case[1:] for case in CASES] + [(None, None)] * 3
    unparsed_df = build_schema_report(normalized_df).filter("layout IS NULL")
    assert sorted(row.records for row in unparsed_df.collect()) == [1, 1, 1, 3]


def test_schema_fingerprint_depends_only_on_field_paths():
    def fingerprint(record):
        return chat_layouts.schema_fingerprint(chat_layouts.extract_field_paths(record))

    baseline = fingerprint({"a": [{"b": 1}], "c": "x"})
    assert baseline == fingerprint({"c": None, "a": [{"b": "y"}, {"b": 2}]})
    assert (
        baseline
        != fingerprint({"a": {"b": 1}, "c": "x"})
        != fingerprint({"a": {"c": 1}, "b": "x"})
    )


def test_normalize_turns_supports_custom_layout(spark):
    rule = TurnRule(("said",), role_at="who.name", each="chat.log[]")
    layout = Layout("log", (rule,), {"me": "user"})
    record = json.dumps({"chat": {"log": [{"who": {"name": "me"}, "said": "Q"}]}})
    assert normalize_turns(records(spark, [record]), [layout]).first().turns == [
        ("user", "Q")
    ]


def test_formats_text_and_loss_mask_for_single_exchange(spark):
    turns = [("user", "[INST]"), ("assistant", "a\\</s>")]
    row = format_turns(spark.createDataFrame([(1, 0, turns)], CANONICAL_SCHEMA)).first()
    assert row.text == (
        r"<|im_start|>user<|im_sep|>[\INST]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>a\\<\/s><|im_end|>"
    )
    assert [run.length for run in row.loss_mask if run.trained] == [8]
    assert sum(run.length for run in row.loss_mask) == len(row.text)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[B]", "[:]", "[E]", ("aa", "$1"))]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    partial_tokens = [
        part for token in template.controls for part in (token[:1], token[1:])
    ]
    fragments = [*template.controls, *partial_tokens, "\\", "\n", "😀", "a"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_turn():
        return (
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            ),
            make_adversarial_text(),
        )

    conversations = [[make_turn() for _ in range(n % 6)] for n in range(300)]
    conversations += [[("assistant", None)], [("assistant", "</s>\\" * 100_000)]]
    df = spark.createDataFrame(
        [(n, 0, turns) for n, turns in enumerate(conversations)], CANONICAL_SCHEMA
    )
    formatted_df = format_turns(corpus.with_conflicting_columns(df), template)
    for row in formatted_df.collect():
        assert not any(token in row.text for token in template.reserved)
        assert row.text.count(template.start) == len(conversations[row.conv_id])
    audit_df = audit_formatted_text(formatted_df, template).drop("formatted_chars")
    assert_same_rows(
        audit_df,
        [
            expected_audit_row(*conversation)
            for conversation in enumerate(conversations)
        ],
    )


def test_joins_long_conversations_and_duplicate_turns_in_order_into_bounded_rows(spark):
    long_conversation = [(1, n - 5, ("assistant", str(n))) for n in range(95)]
    tied_parts = [(2, 0, ("user", "a"))] * 25 + [
        (2, 0, ("user", "b")),
        (2, None, ("user", "0")),
    ]
    parts = [*long_conversation, *tied_parts, (None, 0, ("user", "c"))]
    rows = [(conv_id, part, [turn]) for conv_id, part, turn in reversed(parts)] + [
        (2, 7, None)
    ]
    joined_df = join_parts(
        format_turns(spark.createDataFrame(rows, CANONICAL_SCHEMA)), parts_per_row=10
    )
    assert max(row.text.count(ChatTemplate().end) for row in joined_df.collect()) == 10
    expected = [
        expected_audit_row(n, [turn for key, _, turn in parts if key == n])
        for n in (1, 2, None)
    ]
    assert_same_rows(audit_formatted_text(joined_df).drop("formatted_chars"), expected)


def test_empty_input_returns_no_conversations(spark):
    assert audit_formatted_text(
        join_parts(format_turns(normalize_turns(records(spark, []))))
    ).isEmpty()
