"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)
from tillhouse.llm.chat import ChatTemplate, format_conversations, audit_conversations
from tillhouse.operators.frames import create_small_dataframe

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate("<|start|>", "<|body|>", "<|end|>")


def digests(turns):
    turns = [(role or "", text or "") for role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


def test_content_is_minimally_escaped(spark):
    texts = [r"C:\dir # é: <b>", r"a\b </turn> ### c", r"\### d"]
    turns_df = create_small_dataframe(
        spark,
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)],
        CONVERSATION_SCHEMA,
    )
    parts_df = format_conversations(turns_df)
    assert (
        "Python" not in get_executed_plan(parts_df)
        and get_executed_plan(parts_df.drop("is_whole")).count("Exchange") == 1
    )
    part, escaped = parts_df.first(), [
        r"C:\dir # é: <b>",
        r"a\b <\/turn> #\## c",
        r"\\#\## d",
    ]
    assert part.formatted == "".join(
        f"### assistant: {text}</turn>\n" for text in escaped
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == escaped
    assert (part.n_turns, part.n_escaped, part.round_trip) == (3, 2, True)


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *"\\\\#/|: \n$🙂<>",
        "user",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["assistant", "user", generate_text()]), generate_text())
            for _ in range(7)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    parts_df = format_conversations(
        create_small_dataframe(spark, rng.sample(rows, len(rows)), CONVERSATION_SCHEMA),
        template,
        turns_per_part=3,
    )
    parts = parts_df.collect()
    assert all(
        part.round_trip and part.formatted.count(template.closing) == part.n_turns <= 3
        for part in parts
    )
    audits = collect_by_id(audit_conversations(parts_df, template))
    assert [audits[conv_id][1:5] for conv_id in range(300)] == list(
        map(digests, conversations)
    )
    assert sum(row.formatted_chars for row in audits.values()) == sum(
        len(part.formatted) for part in parts
    )


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    edge_cases = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS, "\\</turn>" * 50_000 + prose(1, 100_000)]
    ]
    tied_turns = [
        (None, None, "first"),
        (-1, "user", "x"),
        (5, "assistant", "b"),
        (5, "assistant", "b"),
        (5, "user", "a"),
    ]
    rows = [
        *((1, turn, *message) for turn, message in enumerate(edge_cases)),
        *((None, *row) for row in reversed(tied_turns)),
    ]
    turns_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, CONVERSATION_SCHEMA),
        "part",
        "source",
        "formatted",
    )
    audits = collect_by_id(audit_conversations(format_conversations(turns_df)))
    assert {key: row[1:5] for key, row in audits.items()} == {
        1: digests(edge_cases),
        None: digests([row[1:] for row in tied_turns]),
    }


def test_whole_and_split_conversations_are_flagged_and_have_equal_digests(spark):
    messages = [("user", "q"), ("assistant", "a </turn>"), ("assistant", None)]
    turn_numbers = {
        1: (0, 1, 2),
        2: (4, 5, 7),
        3: (0, 1, 900),
        4: (None, 0, 1),
        None: (0, 1, 2),
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in turn_numbers.items()
        for turn, message in zip(turns, messages)
    ]
    parts_df = format_conversations(
        create_small_dataframe(spark, rows, CONVERSATION_SCHEMA), turns_per_part=4
    )
    assert collect_by_id(parts_df.filter("is_whole")).keys() == {1, 2}
    audits = collect_by_id(
        audit_conversations(add_conflicting_columns(parts_df, "lines", "masked"))
    )
    assert {key: row[1:5] for key, row in audits.items()} == dict.fromkeys(
        turn_numbers, digests(messages)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(create_small_dataframe(spark, [], CONVERSATION_SCHEMA))
        ).collect()
        == []
    )


def test_template_rejects_unescapable_markers():
    with pytest.raises(ValueError):
        ChatTemplate(separator="\n")
