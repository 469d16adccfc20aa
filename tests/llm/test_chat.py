"""All chat turns in these tests are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from escheat.llm.chat import (
    RESERVED_TOKENS,
    ChatTemplate,
    filter_current_branch,
    find_split_conversations,
    reconstruct_messages,
    format_chats,
    format_turns,
)
from escheat.llm.queries import chat_digests, conversation_digests
from escheat.llm.queries_sql import CHAT_DIGESTS
from escheat.scratch import materialize
from tests.compare import assert_matches_sql, assert_same_rows, group_rows
from tests.llm.corpus import TURNS_SCHEMA, generate_text, table

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def replay_events(events):
    """Deduplicate the events, apply them in sequence order and return the resulting messages."""
    texts, roles, deleted = {}, {}, set()
    for conv_id, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        key = conv_id, turn
        if kind in (None, "typing"):
            continue
        roles[key] = role or roles.get(key, "")
        texts[key] = (texts.get(key, "") if kind == "delta" else "") + (text or "")
        if kind != "delta":
            deleted = deleted | {key} if kind == "delete" else deleted - {key}
    return [
        (*key, roles[key], text) for key, text in texts.items() if key not in deleted
    ]


def test_formats_streamed_edited_and_regenerated_chat(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "delta", "assistant", "What"),
        (1, 0, 3, "edit", None, "Hé𝒜 </s>"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "[IN"),
        (1, 1, 6, "delta", None, "ST] \\"),
    ]
    formatted = "[INST]user[/INST]Hé𝒜 <\\/s></s>[INST]assistant[/INST][\\INST] \\\\</s>"
    expected = (1, 0, 0, 2, formatted, [(52, 62, 56, 66)])
    assert format_chats(table(spark, events[::-1] * 2, EVENTS_SCHEMA)).collect() == [
        expected
    ]


def test_reconstruct_messages_matches_replay_for_unordered_events(spark):
    rng = random.Random(1)
    kinds = ["delta"] * 6 + ["message", "edit", "regenerate", "delete", "typing", None]
    events = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, -1, *range(6)]),
            seq,
            rng.choice(kinds),
        )
        + (
            rng.choice([None, None, "user", "assistant"]),
            rng.choice([None, "", "a", "b ", "é"]),
        )
        for seq in range(900)
    ]
    events_df = table(
        spark, rng.sample(events + events[::3], 1200), EVENTS_SCHEMA
    ).selectExpr("*", "1 AS part", "2 AS event")
    assert_same_rows(
        reconstruct_messages(events_df, turns_per_part=4).drop("part").collect(),
        replay_events(events),
    )


def test_tied_and_null_sequence_numbers_are_ordered_deterministically(spark):
    events = [
        (1, 0, 5, "delta", None, "c"),
        (1, 0, 5, "delta", None, "b"),
        (1, 0, 5, "edit", None, "a"),
    ]
    events += [(1, 0, None, "message", "user", "old")]
    assert reconstruct_messages(table(spark, events, EVENTS_SCHEMA)).select(
        "role", "text"
    ).collect() == [("user", "abc")]


def test_edit_drops_replies_to_previous_version(spark):
    events = [
        (1, 0, 1, "message", "user", "2 + 2?"),
        (1, 1, 2, "delta", "assistant", "4"),
        (1, 2, 3, "message", "user", "Thanks"),
        (1, 0, 4, "edit", None, "2 + 3?"),
        (1, 1, 5, "delta", "assistant", "5"),
    ]
    [chat] = format_chats(
        filter_current_branch(table(spark, events, EVENTS_SCHEMA))
    ).collect()
    assert chat.formatted == "[INST]user[/INST]2 + 3?</s>[INST]assistant[/INST]5</s>"
    assert filter_current_branch(table(spark, [], EVENTS_SCHEMA)).collect() == []


def test_filter_current_branch_matches_brute_force(spark):
    rng = random.Random(3)
    kinds = ["delta"] * 12 + ["message", "edit", "regenerate", "delete", None]
    events = [
        (
            *(rng.choice([None, *range(-2, n)]) for n in (12, 14, 30)),
            rng.choice(kinds),
            None,
            "text",
            1,
            2,
        )
        for _ in range(700)
    ]
    events += events[::5]
    branch_points = [
        event
        for event in events
        if event[3] in ("edit", "regenerate") and None not in event[1:3]
    ]

    def is_superseded(conv_id, turn, seq):
        earlier_turns = (
            point
            for point in branch_points
            if point[0] == conv_id and turn is not None and point[1] < turn
        )
        return any(seq is None or seq < point[2] for point in earlier_turns)

    expected = [event for event in events if not is_superseded(*event[:3])]
    assert 0.2 < len(expected) / len(events) < 0.8
    assert_same_rows(
        filter_current_branch(
            table(spark, events, f"{EVENTS_SCHEMA}, part int, own int"), 4
        ).collect(),
        expected,
    )


def test_message_key_separates_messages_within_a_turn(spark):
    events = [
        (1, 0, 1, "delta", "tool", "ra", "weather"),
        (1, 0, 2, "delta", "tool", "no", None),
        (1, 0, 3, "delta", None, "in", "weather"),
        (1, 0, 4, "delta", None, "on", None),
        (1, 0, 5, "message", "tool", "rain", "weather again"),
    ]
    [chat] = format_chats(
        table(spark, events, f"{EVENTS_SCHEMA}, call string"), message_key="call"
    ).collect()
    assert chat.formatted == "".join(
        f"[INST]tool[/INST]{text}</s>" for text in ("noon", "rain", "rain")
    )


def test_digests_cover_full_conversations_regardless_of_splitting(spark):
    turns = {1: [0, 1], 2: range(-3, 600), 3: [5, None], 4: [None], None: [255, 256]}
    chats = {
        conv_id: [
            (turn, ("user", "assistant")[n % 2], f"é{n} </s>")
            for n, turn in enumerate(turn_ids)
        ]
        for conv_id, turn_ids in turns.items()
    }
    events = [
        (conv_id, turn, 0, "message", role, text)
        for conv_id, messages in chats.items()
        for turn, role, text in messages
    ]
    expected = []
    for conv_id, messages in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in messages)
        assistant_text = "".join(
            text for _, role, text in messages if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(assistant_text), digests[1])
        )

    events_df = table(spark, events, EVENTS_SCHEMA)
    assert {row.conv_id for row in find_split_conversations(events_df).collect()} == {
        2,
        3,
        None,
    }
    assert_same_rows(
        conversation_digests(events_df).drop("formatted_chars").collect(), expected
    )
    assert conversation_digests(table(spark, [], EVENTS_SCHEMA)).collect() == []


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML_TEMPLATE])
def test_text_round_trips_and_reserved_tokens_are_escaped(spark, template):
    rng = random.Random(2)
    fragments = [
        *RESERVED_TOKENS,
        CHATML_TEMPLATE.role_end,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "𝒜",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "", "[/INST]</s>"]
    chats = {
        n: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(1 + n % 6)
        ]
        for n in range(150)
    }
    chats[150] = [("assistant", generate_text(1, 200_000))]
    events = [
        (n, turn, 0, "message", *message)
        for n, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    formatted = F.col("formatted")
    result_df = format_chats(table(spark, events, EVENTS_SCHEMA), template).select(
        "conv_id",
        formatted,
        template.turns(formatted),
        template.trained_texts(formatted, F.col("loss_spans")),
    )
    markers = (template.turn_start, template.role_end, template.turn_end)
    for conv_id, text, turns, trained_texts in result_df.collect():
        assert turns == chats[conv_id]
        assert trained_texts == [
            content for role, content in chats.pop(conv_id) if role == "assistant"
        ]
        assert all(
            text.count(token) == len(turns) * (token in markers)
            for token in RESERVED_TOKENS
        )
    assert not chats


def test_large_conversation_is_split_losslessly_across_partitions(spark, many_tasks):
    events_df = spark.range(3000).selectExpr(
        "0 conv_id",
        "id turn",
        "id seq",
        "'message' kind",
        "'user' role",
        "string(id) text",
    )
    parts = sorted(
        format_chats(events_df, turns_per_part=100)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert "".join(row.formatted for row in parts) == "".join(
        f"[INST]user[/INST]{n}</s>" for n in range(3000)
    )
    assert len({row.task for row in parts}) > 4


@pytest.mark.parametrize("turn", ["NULL", "7"])
def test_skewed_turn_key_is_split_losslessly_across_partitions(spark, many_tasks, turn):
    message_exprs = "'assistant' role", "string(id % 2500) text"
    turns_df = spark.range(3001).selectExpr(
        "int(id = 3000) conv_id", f"int({turn}) turn", *message_exprs, "id piece"
    )
    events_df = turns_df.selectExpr("*", "0 seq", "'delta' kind")
    expected = "".join(
        f"[INST]assistant[/INST]{text}</s>"
        for text in sorted(str(n % 2500) for n in range(3000))
    )
    for chats_df in (
        format_turns(turns_df, turns_per_part=100),
        format_chats(events_df, turns_per_part=100, message_key="piece"),
    ):
        *skewed_parts, other_chat = sorted(
            chats_df.withColumn("task", F.spark_partition_id()).collect()
        )
        assert (
            "".join(row.formatted for row in skewed_parts) == expected
            and other_chat.n_turns == 1
        )
        assert {row.n_turns for row in skewed_parts} == {100} and len(
            {row.task for row in skewed_parts}
        ) > 4


def test_code_point_and_byte_spans_cover_same_text(spark):
    turns = [
        (1, n, ("user", "assistant")[n % 3 > 0], "é𝒜x"[: n % 4] * n) for n in range(12)
    ]
    [chat] = format_turns(
        table(spark, turns, TURNS_SCHEMA), ChatTemplate("⟦a", "⟦b", "⟦c")
    ).collect()
    expected = [text for _, _, role, text in turns if role == "assistant"]
    assert [
        chat.formatted[span.start : span.end] for span in chat.loss_spans
    ] == expected
    assert [
        chat.formatted.encode()[span.start_byte : span.end_byte].decode()
        for span in chat.loss_spans
    ] == expected


def test_chat_digests_query_matches_sql_and_reference(spark, corpus):
    expected = []
    turns = spark.read.parquet(f"{corpus}/conversations.parquet").collect()
    for conv_id, conv_turns in group_rows(turns, lambda row: row.conv_id).items():
        messages = sorted(
            (row.turn is None, row.turn, row.role or "", row.text or "")
            for row in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in messages)
        assistant_text = "".join(
            text for *_, role, text in messages if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1])
        )
    assert_same_rows(
        [
            row[:5]
            for row in assert_matches_sql(
                chat_digests(spark, corpus), corpus, CHAT_DIGESTS
            )
        ],
        expected,
    )


def test_empty_log_returns_no_rows_and_plan_has_one_shuffle(spark, capsys):
    formatted = format_chats(materialize(table(spark, [], EVENTS_SCHEMA)))
    formatted.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert formatted.collect() == []


@pytest.mark.parametrize(
    "markers",
    [
        ("<", "[b]", "[c]"),
        ("[a]", "[a]", "[c]"),
        ("##", "[b]", "[c]"),
        ("\\a", "[b]", "[c]"),
    ],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
