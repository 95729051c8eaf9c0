"""Test chat formatting. All conversations are synthetic."""

import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT
from tests.shapes import get_query_plan
from tests.tables import collect_rows
from tillwork.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    RoleMarkers,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tillwork.llm.queries import conversation_digests

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def create_turns_df(spark, rows):
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    turns_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return turns_df.withColumns(
        dict.fromkeys(["key", "position", "part", "segments", "valid"], F.lit("clash"))
    )


def test_loss_mask_covers_only_assistant_response(spark):
    formatted_df = format_chats(
        create_turns_df(spark, [(1, 1, "assistant", "Soup."), (1, 0, "user", "Lunch?")])
    )
    chat = formatted_df.first()
    assert chat.text == "[INST]Lunch?[/INST][ANSWER]Soup.</s>" and chat.complete
    assert [segment.text for segment in chat.segments if segment.loss] == ["Soup."]
    assert not re.search("EvalPython|InArrow|InPandas", get_query_plan(formatted_df))


def test_role_sequence_validation_is_consistent_across_parts(spark):
    sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in product(ROLES, repeat=length)
    ]
    rows = [
        (conv_id, turn, ROLES[role], "x")
        for conv_id, seq in enumerate(sequences)
        for turn, role in enumerate(seq)
    ]
    expected = []
    for conv_id, seq in enumerate(sequences):
        valid_length = re.match("s?(ua)*u?", seq).end()
        validation = (
            (True, seq.endswith("a"), None)
            if valid_length == len(seq)
            else (False, False, valid_length)
        )
        expected += [
            (conv_id, part, *validation) for part in range((len(seq) + 1) // 2)
        ]
    formatted_df = format_chats(create_turns_df(spark, rows), turns_per_part=2)
    assert (
        sorted(
            collect_rows(
                formatted_df, "conv_id", "part", "valid", "complete", "first_bad_turn"
            )
        )
        == expected
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    pieces = [
        "</s>",
        "[INST]",
        "[/INST]",
        "[SAYS]",
        "<",
        "/s>",
        "<s>",
        INSTRUCT_TEMPLATE.escape,
        "0;",
        "4;",
        "\n",
        "\U0001f372",
    ]
    texts = ["", LONG_TEXT, *map("".join, product(pieces, repeat=3))]
    chats = [[("user", text), ("assistant", text), (text[:20], text)] for text in texts]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(create_turns_df(spark, rows))
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(F.col("text")),
        extract_loss_text(F.col("segments")),
        "text",
    )
    for conv_id, turns, loss_text, text in parsed_df.collect():
        assert list(map(tuple, turns)) == chats[conv_id] and loss_text == texts[conv_id]
        assert (text.count("[INST]"), text.count("</s>"), text.count("<s>")) == (
            1,
            1,
            0,
        )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
        (None, -1, None, None),
    ]
    parts = format_chats(create_turns_df(spark, rows)).orderBy("part").collect()
    user_prompts = "".join(f"[INST]{text}[/INST]" for text in ("a", "a", "b", "last"))
    assert "".join(part.text for part in parts) == "[ROLE][SAYS][/SAYS]" + user_prompts
    assert {(part.conv_id, part.valid, part.first_bad_turn) for part in parts} == {
        (None, False, -1)
    }
    assert format_chats(create_turns_df(spark, [])).collect() == []


def test_supports_custom_template(spark):
    markers = {
        "bot": RoleMarkers("<bot>", "<end>", loss=True, closing_loss=True),
        "tool": RoleMarkers("<tool>", "<end>"),
    }
    template = ChatTemplate(
        markers,
        {"free": {"bot": "spoke"}, "spoke": {"tool": "free"}},
        final_states=["free"],
    )
    formatted_df = format_chats(
        create_turns_df(spark, [(1, 0, "bot", "Go"), (1, 1, "tool", "<end>")]), template
    )
    assert collect_rows(
        formatted_df.select("complete", extract_loss_text(F.col("segments"), template))
    ) == [(True, "Go<end>")]


@pytest.mark.parametrize(
    "change",
    [{"reserved": ["INST"]}, {"reserved": [">x"]}, {"final_states": ["nowhere"]}],
)
def test_rejects_template_with_ambiguous_markers_or_unknown_state(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)


def test_output_digests_match_input_digests(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(sample / "conversations.parquet").to_pylist()
    ]
    rows += [
        (-1, 0, "user", "</s>[INST]"),
        (-1, 1, "assistant", None),
        (-1, None, None, "x"),
        (-1, 1, "user", "é"),
    ]
    rows += [(-2, turn, ROLES["ua"[turn % 2]], f"turn {turn}") for turn in range(2500)]
    conversations, expected = defaultdict(list), set()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.add((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    assert {
        row[:5] for row in conversation_digests(create_turns_df(spark, rows)).collect()
    } == expected
