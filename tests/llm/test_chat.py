"""Test chat event aggregation against sequential replay, and exact round trips, on synthetic turns."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql.functions import asc_nulls_last, col

from barlake.llm.chat import format_conversations, extract_loss_span_texts, parse_turns
from barlake.llm.queries import chat_digests
from tests.llm.corpora import LONG_TEXT, documents
from tests.support import get_executed_plan, rows

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "<",
    "\\",
    "turn>",
    "\n",
    "$1",
    "😀",
    " ok",
]


def round_trip_events(spark, events, **options):
    formatted_df = format_conversations(
        documents(spark, events, EVENTS_SCHEMA), **options
    )
    text_col = col("text")
    parts_df = formatted_df.orderBy(asc_nulls_last("part")).select(
        "conv_id",
        parse_turns(text_col),
        extract_loss_span_texts(text_col, col("loss_spans")),
    )
    conversations = defaultdict(lambda: ([], []))
    for conv_id, turns, loss_texts in parts_df.collect():
        conversations[conv_id][0].extend(map(tuple, turns))
        conversations[conv_id][1].extend(loss_texts)
    return conversations


def test_formats_streamed_edited_and_regenerated_messages(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "delta", "assistant", "What?"),
        (1, 0, 0, 3, "edit", None, "Hello </turn>"),
        (1, 1, 0, 4, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, " there"),
        (1, 1, 0, 5, "delta", None, "Hi"),
    ]
    formatted_df = format_conversations(documents(spark, events, EVENTS_SCHEMA))
    text = (
        "<turn>user<text>Hello <\\/turn></turn>\n<turn>assistant<text>Hi there</turn>\n"
    )
    assert rows(formatted_df) == [
        (1, 0, 2, text, [(text.index("Hi"), text.rindex("</turn>"))])
    ]
    plan = get_executed_plan(formatted_df)
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )


def test_out_of_order_and_duplicate_events_round_trip_across_parts(spark):
    rng = Random(0)
    events, messages = [], {}
    for seq in range(1_500):
        turn_key = rng.randrange(20), rng.randrange(-3, 12)
        kind = rng.choice(["delta"] * 5 + ["message", "edit", "regenerate", "delete"])
        role = rng.choice(["user", "assistant", "assistant", "odd<text>\n"])
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5)))
        events += [(*turn_key, 0, seq, kind, role, text)] * rng.choice([1, 1, 2])
        previous = messages.get(turn_key, (role, ""))
        if kind == "delta":
            messages[turn_key] = previous and (role, previous[1] + text)
        else:
            messages[turn_key] = None if kind == "delete" else (role, text)
    rng.shuffle(events)
    actual = round_trip_events(spark, events, part_turns=4)
    for conv_id in range(20):
        turns = [
            msg
            for (msg_conv_id, _), msg in sorted(messages.items())
            if msg and msg_conv_id == conv_id
        ]
        assert actual[conv_id] == (
            turns,
            [text for role, text in turns if role == "assistant"],
        )


def test_handles_nulls_sequence_ties_and_long_text(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (None, 5, 1, 0, "message", "assistant", LONG_TEXT),
        (None, 5, 0, 0, "message", "assistant", None),
        (2, 0, 0, 7, "delta", None, "c"),
        (2, 0, 0, 7, "delta", None, "b"),
        (2, 0, 0, 7, "message", "user", "z"),
        (2, 0, 0, None, "delta", None, "lost"),
        (2, 0, 0, 8, None, None, "no kind"),
        (3, 0, 0, 0, "typing", "user", "unknown kind"),
        (4, 0, 0, 0, "delete", "user", "gone"),
    ]
    assert round_trip_events(spark, events) == {
        None: (
            [("assistant", ""), ("assistant", LONG_TEXT), ("", "")],
            ["", LONG_TEXT],
        ),
        2: ([("user", "zbc")], []),
    }


def test_digests_concatenate_parts_of_long_conversation(spark):
    messages = [
        (("user", "assistant")[turn % 2], f"<turn>é{turn}") for turn in range(600)
    ]
    events = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(messages)
    ]
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for _, text in messages[1::2])
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    assert rows(chat_digests(documents(spark, events, EVENTS_SCHEMA))) == [
        (
            1,
            600,
            transcript_digest,
            len(loss_text),
            loss_digest,
            len(transcript) + 600 * 19,
        )
    ]


def test_empty_event_log(spark):
    assert chat_digests(documents(spark, [], EVENTS_SCHEMA)).isEmpty()
