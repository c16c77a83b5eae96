"""Rebuild conversations from event logs and render them for training, without Python UDFs.

A message is rendered as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text
contains one of these three markers, it is escaped with a backslash after the ``<``. An already
escaped marker gets one more backslash, so escaping is reversible. All other text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_position,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from barlake.functions.columns import integer_divide

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"

_EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")
_PART_KEY = ("conv_id", "part")


def format_conversations(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 256,
) -> DataFrame:
    """Render each conversation's final state as ``(conv_id, part, n_turns, text, loss_spans)``.

    An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``.
    The first three identify a message and its position. Its events are applied in ``seq`` order:

    - ``message``, ``edit`` and ``regenerate`` replace the text and restore a deleted message;
    - ``delta`` appends to the text;
    - ``delete`` removes the message, along with any deltas that follow.

    The last non-null role is used. ``loss_spans`` holds the ``(start, end)`` offsets of each text
    from ``trained_roles``, in code points, zero-based and end-exclusive. The log is shuffled once,
    by conversation and part. A conversation longer than ``part_turns`` turns is split across tasks
    and rows; concatenate them in ``part`` order, nulls last, to reassemble it.

    A null text or role is treated as empty. Null conversation and message IDs are valid keys. A
    null turn sorts last and a null ``seq`` first. Ties on ``seq`` are broken by kind (message,
    regenerate, edit, delta, delete), then by text. Events are deduplicated, and those with a null
    or unknown kind are skipped. A conversation with no messages produces no row. Other columns are
    ignored.
    """
    event_log = (
        events.filter(col("kind").isin(*_EVENT_KINDS))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumn("part", integer_divide(col("turn"), part_turns))
        .repartition(*_PART_KEY)
    )
    return _render_conversations(_replay_message_events(event_log), trained_roles)


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into an array of unescaped ``(role, text)`` structs."""

    def parse_turn(rendered: Column) -> Column:
        role = substr(substring_index(rendered, _TEXT, 1), lit(len(_OPEN) + 1))
        content = substring_index(rendered, _TEXT, -1)
        return struct(_unescape(role).alias("role"), _unescape(content).alias("text"))

    return transform(array_remove(split(text, _CLOSE), ""), parse_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""
    return transform(
        loss_spans,
        lambda span: _unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _MARKER_SUFFIX_PATTERN, r"<\\$1")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_SUFFIX_PATTERN, "<$1")


def _replay_message_events(event_log: DataFrame) -> DataFrame:
    """Return each message's final role and text, replaying text from the last non-delta event."""
    precedence = array_position(lit(list(_EVENT_KINDS)), col("kind"))
    event = struct("seq", precedence.alias("precedence"), "text", "role", "kind")
    histories = event_log.groupBy(*_PART_KEY, "turn", "message_id").agg(
        sort_array(collect_set(event)).alias("events")
    )
    reset_indices = transform("events", lambda e, i: when(e["kind"] != "delta", i + 1))
    active_events = F.slice(
        "events", coalesce(array_max(reset_indices), lit(1)), size("events")
    )
    role = try_element_at(array_compact("events.role"), lit(-1))
    return (
        histories.withColumn("live", active_events)
        .filter(col("live")[0]["kind"] != "delete")
        .select(
            *(*_PART_KEY, "turn", "message_id"),
            coalesce(role, lit("")).alias("role"),
            array_join("live.text", "").alias("text"),
        )
    )


def _render_conversations(
    messages: DataFrame, trained_roles: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*_PART_KEY).orderBy(
        asc_nulls_last("turn"), "message_id"
    )
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    fragments = lit(_OPEN), _escape(col("role")), lit(_TEXT), col("text"), lit(_CLOSE)
    with_offsets = (
        messages.withColumn("text", _escape(col("text")))
        .withColumn("rendered", concat(*fragments))
        .withColumn("end", F.sum(length("rendered")).over(cumulative) - len(_CLOSE))
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    turns = sort_array(collect_list(struct("end", "rendered")))
    is_trained_role = col("role").isin(list(trained_roles))
    return with_offsets.groupBy(*_PART_KEY).agg(
        count("*").alias("n_turns"),
        array_join(turns["rendered"], "").alias("text"),
        sort_array(collect_list(when(is_trained_role, span))).alias("loss_spans"),
    )
