"""Rebuild conversations from an event log, and render them as training text with a loss mask.

An event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a ``seq`` that orders
the log, a ``kind``, a ``role`` and a ``text``. The kinds are:

``message``, ``edit``, ``regenerate``
    Reset the message text to the event's text. ``regenerate`` is usually followed by deltas.
``delta``
    Append the event's text.
``delete``
    Delete the message, unless a later event resets its text.

Each turn is rendered in ChatML: ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
newline. To prevent turn injection, ``<|`` in the text is escaped as ``<\\|``, and sequences that
already look escaped gain another backslash. All other text is unchanged. Roles are URL-encoded.

Conversations are split into *parts* with a bounded number of turns, so that a very long one is
spread across tasks and rows. Concatenating a conversation's parts in order gives its full text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from hourcast.llm.frames import find_hot_keys, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256
TRAINED_ROLE = "assistant"

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_MESSAGE_KEY_COLUMNS = ("conv_id", "part", "turn", "message_id")
_RENDERED_TURN_PATTERN = r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"


def format_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Apply :func:`fold_events` and then :func:`render_turns`, shuffling the text only once."""
    return _render_parts(_aggregate_events(events, turns_per_part))


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, with its ``conv_id`` and ``turn``.

    Events may arrive out of order, and redelivered events are deduplicated. Events with the same
    ``seq`` are ordered resets first, then by kind and text; a null ``seq`` sorts first. The role is
    the latest non-null role from any event. Null text is treated as empty, and null is a valid id.
    Events with a null or unknown kind are ignored.
    """
    return _aggregate_events(events, turns_per_part).drop("part")


def render_turns(
    messages: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``text`` per ``part``.

    ``loss_spans`` holds the ``start`` and ``end`` of each assistant text, as code point offsets
    within the part. Every row becomes a turn, including duplicates. Null turns sort first, and ties
    are broken by role and text. A null role or text is treated as empty.
    """
    turns_df = messages.select(
        "conv_id", _part_index(turns_per_part), "turn", "role", "text"
    )
    return _render_parts(turns_df)


def parse_turns(text: Column) -> Column:
    """Parse rendered text into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = unescape(substr(turn, length(role) + 2))
        return struct(url_decode(role).alias("role"), body.alias("text"))

    return transform(
        regexp_extract_all(text, lit(_RENDERED_TURN_PATTERN), 1), parse_turn
    )


def masked_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    """Escape every sequence that could start a control token."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore the original text; the inverse of :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _part_index(turns_per_part: int) -> Column:
    return expr(f"greatest(turn, 0) DIV {turns_per_part}").alias("part")


def _aggregate_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    valid_df = events.filter(col("kind").isin("delta", *_RESET_EVENT_TYPES)).select(
        "conv_id",
        _part_index(turns_per_part),
        "turn",
        "message_id",
        "seq",
        (col("kind") == "delta").alias("appends"),
        "kind",
        "role",
        text_or_empty().alias("text"),
    )
    sort_columns = "seq", "appends", "kind", "text"
    latest_first_window = Window.partitionBy(*_MESSAGE_KEY_COLUMNS).orderBy(
        *map(desc, sort_columns)
    )
    later_events_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    partitioned_df = _prefilter_superseded_events(valid_df).repartition(
        "conv_id", "part"
    )
    flagged_df = partitioned_df.withColumn(
        "live", count_if(~col("appends")).over(later_events_window) == 0
    )

    live_events = sort_array(collect_set(when(col("live"), struct(*sort_columns))))
    messages = flagged_df.groupBy(*_MESSAGE_KEY_COLUMNS).agg(
        _last_role()["role"].alias("role"),
        array_join(live_events["text"], "").alias("text"),
        bool_or(col("live") & (col("kind") == "delete")).alias("withdrawn"),
    )
    return messages.filter(~col("withdrawn")).drop("withdrawn")


def _last_role() -> Column:
    return F.max(when(isnotnull("role"), struct("seq", "role")))


def _prefilter_superseded_events(events: DataFrame) -> DataFrame:
    """Drop superseded events of hot keys before the shuffle, to limit skew from repeated edits."""
    keyed_df = events.withColumn("message", struct(*_MESSAGE_KEY_COLUMNS))
    message_stats_df = keyed_df.groupBy("message").agg(
        count("*").alias("events"),
        F.max(when(~col("appends"), col("seq"))).alias("last_restart"),
        _last_role()["role"].alias("last_role"),
    )
    return (
        keyed_df.join(find_hot_keys(message_stats_df, "events"), "message", "left")
        .filter(isnull("last_restart") | (col("seq") >= col("last_restart")))
        .withColumn("role", coalesce("last_role", "role"))
        .select(*events.columns)
    )


def _render_parts(messages: DataFrame) -> DataFrame:
    role = coalesce("role", lit(""))
    turn_struct = struct("turn", role.alias("role"), text_or_empty().alias("text"))
    sorted_turns = sort_array(collect_list(turn_struct))
    parts_df = messages.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    closing = TURN_END + "\n"

    def format_turn(turn: Column) -> Column:
        opening = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        is_trained_role = turn["role"] == TRAINED_ROLE
        body = escape(turn["text"])
        return struct(
            opening.alias("opening"),
            body.alias("body"),
            is_trained_role.alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["opening"])
        end = start + length(turn["body"])
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct((end + len(closing)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    rendered = transform(
        "turns", lambda t: concat(t["opening"], t["body"], lit(closing))
    )
    return parts_df.withColumn("turns", transform("turns", format_turn)).select(
        "conv_id",
        "part",
        array_join(rendered, "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias("loss_spans"),
    )
