"""Convert multi-speaker conversations into one training example per speaker.

Examples use the ChatML format. The target speaker's messages get the assistant role and are
included in the loss mask. Other speakers become named users, and system messages keep their role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyfold.llm.columns import text_or_empty
from tallyfold.operators.joins import join_lookup, broadcast_if_small, join_null_safe
from tallyfold.operators.ranking import with_sorted_row_index
from tallyfold.storage.folders import materialize

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SORT_COLUMNS = ("turn", "speaker", "text")


def _escape_markers(text: Column) -> Column:
    """Escape ChatML markers so that the text cannot inject another message."""
    return replace(text, lit("<|im_"), lit("< |im_"))


def _render_messages(messages: Column, perspective: Column, system: str) -> Column:
    """Render each message as a ``head`` and ``body``, flagging training targets as ``learned``."""

    def render_message(message: Column) -> Column:
        is_target = coalesce(message.speaker == perspective, lit(False))
        name = concat(
            lit("name="), regexp_replace(_escape_markers(message.speaker), r"\s", "_")
        )
        role = when(is_target, "assistant").when(message.speaker == system, "system")
        role = role.otherwise(concat_ws(" ", lit("user"), name))
        return struct(
            concat(lit(MESSAGE_START), role, lit("\n")).alias("head"),
            concat(_escape_markers(message.text), lit(MESSAGE_END)).alias("body"),
            is_target.alias("learned"),
        )

    return transform(messages, render_message)


def _build_loss_mask(rendered: Column) -> Column:
    """Return the spans of the target message bodies within the concatenated text."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + length(message.head)
        end = start + length(message.body)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.learned, appended).otherwise(acc.spans)
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(lit(0).cast("long").alias("length"), empty_spans.alias("spans"))
    return aggregate(rendered, initial, accumulate_spans).spans


def _collect_messages(df: DataFrame, part: Column) -> DataFrame:
    messages = sort_array(collect_list(struct(*SORT_COLUMNS))).alias("messages")
    return df.groupBy("conversation", part.cast("int").alias("part")).agg(messages)


def rotate_perspectives(
    messages: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system: str = "system",
    messages_per_part: int = 512,
) -> DataFrame:
    """Build ChatML training examples, with one row per conversation, participant and part.

    Returns the conversation id, perspective, part, n_messages, text and mask. ``mask`` lists the
    end-exclusive code point spans to train on: the participant's texts and their end markers.
    Conversations longer than ``messages_per_part`` are ordered with a distributed sort and split
    into parts numbered from 0, whose texts concatenate to the full example.

    Messages are ordered by turn, speaker and text, nulls first, and duplicates are kept. Null text
    is treated as empty, and long text is never truncated. A null speaker becomes an unnamed user.
    Messages with a null conversation id form one conversation. A conversation with no participants
    produces one example with a null perspective and an empty mask. Other columns are ignored, and
    empty input produces empty output.
    """
    df = messages.select(
        col(conversation).alias("conversation"),
        col(turn).alias("turn"),
        col(speaker).cast("string").alias("speaker"),
        text_or_empty(col(text)).alias("text"),
    )
    keys = ["conversation"]
    oversized = (
        df.groupBy(*keys).count().filter(col("count") > messages_per_part).drop("count")
    )
    oversized = broadcast_if_small(materialize(oversized, "long-conversations"))
    short_df, long_df = (
        join_null_safe(df, oversized, keys, how) for how in ("anti", "semi")
    )

    speakers = F.filter(array_distinct("messages.speaker"), lambda name: name != system)
    examples = _collect_messages(short_df, lit(0)).withColumn(
        "perspective", explode_outer(speakers)
    )
    if not oversized.isEmpty():
        indexed = with_sorted_row_index(
            long_df, keys, list(map(col, SORT_COLUMNS)), "position"
        )
        participants = indexed.filter(col("speaker") != system)
        participants = participants.select(
            *keys, col("speaker").alias("perspective")
        ).distinct()
        parts = _collect_messages(indexed, floor(col("position") / messages_per_part))
        examples = examples.unionByName(join_lookup(parts, participants, keys))

    lines = transform("rendered", lambda msg: concat(msg.head, msg.body, lit("\n")))
    rendered = _render_messages(col("messages"), col("perspective"), system)
    return examples.withColumn("rendered", rendered).select(
        col("conversation").alias(conversation),
        "perspective",
        "part",
        size("rendered").alias("n_messages"),
        array_join(lines, "").alias("text"),
        _build_loss_mask(col("rendered")).alias("mask"),
    )
