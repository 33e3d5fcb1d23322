"""Render a multi-party dialogue once from each participant's perspective, using only built-in Spark functions.

In each rendering one participant is the assistant, the others are named users, and only the assistant's turns
are included in the loss mask. A dialogue with k participants therefore yields k training examples in ChatML format::

    <|im_start|>user name=ana
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    length,
    lit,
    md5,
    regexp_replace,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    zip_with,
)

from clickmill.functions.arrays import bind_once, prefix_scan
from clickmill.llm.rows import expand_struct, sanitize_text
from clickmill.operators.lookups import attach_lookup, null_safe_join
from clickmill.operators.ordering import with_position, with_running_totals
from clickmill.session import materialized

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "speaker", "digest")


def rotate_perspectives(
    turns_df: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    max_turns: int = 256,
) -> DataFrame:
    """Return one training example per conversation, participant and part.

    Every speaker except ``system`` is a participant. Conversations longer than ``max_turns`` turns are split into
    parts so that no task has to hold one in full. Each part is a standalone example: it starts with the latest
    preceding system turn and is rendered for each participant who speaks in it. Every participant turn is therefore
    trained on exactly once, with its system prompt, regardless of how the conversation is split. The output columns
    are ``conversation``, ``perspective``, ``part`` (zero-based), and:

    - ``messages``: the turns as ``(role, name, content)``. The loss mask is ``role = 'assistant'``.
    - ``text``: the rendered ChatML. Names are URL-encoded and the pipes of any turn marker in the content are
      replaced with underscores, so that a speaker cannot inject a turn.
    - ``loss_spans``: the ``(start, end)`` code point offsets of each assistant turn's content and end marker.

    Rows are deduplicated on the four input columns. Ties on turn number are broken by speaker, then by the MD5 of
    the text, and null turn numbers sort last. A null speaker becomes ``unknown``, a null text becomes an empty
    string, and all rows with a null conversation ID form one conversation.
    Conversations without participants and empty inputs produce no rows. Texts are never truncated. Other
    columns are ignored.
    """
    normalized_df = turns_df.select(
        struct(col(conversation).alias("id")).alias("dialogue"),
        col(order).isNull().alias("is_unnumbered"),
        col(order).alias("turn"),
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        md5(sanitize_text(col(text))).alias("digest"),
        regexp_replace(
            sanitize_text(col(text)), r"<\|(im_start|im_end)\|>", "<_$1_>"
        ).alias("content"),
    )
    # Number the turns without their content. Only turns after the first part need a lookup to find their part.
    join_keys = ["dialogue", *_TURN_SORT_COLUMNS]
    numbered_df = with_position(
        normalized_df.select(*join_keys).distinct(), _TURN_SORT_COLUMNS, ["dialogue"]
    )
    turn_index_df = materialized(
        numbered_df.select(
            *join_keys, "position", floor(col("position") / max_turns).alias("part")
        )
    )
    part_turns_df = attach_lookup(
        normalized_df,
        turn_index_df.where(col("part") > 0).drop("position"),
        join_keys,
        ["digest"],
    )
    prompts_df = normalized_df.where(col("speaker") == SYSTEM_SPEAKER).distinct()
    parts_df = (
        part_turns_df.unionByName(
            null_safe_join(
                prompts_df,
                _get_active_system_prompts(turn_index_df, max_turns),
                join_keys,
                "inner",
            )
        )
        .groupBy("dialogue", coalesce("part", lit(0)).alias("part"))
        .agg(
            sort_array(collect_set(struct(*_TURN_SORT_COLUMNS, "content"))).alias(
                "turns"
            )
        )
    )
    participants = explode(
        array_remove(array_distinct("turns.speaker"), SYSTEM_SPEAKER)
    )
    messages = transform("turns", lambda turn: _build_message(turn, col("perspective")))
    return parts_df.withColumn("perspective", participants).select(
        col("dialogue.id").alias(conversation),
        "perspective",
        "part",
        expand_struct(bind_once(messages, _render_messages)),
    )


def _get_active_system_prompts(turn_index_df: DataFrame, max_turns: int) -> DataFrame:
    """Find the latest system turn before each ``part`` but the first, by joining on a running count of system turns."""
    is_prompt = col("speaker") == SYSTEM_SPEAKER
    is_part_start = (col("position") % max_turns == 0) & (col("part") > 0)
    boundaries_df = turn_index_df.where(is_prompt | is_part_start)
    counts_df = with_running_totals(
        boundaries_df, {"prompts": is_prompt.cast("int")}, ["position"], ["dialogue"]
    )
    prompts_df = counts_df.where(is_prompt).select(
        "dialogue", *_TURN_SORT_COLUMNS, (col("prompts_before") + 1).alias("prompt_no")
    )
    part_starts_df = counts_df.where(is_part_start).select(
        "dialogue", "part", col("prompts_before").alias("prompt_no")
    )
    return part_starts_df.join(prompts_df, ["dialogue", "prompt_no"]).drop("prompt_no")


def _build_message(turn: Column, perspective: Column) -> Column:
    role = (
        when(turn.speaker == SYSTEM_SPEAKER, "system")
        .when(turn.speaker == perspective, "assistant")
        .otherwise("user")
    )
    name = when(role == "user", turn.speaker)
    return struct(role.alias("role"), name.alias("name"), turn.content.alias("content"))


def _render_messages(messages: Column) -> Column:
    def render_block(message: Column) -> Column:
        header = concat_ws(" name=", message["role"], url_encode(message["name"]))
        return concat(
            lit(TURN_START), header, lit("\n"), message["content"], lit(f"{TURN_END}\n")
        )

    def get_loss_span(message: Column, block_end: Column) -> Column:
        end = block_end - 1
        start = end - len(TURN_END) - length(message["content"])
        return when(
            message["role"] == "assistant",
            struct(start.alias("start"), end.alias("end")),
        )

    def build_example(blocks: Column) -> Column:
        block_ends = prefix_scan(
            transform(blocks, lambda block: length(block).cast("long")), operator.add
        )
        spans = array_compact(zip_with(messages, block_ends, get_loss_span))
        return struct(
            messages.alias("messages"),
            array_join(blocks, "").alias("text"),
            spans.alias("loss_spans"),
        )

    return bind_once(transform(messages, render_block), build_example)
