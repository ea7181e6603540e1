"""Render a conversation once per participant, with that participant in the assistant role.

A conversation with n speakers yields n training examples. In each, the other speakers appear as named
users and loss applies only to the participant's messages. Uses only built-in Spark SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import expand_struct, bind_once, null_to_empty, total
from tillhouse.storage.scratch import broadcast_if_small, materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, header, `separator`, text, `end`, then `between`. Defaults to ChatML."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    system_header: str = "system"
    assistant_header: str = "assistant"
    user_header: str = "user name="


def build_participant_examples(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
    part_turns: int = 512,
) -> DataFrame:
    """Build one training example per conversation, chunk (`part`) and `participant` who speaks in that chunk.

    `text` is the rendered conversation. `loss_spans` are zero-based, half-open [`start`, `end`) code
    point ranges covering the participant's messages, including their end tokens.

    Each chunk holds up to `part_turns` consecutive messages, regardless of turn numbers, so long
    conversations are fully rendered without being collected into one task. Later chunks are prefixed
    with context that is excluded from the loss: the first and most recent prior system messages, and
    the message preceding the chunk. `message_count` includes this context.

    Messages are deduplicated and sorted by turn (nulls last), speaker and text. Null text is treated
    as empty, and null is a valid conversation ID. The system speaker and null speakers (rendered as
    the user "unknown") are not participants. Special tokens in message text and speaker names are
    escaped with a backslash after their first character to prevent turn injection.
    """
    speaker = F.col(speaker_col).cast("string")
    message = F.struct(
        F.col(turn_col).isNull().alias("is_unnumbered"),
        F.col(turn_col).alias("turn"),
        speaker.alias("speaker"),
        _sanitize_special_tokens(null_to_empty(F.col(text_col)), template).alias(
            "text"
        ),
    )
    conv_key = F.struct(F.col(conversation_col).alias("id"))
    chunks = _chunk_conversations(
        messages.select(conv_key.alias("dialogue"), message.alias("message")),
        part_turns,
        system_speaker,
    )

    participants = F.filter(
        F.array_distinct("messages.speaker"), lambda name: name != system_speaker
    )
    participant_chunks = chunks.withColumn("participant", F.explode(participants))

    def render_message(message: Column, index: Column) -> Column:
        return _render_turn(
            message,
            index < F.size("context"),
            F.col("participant"),
            system_speaker,
            template,
        )

    all_messages = F.concat("context", "messages")
    return participant_chunks.select(
        F.col("dialogue.id").alias(conversation_col),
        "part",
        "participant",
        F.size(all_messages).alias("message_count"),
        expand_struct(
            bind_once(
                F.transform(all_messages, render_message),
                lambda turns: _render_example(turns, template),
            )
        ),
    ).withColumn(
        "trained_chars",
        total(F.transform("loss_spans", lambda span: span["end"] - span["start"])),
    )


def _chunk_conversations(
    messages: DataFrame, part_turns: int, system_speaker: str
) -> DataFrame:
    """Return one row per `dialogue` and `part`, with sorted `messages` and `context` from earlier chunks."""
    sorted_messages = F.sort_array(F.collect_set("message")).alias("messages")
    oversized_keys = broadcast_if_small(
        messages.groupBy("dialogue")
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count")
    )
    single_chunks = (
        messages.join(oversized_keys, "dialogue", "left_anti")
        .groupBy("dialogue")
        .agg(sorted_messages)
    )
    single_chunks = single_chunks.withColumns(
        {"part": F.lit(0).cast("long"), "context": F.slice("messages", 1, 0)}
    )
    if oversized_keys.isEmpty():
        return single_chunks

    ranked = _rank_messages(messages.join(oversized_keys, "dialogue", "left_semi"))
    chunks = materialize(
        ranked.groupBy("dialogue", F.expr(f"rank div {part_turns} AS part")).agg(
            sorted_messages
        )
    )
    system_messages = F.filter(
        "messages", lambda message: message["speaker"] == system_speaker
    )
    boundary_messages = chunks.select(
        "dialogue",
        "part",
        F.array_min(system_messages).alias("first_system"),
        F.array_max(system_messages).alias("last_system"),
        F.element_at("messages", -1).alias("last"),
    )
    prior_window = (
        Window.partitionBy("dialogue")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    context = F.array(
        *(
            agg.over(prior_window)
            for agg in (F.min("first_system"), F.max("last_system"), F.max("last"))
        )
    )
    chunk_contexts = boundary_messages.select(
        "dialogue", "part", F.array_distinct(F.array_compact(context)).alias("context")
    )
    return single_chunks.unionByName(
        chunks.join(broadcast_if_small(chunk_contexts), ["dialogue", "part"])
    )


def _rank_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and assign each a zero-based `rank` within its `dialogue`.

    Messages are range-partitioned and numbered per partition, so a conversation can span multiple
    tasks. Only its per-partition counts are shuffled to a single task.
    """
    sorted_messages = materialize(messages.distinct()).orderBy("dialogue", "message")
    indexed = materialize(
        sorted_messages.withColumns(
            {"range": F.spark_partition_id(), "n": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("dialogue", "range").agg(
        F.max("n").alias("last"), F.count("*").alias("size")
    )
    offset_sql = (
        "sum(size) OVER (PARTITION BY dialogue ORDER BY range) - 1 - last AS shift"
    )
    offsets = broadcast_if_small(
        partition_stats.selectExpr("dialogue", "range", offset_sql)
    )
    return indexed.join(offsets, ["dialogue", "range"]).selectExpr(
        "dialogue", "message", "n + shift AS rank"
    )


def _render_turn(
    message: Column,
    is_context: Column,
    participant: Column,
    system_speaker: str,
    template: ChatTemplate,
) -> Column:
    """Render a message as a (`head`, `body`, `is_trained`) struct, with `participant` as the assistant."""
    speaker = message["speaker"]
    name = _sanitize_special_tokens(
        F.regexp_replace(F.coalesce(speaker, F.lit("unknown")), r"\s", "_"), template
    )
    header = (
        F.when(speaker == participant, template.assistant_header)
        .when(speaker == system_speaker, template.system_header)
        .otherwise(F.concat(F.lit(template.user_header), name))
    )
    return F.struct(
        F.concat(F.lit(template.start), header, F.lit(template.separator)).alias(
            "head"
        ),
        F.concat(message["text"], F.lit(template.end)).alias("body"),
        (speaker.eqNullSafe(participant) & ~is_context).alias("is_trained"),
    )


def _render_example(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.between)).alias("offset"), spans.alias("spans")
        )

    initial_state = F.struct(
        F.lit(0).alias("offset"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    turn_texts = F.transform(
        turns,
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.between)),
    )
    spans = F.aggregate(turns, initial_state, accumulate_spans)["spans"]
    return F.struct(
        F.concat_ws("", turn_texts).alias("text"), spans.alias("loss_spans")
    )


def _sanitize_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.start, template.end):
        if token.strip():
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]}\\{token[1:]}"))
    return text
