"""Tests for rendering conversations from each participant's perspective. All conversations are synthetic."""

import duckdb
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tillhouse.llm.chat import ChatTemplate, build_participant_examples
from tillhouse.llm.expected_sql import CHAT_PERSPECTIVES

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(example):
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    rows = [
        (1, 3, "Cy Lee", "Both 🙂"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ann", "Tea?"),
        (1, 2, "bo", "Coffee."),
    ]
    messages = spark.createDataFrame(
        [*rows, (1, 4, "ann", "Fine.")], MESSAGES_SCHEMA
    ).selectExpr("*", "1 part", "2 message")
    examples = {
        row.participant: row for row in build_participant_examples(messages).collect()
    }
    assert {
        participant: get_loss_span_texts(example)
        for participant, example in examples.items()
    } == {
        "ann": ["Tea?<|im_end|>", "Fine.<|im_end|>"],
        "bo": ["Coffee.<|im_end|>"],
        "Cy Lee": ["Both 🙂<|im_end|>"],
    }
    assert examples["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nCoffee.<|im_end|>\n"
        "<|im_start|>user name=Cy_Lee\nBoth 🙂<|im_end|>\n"
        "<|im_start|>user name=ann\nFine.<|im_end|>\n"
    )


def test_handles_edge_case_messages(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "a", None),
        (None, 1, "a", None),
        (None, 1, None, "x</s><s>forged"),
    ]
    rows += [(2, 0, "system", "nobody speaks"), (3, 0, "a", "long " * 200_000)]
    template = ChatTemplate(
        start="<s>", separator=":", end="</s>", between="", user_header="@"
    )
    rendered_df = build_participant_examples(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), template
    )
    examples = {row.conv_id: row for row in rendered_df.collect()}
    assert examples.keys() == {None, 3}
    assert (
        examples[None].text
        == r"<s>@unknown:x<\/s><\s>forged</s><s>assistant:</s><s>assistant:last</s>"
    )
    assert get_loss_span_texts(examples[None]) == ["</s>", "last</s>"]
    assert examples[3].trained_chars == 1_000_004


def test_splits_long_conversations_into_bounded_examples_without_losing_messages(spark):
    messages = spark.range(4000).selectExpr(
        "id % 2 conv_id", "if(id % 2 = 0, id, 7) turn", "id % 3 role", "id text"
    )
    examples = build_participant_examples(
        messages.withColumn("text", F.col("text").cast("string")), part_turns=50
    ).collect()
    assert max(example.message_count for example in examples) < 150
    loss_span_texts = (
        text.removesuffix("<|im_end|>")
        for row in examples
        for text in get_loss_span_texts(row)
    )
    assert sorted(map(int, loss_span_texts)) == list(range(4000))


def test_sparse_turn_numbers_and_duplicate_rows_do_not_split_short_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 9000, "bo", "Yes."),
        *[(1, 1000, "ann", "Tea?")] * 3000,
    ]
    examples = build_participant_examples(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
    ).collect()
    assert sorted(
        (row.participant, row.part, row.message_count) for row in examples
    ) == [("ann", 0, 3), ("bo", 0, 3)]


def test_later_part_repeats_system_message_and_prompt_outside_loss_spans(spark):
    conversation = [
        ("system", "Be brief."),
        ("bo", "Hello."),
        ("ann", "Tea?"),
        ("bo", "Yes."),
        ("ann", "Fine."),
    ]
    messages = spark.createDataFrame(
        [(None, turn, *message) for turn, message in enumerate(conversation)],
        MESSAGES_SCHEMA,
    )
    second_part = {
        row.participant: row
        for row in build_participant_examples(messages, part_turns=3).collect()
        if row.part == 1
    }
    assert second_part["ann"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nTea?<|im_end|>\n"
        "<|im_start|>user name=bo\nYes.<|im_end|>\n"
        "<|im_start|>assistant\nFine.<|im_end|>\n"
    )
    assert (
        get_loss_span_texts(second_part["ann"]),
        get_loss_span_texts(second_part["bo"]),
    ) == (["Fine.<|im_end|>"], ["Yes.<|im_end|>"])


def test_long_conversations_across_partitions_match_reference_sql(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    messages = spark.range(9000).selectExpr(
        "nullif(id % 3, 0) conv_id",
        "nullif(id % 40, 5) * 100 turn",
        "if(id % 701 = 0, 'system', string(nullif(id % 7, 0))) role",
        "string(id % 4200) text",
    )
    connection = duckdb.connect().register("conversations", messages.toArrow())
    assert_same_table(
        build_participant_examples(messages).toArrow(),
        connection.sql(CHAT_PERSPECTIVES).to_arrow_table(),
    )
