"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from paraloom.llm import queries
from paraloom.llm.chat_format import ChatTemplate, format_conversations
from tests.llm.plain import stored, table, with_clashing_columns
from tests.support.compare import assert_schema, assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(turns: list[tuple]) -> list[tuple]:
    rows = []
    for conv_id, conv_turns in groupby(sorted(turns), lambda turn: turn[0]):
        messages = [(role, text) for *_, role, text in conv_turns]
        lines = "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        loss_text = "".join(text for role, text in messages if role == "assistant")
        rows.append(
            (
                conv_id,
                len(messages),
                sha256(lines).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    return rows


def test_template_layout_escaping_and_loss_mask(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 7, "assistant", "</s>\\"),
        (1, 2, "user", "é"),
        *[(2, 0, "assistant", None)] * 2,
        (2, 0, None, "tie"),
        (None, 0, "user", "a"),
        (None, 1, "user", "b"),
    ]
    result_df = format_conversations(
        with_clashing_columns(table(spark, turns, TURNS_SCHEMA)).withColumn(
            "learned", lit(0)
        )
    )
    expected = [
        (
            1,
            r"[INST]user[/INST]é</s>[INST]assistant[/INST]<\/s>\\</s>[INST]user[/INST]last</s>",
            [(45, 7)],
        ),
        (
            2,
            "[INST][/INST]tie</s>" + "[INST]assistant[/INST]</s>" * 2,
            [(42, 0), (68, 0)],
        ),
        (None, "[INST]user[/INST]a</s>", []),
        (None, "[INST]user[/INST]b</s>", []),
    ]
    assert_same_rows(
        result_df.collect(),
        [(conv_id, 0, 1, text, spans) for conv_id, text, spans in expected],
    )


def test_long_conversation_is_split_across_partitions(spark, nothing_is_small):
    turns = [
        (0, n // 500, "assistant" if n % 2 else "user", f"é</s>{n % 7}")
        for n in range(2010)
    ]
    turns += [(1, n, "assistant", "one part") for n in range(50)] + [
        (2, n, "user", "two parts") for n in range(51)
    ]
    parts_df = format_conversations(table(spark, turns, TURNS_SCHEMA), part_turns=50)
    rows = sorted(
        collect_rows(
            parts_df.filter("conv_id = 0").select(
                "part", "parts", "formatted", spark_partition_id()
            )
        )
    )
    part_indices, part_counts, texts, partition_ids = zip(*rows)
    assert (
        part_indices == tuple(range(41))
        and set(part_counts) == {41}
        and len(set(partition_ids)) > 1
    )
    unsplit_df = format_conversations(
        table(spark, turns, TURNS_SCHEMA), part_turns=len(turns)
    ).filter("conv_id = 0")
    assert "".join(texts) == unsplit_df.first().formatted
    report_df = queries.chat_round_trip(
        table(spark, turns, TURNS_SCHEMA), part_turns=50
    )
    assert_same_rows(report_df.drop("formatted_chars"), expected_digests(turns))


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|turn|>", "<|says|>", "<|end|>\n", ("§$",))],
)
def test_escaping_prevents_turn_injection(spark, nothing_is_small, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"\\<>/s[]|$\n\0é\U0001f600",
        "INST]",
        "</",
        "\\\\",
        "\\E",
    ]

    def make_adversarial_text(length: int) -> str:
        return "".join(rng.choices(fragments, k=length))

    roles = ["user", "assistant", "assistant", make_adversarial_text(3)]
    turns = [
        (n % 40, n, rng.choice(roles), make_adversarial_text(n % 9)) for n in range(400)
    ]
    turns.append((0, 400, "assistant", make_adversarial_text(50_000)))
    report_df = queries.chat_round_trip(table(spark, turns, TURNS_SCHEMA), template)
    assert_same_rows(report_df.drop("formatted_chars"), expected_digests(turns))


def test_template_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(after_text="##")


def test_job_matches_reference_on_corpus(spark, corpus_dir):
    report_df = queries.chat_round_trip(
        queries.read_table(spark, corpus_dir, "conversations")
    )
    assert_schema(
        report_df,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint",
    )
    turns = stored(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    assert_same_rows(report_df.drop("formatted_chars"), expected_digests(turns))


def test_empty_input(spark):
    assert collect_rows(queries.chat_round_trip(table(spark, [], TURNS_SCHEMA))) == []
