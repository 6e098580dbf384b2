import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from paraloom.llm import queries
from paraloom.llm.toxicity import train_toxicity_model
from tests.llm.plain import generate_text, stored, table, with_clashing_columns
from tests.support.compare import assert_schema, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Insults made up for the test.
INSULTS = ["grubnock", "snivelwort", "muckbrain"]


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 30, 300)} {INSULTS[seed % 3]}! {generate_text(-seed, 30, 300)}"


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = table(spark, list(enumerate(texts))).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(collect_rows(scored_df))]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(n)
                if n % 5 == 0
                else f"{generate_text(n, 60, 300)} brain grub"
            ),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    rows += [
        (1000 + n, f"a harmless phrase {make_toxic_text(5)} {n}") for n in range(40)
    ]
    labels += [(1000 + n, 1) for n in range(40)]
    rows += [(None, "no id"), (2000, None), (2001, ""), (2002, "no label"), rows[0]]
    labels += [(None, 1), (2000, 0), (2001, 0), (2002, None), (2003, 1), (0, 0)]
    return train_toxicity_model(
        *map(
            with_clashing_columns,
            (table(spark, rows), table(spark, labels, LABELS_SCHEMA)),
        )
    )


def test_detects_insult_at_any_position(spark, model):
    long_text = generate_text("long", 50_000, 300)
    texts = [
        make_toxic_text(7001),
        "MUCKBRAIN.",
        f"{long_text} you snivelwort, you grubnock",
    ]
    assert min(score_texts(spark, model, texts)) > 0.5


def test_surrounding_clean_text_does_not_lower_toxicity_score(spark, model):
    passage = make_toxic_text(1)
    filler = generate_text(2, 20_000, 300)
    passage_score, padded_score = score_texts(
        spark, model, [passage, f"{filler} {passage} {filler}"]
    )
    assert padded_score >= passage_score > 0.5


def test_clean_texts_score_low_despite_word_overlap_with_toxic_duplicates(spark, model):
    texts = [
        None,
        "",
        " .",
        "x" * 1000,
        "中文",
        "a harmless phrase",
        "grub brain",
        generate_text("long", 50_000, 300),
    ]
    scores = score_texts(spark, model, texts)
    assert scores[0] == scores[1] and 0 <= min(scores) and max(scores) < 0.3


def test_empty_training_set_yields_low_default_score(spark):
    untrained_model = train_toxicity_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_texts(
        spark, untrained_model, [None, make_toxic_text(1)]
    ) == pytest.approx([0.1, 0.1])
    assert score_texts(spark, untrained_model, []) == []


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    result_df = queries.toxicity_scores(spark, data_dir)
    assert_schema(
        result_df, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = result_df.collect()
    labels = dict(stored(data_dir, "labels", "doc_id", "toxic"))
    assert sorted((row.doc_id,) for row in rows) == sorted(
        stored(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array(eval_pairs).T
    assert y_true @ y_pred >= 0.85 * max(y_true.sum(), y_pred.sum())
