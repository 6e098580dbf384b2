"""Check each pipeline stage against the expected result of applying its operator to that stage's input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.plain import generate_text
from tests.llm.test_packing import expected_pieces, sequence_lengths
from tests.llm.test_toxicity import make_toxic_text
from tests.support.compare import assert_same_rows, collect_rows

TOXIC = [(n, make_toxic_text(n)) for n in range(40)]
CLEAN = [
    *(
        (100 + n, f"{generate_text(n, 60, 300)}\n  second line")
        for n in range(100, 200)
    ),
    *(
        (400 + n, f"{generate_text(400 + n, 50)}\nSubscribe to our newsletter")
        for n in range(4)
    ),
    *((500 + n, f"{generate_text('copied', 900)} {n // 2}") for n in range(4)),
    *(
        (600 + n, f"{generate_text(600 + n, 200)} {generate_text('quoted', 55)}")
        for n in range(2)
    ),
    *[(700, generate_text(700, 80))] * 2,
    (None, generate_text(701, 80)),
    (800, None),
    (801, ""),
]
COLUMNS = ["doc_id", "text", "n_chars", "n_lines", "carried"]


def write_tables(data_dir, documents: list[tuple]) -> str:
    schema = pa.schema(
        zip(COLUMNS, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])
    )
    rows = [
        dict(zip(COLUMNS, (doc_id, text, len(text or ""), "own", None)))
        for doc_id, text in documents
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "documents.parquet")
    labelled_ids = pa.array([doc_id for doc_id, _ in documents[5:140]], pa.int64())
    labels = pa.array(
        [int(doc_id < 100) for doc_id in labelled_ids.to_pylist()], pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": labelled_ids, "toxic": labels}), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, pa.Table]:
    data_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(
        spark, write_tables(data_dir, TOXIC + CLEAN), str(data_dir / "out")
    )
    return {
        name: pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    }


def texts(table: pa.Table) -> list[tuple]:
    return collect_rows(table.select(["doc_id", "text"]))


def test_toxicity_filter_drops_only_toxic_documents(outputs):
    assert_same_rows(texts(outputs["toxicity"]), CLEAN)


def test_line_dedup_removes_common_lines(outputs):
    expected = plain.remove_common_lines(texts(outputs["toxicity"]))
    assert_same_rows(texts(outputs["line_dedup"]), [row[:2] for row in expected])
    assert sum(n_dropped for *_, n_dropped in expected) == 3


def test_simhash_dedup_keeps_one_document_per_group(outputs):
    before = texts(outputs["line_dedup"])
    after = texts(outputs["simhash_dedup"])
    assert_same_rows(
        after,
        {
            row
            for row, (doc_id, _, group) in zip(before, plain.simhash_groups(before))
            if doc_id == group
        },
    )
    assert len(before) - len(after) == 5


def test_substring_dedup_removes_repeated_passages(outputs):
    expected = plain.remove_repeated_substrings(texts(outputs["simhash_dedup"]), 35)
    assert_same_rows(texts(outputs["substring_dedup"]), [row[:2] for row in expected])
    assert sum(n_removed for *_, n_removed in expected) == 110


def test_packing_includes_all_remaining_documents(outputs, tokenizer_dir):
    pieces = expected_pieces(tokenizer_dir, texts(outputs["substring_dedup"]), 4096)
    assert_same_rows(
        collect_rows(
            outputs["packing"].select(
                ["doc_id", "start", "length", "doc_tokens", "ids"]
            )
        ),
        pieces,
    )
    assert (
        max(
            sequence_lengths(
                collect_rows(
                    outputs["packing"].select(["sequence_id", "offset", "length"])
                )
            )
        )
        <= 4096
    )


def test_extra_columns_pass_through_and_n_chars_is_recomputed(outputs):
    assert all(
        outputs[name].column_names == COLUMNS for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for _, text, *extra_values in collect_rows(outputs["substring_dedup"]):
        assert extra_values == [None if text is None else len(text), "own", None]


def test_empty_corpus(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_tables(tmp_path, []))) == []
