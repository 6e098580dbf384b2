"""Row-wise Python code materializes only one slice of a batch as Python objects, regardless of batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paraloom.functions import charsets, text_nodes
from paraloom.models.blocks import Block
from paraloom.models.term_vectors import find_term_indices
from paraloom.operators.segmenter import Segmenter
from paraloom.runtime import create_small_dataframe

MAX_PEAK_BYTES = 4_000_000


def measure_peak_memory(func, *columns):
    func(*(column[:1] for column in columns))
    tracemalloc.start()
    try:
        return func(*columns), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_texts_are_segmented_in_slices(spark, monkeypatch):
    captured_funcs = []
    original_arrow_udf = arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured_funcs.append(func)
        or original_arrow_udf(func, return_type),
    )
    segmenter = Segmenter(
        create_small_dataframe(
            spark, [("中文", 1.0, False)], "word string, cost double, stop boolean"
        )
    )
    segmenter.cut(create_small_dataframe(spark, [], "body string"), "body")
    segmented, peak_bytes = measure_peak_memory(
        *captured_funcs,
        pa.array([f"{i} " + "中文" * 100 for i in range(1500)] + [None]),
    )
    assert segmented.field("words").to_pylist() == [
        [str(i)] + ["中文"] * 100 for i in range(1500)
    ] + [[]]
    assert peak_bytes < MAX_PEAK_BYTES


def test_files_are_decoded_in_slices():
    texts = [f"{i}" + "中文" * 1000 for i in range(1500)] + ["文" * 100_000]
    files = pa.array([text.encode("GBK") for text in texts] + [None])
    decoded, peak_bytes = measure_peak_memory(
        charsets._decode_with_replacement.func, files, pa.array(["GBK"] * len(files))
    )
    assert decoded.to_pylist() == [*texts, None]
    assert peak_bytes < MAX_PEAK_BYTES


def test_text_nodes_are_extracted_in_slices():
    texts = [f"{i}" + "中文" * 1000 for i in range(1000)]
    nodes, peak_bytes = measure_peak_memory(
        text_nodes.text_nodes.func,
        pa.array([f"<p>{text}</p>" for text in texts] + [None]),
    )
    assert nodes.to_pylist() == [[text] for text in texts] + [[]]
    assert peak_bytes < MAX_PEAK_BYTES


def test_term_lookup_does_not_hash_entire_vocabulary():
    vocabulary = pa.array(map(str, range(500_000)))
    query_terms = pa.array(["499999", "unknown", "0", "499999"])
    pool = pa.default_memory_pool()
    baseline_bytes = pool.total_bytes_allocated()
    assert find_term_indices(query_terms, vocabulary).tolist() == [
        499_999,
        -1,
        0,
        499_999,
    ]
    assert pool.total_bytes_allocated() - baseline_bytes < MAX_PEAK_BYTES
    assert find_term_indices(query_terms, vocabulary[:0]).tolist() == [-1] * 4
    assert find_term_indices(query_terms[:0], vocabulary).tolist() == []


def test_entry_products_are_computed_in_slices():
    rows, columns = np.divmod(np.arange(501 * 200), 200)
    block = Block(
        pa.array([{"id": i} for i in range(501)]),
        pa.array(range(200)),
        rows,
        columns,
        np.ones(len(rows)),
    )
    paragraph_vectors = np.arange(5010.0).reshape(501, 10)
    term_vectors = np.arange(2000.0).reshape(200, 10)
    tracemalloc.start()
    try:
        products = block.entry_products(paragraph_vectors, term_vectors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(products, (paragraph_vectors @ term_vectors.T).ravel())
    assert peak_bytes < MAX_PEAK_BYTES
