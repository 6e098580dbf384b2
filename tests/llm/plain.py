"""Naive reference implementations of the operators, and helpers for building synthetic test data."""

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paraloom.runtime import create_small_dataframe
from tests.support.compare import collect_rows

DOCUMENTS = "doc_id bigint, text string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = [
    "key",
    "carried",
    "row",
    "id",
    "node",
    "rank",
    "runs",
    "lines",
    "vector",
    "position",
    "a.`b",
]
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark, rows: list[tuple], schema: str = DOCUMENTS) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def generate_text(seed: object, word_count: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=word_count)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def find_repeated_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    windows = [
        list(zip(*(words[offset:] for offset in range(window_size))))
        for words in map(split_words, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            start + i
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(window_size)
        }
        for doc_windows in windows
    ]


def remove_repeated_substrings(rows: list[tuple], window_size: int) -> list[tuple]:
    """Remove repeated word windows and their trailing whitespace; return (doc_id, text, n_words, n_removed) rows."""
    results = []
    for (doc_id, text), removed in zip(
        rows, find_repeated_positions([text for _, text in rows], window_size)
    ):
        leading_whitespace, *words = re.split(
            r"(?<![^ \t-\r])(?=[^ \t-\r])", text or ""
        )
        cleaned = leading_whitespace + "".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, text and cleaned, len(words), len(removed)))
    return results


def remove_common_lines(rows: list[tuple]) -> list[tuple]:
    def line_key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    doc_ids = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids[line_key(line)].add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        return (
            len(line_key(line)) < 20
            or len(doc_ids[line_key(line)]) < 3
            or doc_id == max(doc_ids[line_key(line)] - {None})
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def simhash(text: str | None) -> int:
    words = split_words(text and text.translate(_LOWER))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_reachable_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    reachable = (adjacency | np.eye(len(ids), dtype=bool)).astype(np.float32)
    while not np.array_equal(
        reachable, next_reachable := np.sign(reachable @ reachable)
    ):
        reachable = next_reachable
    return [
        min({ids[index] for index in np.flatnonzero(row)} - {None}, default=None)
        for row in reachable
    ]


def hamming_adjacency_matrix(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_reachable_ids(ids, hamming_adjacency_matrix(fingerprints, 3)),
        )
    )
