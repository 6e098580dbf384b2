"""Tests for word segmentation and lexicon maintenance jobs."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise
from os.path import commonprefix

from paraloom.plans import search, words
from tests.support import plain_text
from tests.support.compare import (
    assert_schema,
    assert_same_rows,
    collect_rows,
    read_output_lines,
)
from tests.support.plain_models import hash_bucket


def read_bodies(tables) -> dict[str, str | None]:
    return dict(tables.rows("plain_texts", "file_path", "body"))


def test_segment_smart(spark, tables):
    result = words.segment_smart(spark, tables.folder)
    assert_schema(result, "file_path string, words array<string>, stopped bigint")
    expected = []
    for path, body in read_bodies(tables).items():
        filtered_words = tables.dictionary.words(body)
        expected.append(
            (
                path,
                filtered_words,
                len(tables.dictionary.all_words(body)) - len(filtered_words),
            )
        )
    assert_same_rows(result, expected)


def test_segment_fine(spark, tables):
    result = words.segment_fine(spark, tables.folder)
    assert_schema(result, "file_path string, words array<string>")
    bodies = read_bodies(tables)
    assert_same_rows(
        result,
        [
            (path, tables.dictionary.words(body, "fine"))
            for path, body in bodies.items()
        ],
    )


def test_keyword_terms(spark, tables):
    result = words.keyword_terms(spark, tables.folder)
    assert_schema(result, "word string, repeats bigint, bucket bigint, df bigint")
    keyword_counts = Counter(
        tables.dictionary.words("\n".join(tables.column("keyword_lines", "line_text")))
    )
    doc_freq = Counter(
        word for paragraph in tables.archive.values() for word in set(paragraph)
    )
    assert_same_rows(
        result,
        [
            (word, count, hash_bucket(word), doc_freq[word])
            for word, count in keyword_counts.items()
            if doc_freq[word]
        ],
    )


def bounded_edit_distance(left: str, right: str) -> int:
    """Return the exact edit distance if it is 0 or 1, and a value greater than 1 otherwise."""
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return max(len(left), len(right))


def test_spelling_suggestions_match_brute_force_search(spark, tables):
    doc_freq = Counter(
        word for paragraph in tables.archive.values() for word in set(paragraph)
    )
    requests = dict(tables.rows("search_requests", "request_id", "terms"))
    oov_counts = Counter(
        term
        for terms in requests.values()
        for term in set(terms or [])
        if term and term not in doc_freq
    )
    expected = []
    for term, request_count in oov_counts.items():
        ranked = sorted(
            (
                bounded_edit_distance(plain_text.normalize_text(term), word),
                -doc_freq[word],
                word,
            )
            for word in doc_freq
        )
        suggestions = [
            (word, distance, doc_freq[word])
            for distance, _, word in ranked[:3]
            if distance <= 1
        ]
        expected += [
            (term, request_count, *row, rank)
            for rank, row in enumerate(suggestions, start=1)
        ]
    assert expected
    assert_same_rows(search.search_spelling(spark, tables.folder), expected)


def test_lexicon_candidates_are_counted_and_written(spark, tables, tmp_path):
    known_words = tables.dictionary.entries | tables.dictionary.stop_words
    occurrences = defaultdict(list)
    for path, site, body in tables.rows("plain_texts"):
        for run in (
            run for kind, run in plain_text.split_character_runs(body) if kind == "han"
        ):
            for is_known, group in groupby(
                tables.dictionary.smart(run), known_words.__contains__
            ):
                if not is_known and len(candidate := "".join(group)) > 1:
                    occurrences[candidate].append((path, site))
    expected = [
        (
            candidate,
            len(locations),
            len(set(locations)),
            len({site for _, site in locations}),
        )
        for candidate, locations in occurrences.items()
        if len(set(locations)) > 1
    ]
    result = words.lexicon_candidates(spark, tables.folder, str(tmp_path))
    assert_schema(
        result, "candidate string, occurrences bigint, files bigint, sites bigint"
    )
    assert_same_rows(result, expected)
    assert sorted(read_output_lines(tmp_path / "lexicon-candidates")) == sorted(
        row[0] for row in expected
    )


def test_disambiguation_prefers_likely_segmentations_and_merges_quantities(
    spark, tables_with
):
    segmentations = {
        "研究生命的起源": ["研究", "生命", "起源"],
        "研究生的研究": ["研究生", "研究"],
        "三十五个研究生，2024年，１２公里": ["三十五个", "研究生", "2024年", "12公里"],
        "三 个": ["三", "个"],
        None: [],
    }
    tables = tables_with(
        plain_texts=[(str(body), "a", body) for body in segmentations],
        lexicon=[("研究",), ("研究生",), ("生命",), ("起源",), ("公里",)],
    )
    result = words.segment_disambiguated(spark, tables.folder).select(
        "file_path", "words"
    )
    assert_same_rows(
        result, [(str(body), tokens) for body, tokens in segmentations.items()]
    )


def test_learned_segmentation_preserves_characters_in_order(spark, tables):
    tokens_by_path = dict(collect_rows(words.segment_learned(spark, tables.folder)))
    expected = {
        path: "".join(run for _, run in plain_text.split_character_runs(body))
        for path, body in read_bodies(tables).items()
    }
    assert {
        path: "".join(tokens) for path, tokens in tokens_by_path.items()
    } == expected


def test_learned_segmentation_recovers_synthetic_vocabulary(
    spark, tables_with, tmp_path
):
    rng = random.Random(3)
    alphabet = [chr(0x4E00 + i) for i in range(300)]
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 2, 2, 3, 4])))
        for _ in range(200)
    ]
    ground_truth = {
        f"a/{i}": rng.choices(vocabulary, [1 / (rank + 5) for rank in range(200)], k=40)
        for i in range(200)
    }
    tables = tables_with(
        plain_texts=[
            (path, "a", "".join(tokens)) for path, tokens in ground_truth.items()
        ]
    )

    def get_spans(docs: dict[str, list[str]]) -> set[tuple]:
        return {
            (path, span)
            for path, tokens in docs.items()
            for span in pairwise(accumulate(map(len, ["", *tokens])))
        }

    predicted = get_spans(
        dict(collect_rows(words.segment_learned(spark, tables.folder, str(tmp_path))))
    )
    expected = get_spans(ground_truth)
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.9
    assert len(
        set(read_output_lines(tmp_path / "learned-lexicon")) & set(vocabulary)
    ) > 0.9 * len(set(vocabulary))
