from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paraloom.llm import queries
from paraloom.llm.byte_bpe import ByteVocabulary, decode, encode, encode_block
from tests.llm.plain import generate_text, stored, table, with_clashing_columns
from tests.support.compare import assert_schema, assert_same_rows, collect_rows

TEXTS = [
    None,
    "",
    "It's I'LL they've 12345 <|endoftext|>  two  spaces \n\n\tand more   ",
    "naïve 中文 \U0001f600\U0001f600 e\u0301 \x00\x1c\x1f \x85\xa0\u2028\u3000 x ½²",
    "aaaaaaa ======== ........",
    "a" * 5001 + " " + "the" * 2000,
    *[generate_text(1, 50_000)] * 2,
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return ByteVocabulary.from_file(tokenizer_dir / queries.BYTE_VOCABULARY_FILE)


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.split_pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary):
    documents_df = with_clashing_columns(table(spark, [(None, text) for text in TEXTS]))
    encoded_df = documents_df.select(
        "text", encode(col("text"), vocabulary).alias("ids")
    )
    reference_encode = build_reference_encoder(vocabulary)
    expected = [
        (text, reference_encode(text or ""), (text or "").encode()) for text in TEXTS
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", decode(col("ids"), vocabulary)), expected
    )


@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    texts=st.lists(st.text("aab ", max_size=40)),
)
@settings(deadline=None, max_examples=300)
def test_encode_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    single_bytes = [bytes([value]) for value in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*single_bytes, *map(str.encode, tokens)])
    }
    vocabulary = ByteVocabulary.from_ranks(ranks)
    expected = list(map(build_reference_encoder(vocabulary), texts))
    assert (
        encode_block(pa.array(texts, pa.string()), vocabulary).to_pylist() == expected
    )


def test_pretokenization_matches_tiktoken_for_recent_unicode_characters(vocabulary):
    # The apostrophe starts a contraction after a letter or number; otherwise it groups with the preceding character.
    code_points = [*range(0x80, 0xD800, 7), *range(0xE000, 0x40000, 7)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert encode_block(pa.array(texts), vocabulary).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_decode_returns_null_for_null_or_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark,
        [([],), ([64],), (None,), ([64, None],), ([-1],), ([60_000],)],
        "ids array<int>",
    )
    assert_same_rows(
        ids_df.select(decode(col("ids"), vocabulary)), [(b"",), (b"a",), *[(None,)] * 4]
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteVocabulary.from_ranks({b"a": 0})


def test_job_matches_reference_on_corpus(spark, corpus_dir, vocabulary):
    result_df = queries.byte_bpe_round_trip(spark, corpus_dir)
    reference_encode = build_reference_encoder(vocabulary)
    assert_schema(
        result_df,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text")
        for ids in [reference_encode(text)]
    ]
    assert_same_rows(result_df, expected)


def test_empty_input(spark, vocabulary):
    assert (
        collect_rows(
            table(spark, []).select(decode(encode(col("text"), vocabulary), vocabulary))
        )
        == []
    )
