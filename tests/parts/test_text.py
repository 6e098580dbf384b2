"""Check splitting and segmentation against reference implementations on random input, and hash bucket stability."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from paraloom.functions import han
from paraloom.functions.terms import hash_bucket
from paraloom.functions.text import split_text
from paraloom.options import STOP_CHARACTERS, SplitRule
from paraloom.runtime import create_small_dataframe
from tests.support import plain_text
from tests.support.compare import collect_rows


@pytest.mark.parametrize("stop_characters", ["", STOP_CHARACTERS, "]^\\-\U00020000"])
def test_split_text_matches_reference(spark, stop_characters):
    rng, widths = random.Random(5), (1, 2, 3, 20)
    texts = [
        "".join(rng.choices("aaab中\U00020000 。\n\t!]^\\-\xa0", k=rng.randrange(70)))
        for _ in range(300)
    ]
    chunks_df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select(
        *(
            split_text(col("text"), SplitRule(width, stop_characters)).alias(
                f"by_{width}"
            )
            for width in widths
        )
    )
    expected = [
        tuple(plain_text.split(text, width, stop_characters) for width in widths)
        for text in texts
    ]
    assert collect_rows(chunks_df) == expected


@settings(deadline=None)
@given(
    st.lists(st.text("山水天", min_size=1, max_size=4), max_size=12),
    st.text("山水天地a1_ \u0301", max_size=30),
)
def test_segmentation_matches_reference(entries, text):
    lexicon = han.Lexicon.of((entry, 1.0, False) for entry in entries)
    dictionary = plain_text.Dictionary(entries, [])
    smart_words = han.segment_smart(text, lexicon)
    assert smart_words == dictionary.all_words(text, "smart")
    assert han.fine_words(text, lexicon) == dictionary.all_words(text, "fine")

    def total_cost(words: list[str]) -> float:
        return sum(lexicon.costs.get(word, han.UNKNOWN_COST) for word in words)

    most_likely_words = han.segment_most_likely(text, lexicon)
    assert "".join(most_likely_words) == "".join(smart_words) and total_cost(
        most_likely_words
    ) <= total_cost(smart_words)


def test_hash_buckets_remain_compatible_with_saved_models(spark):
    expected = {"a": 227410, "ab": 202107, "abcd": 58828, "中文": 155485}
    words_df = create_small_dataframe(
        spark, [(word,) for word in expected], "word string"
    )
    assert (
        dict(collect_rows(words_df.select("word", hash_bucket(col("word")))))
        == expected
    )
