"""Jobs with a SQL equivalent return exactly the same rows and column types as the reference query."""

import pytest

from paraloom.operators.topic_reports import sections
from paraloom.plans import (
    features,
    topics,
    topics_sql,
    words,
)
from paraloom.sources.tables import read_table
from tests.support.compare import assert_same_table


@pytest.mark.parametrize("stretch", [1, 3])
def test_sections_span_ordinal_range_boundaries(spark, tables_with, stretch):
    topics = [0, 0, 0, 0, 1, 1, 0, None, None, None, None, 1]
    shares = [
        None if topic is None else [1.0 - topic, float(topic)] for topic in topics
    ]
    tables = tables_with(
        topic_mixes=[(f"s/f/{2 * i + 1}", row) for i, row in enumerate(shares)]
    )
    result = sections(read_table(spark, tables.folder, "topic_mixes"), stretch=stretch)
    assert_same_table(result, tables.sql(topics_sql.SECTIONS))
