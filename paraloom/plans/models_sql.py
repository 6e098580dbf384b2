"""SQL equivalents of the jobs in ``models``, where expressible in SQL."""

from paraloom.plans.shared_sql import ARCHIVE, BUCKETS

_TOP_BUCKETS_TEMPLATE = """
masses AS (
    SELECT bucket_no AS bucket, unnest(weights) AS mass, generate_subscripts(weights, 1)::INT - 1 AS topic,
           list_sum(weights) AS overall
    FROM topic_model
),
top AS (
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY {} DESC, bucket)::INT AS term_rank, bucket,
           mass / sum(mass) OVER (PARTITION BY topic) AS probability
    FROM masses QUALIFY term_rank <= 10
)"""
TOP_BUCKETS = _TOP_BUCKETS_TEMPLATE.format("mass")
DISTINCTIVE_BUCKETS = _TOP_BUCKETS_TEMPLATE.format("mass / pow(overall, 0.4)")

_SELECT_BUCKET_WORDS = """
named AS (SELECT bucket, list(word ORDER BY word) AS words FROM buckets GROUP BY bucket)
SELECT top.*, coalesce(words, []) AS words FROM top LEFT JOIN named USING (bucket)
"""

TOPIC_WORDS = f"WITH {ARCHIVE}, {BUCKETS}, {TOP_BUCKETS}, {_SELECT_BUCKET_WORDS}"

DISTINCTIVE_WORDS = (
    f"WITH {ARCHIVE}, {BUCKETS}, {DISTINCTIVE_BUCKETS}, {_SELECT_BUCKET_WORDS}"
)

TOPIC_COHERENCE = f"""
WITH {ARCHIVE}, {BUCKETS}, {TOP_BUCKETS},
holders AS (SELECT topic, term_rank, list(label) AS labels FROM top JOIN bucket_counts USING (bucket) GROUP BY ALL),
scores AS (
    SELECT a.topic, avg(ln((len(list_intersect(a.labels, b.labels)) + 1) / len(a.labels))) AS coherence
    FROM holders a JOIN holders b ON a.topic = b.topic AND a.term_rank < b.term_rank GROUP BY ALL
)
SELECT topic, count(term_rank)::INT AS terms_found, coherence
FROM (SELECT unnest(range(10))::INT AS topic) LEFT JOIN holders USING (topic) LEFT JOIN scores USING (topic)
GROUP BY topic, coherence
"""

WEEKLY_COVERAGE = f"""
WITH {ARCHIVE}, {BUCKETS},
dated AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start, word, bucket
    FROM tokens JOIN buckets USING (word) WHERE fetched_at IS NOT NULL
)
SELECT week_start, count(*) AS occurrences, count(*) - count(bucket_no) AS outside_model,
       count(*) - count(word_id) AS outside_vocabulary, count(DISTINCT word) FILTER (week_start = debut) AS new_words
FROM (SELECT *, min(week_start) OVER (PARTITION BY word) AS debut FROM dated)
LEFT JOIN topic_model ON bucket = bucket_no LEFT JOIN saved_vocabulary USING (word)
GROUP BY week_start
"""
