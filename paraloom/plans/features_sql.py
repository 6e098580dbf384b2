"""SQL equivalents of the jobs in ``features``."""

from paraloom.plans.shared_sql import ARCHIVE, BUCKETS, FILE_PATH_FROM_LABEL

NUMBERED_VOCABULARY = f"""
WITH {ARCHIVE}
SELECT word, row_number() OVER (ORDER BY word) - 1 AS word_id, occurrences, df, idf FROM vocabulary
"""

EXTENDED_VOCABULARY = f"""
WITH {ARCHIVE}
SELECT word, word_id, if(df IS NULL, 'unused', 'kept') AS status, coalesce(df, 0) AS df
FROM saved_vocabulary LEFT JOIN vocabulary USING (word)
UNION ALL
SELECT word, (SELECT coalesce(max(word_id), -1) FROM saved_vocabulary) + row_number() OVER (ORDER BY word), 'new', df
FROM vocabulary ANTI JOIN saved_vocabulary USING (word)
"""

WORD_BUCKETS = f"""
WITH {ARCHIVE}, {BUCKETS}
SELECT word, bucket, count(*) OVER (PARTITION BY bucket) AS bucket_words FROM buckets
"""

COLLISIONS_BY_WIDTH = f"""
WITH {ARCHIVE}, {BUCKETS},
widths AS (SELECT unnest([10, 14, 16, 18, 20, 22]) AS bits),
filled AS (
    SELECT bits, code % (1 << bits) AS slot, count(*) AS size, sum(occurrences) AS occurrences
    FROM widths, buckets JOIN vocabulary USING (word) GROUP BY ALL
)
SELECT bits, coalesce(sum(size), 0)::BIGINT AS words, count(slot) AS used_buckets,
       coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS colliding_words,
       coalesce(sum(occurrences) FILTER (size > 1), 0)::BIGINT AS colliding_occurrences,
       coalesce(max(size), 0) AS fullest
FROM widths LEFT JOIN filled USING (bits) GROUP BY bits
"""

WORD_TFIDF = f"WITH {ARCHIVE} SELECT label, word, tf, tfidf FROM weights"

HASHED_VECTORS = f"""
WITH {ARCHIVE}, {BUCKETS}
SELECT label, list(bucket ORDER BY bucket) AS buckets, list(tf::DOUBLE ORDER BY bucket) AS raw_features,
       list(tfidf ORDER BY bucket) AS features
FROM bucket_weights GROUP BY label
"""

WEIGHTED_VECTORS = """
WITH entries AS (
    SELECT label, word_id, sum(weight / words_count) AS tf
    FROM word_rows JOIN saved_vocabulary USING (word) WHERE weight IS NOT NULL AND words_count > 0 GROUP BY ALL
),
rarity AS (
    SELECT word_id, ln(((SELECT count(DISTINCT label) FROM entries) + 1) / (count(*) FILTER (tf > 0) + 1)) AS idf
    FROM entries GROUP BY word_id
)
SELECT label, list(word_id ORDER BY word_id) AS word_ids, list(tf ORDER BY word_id) AS raw_features,
       list(tf * idf ORDER BY word_id) AS features
FROM entries JOIN rarity USING (word_id) GROUP BY label
"""

NUMBERED_POSTINGS = f"""
WITH {ARCHIVE}
SELECT word, label, positions, tfidf,
       row_number() OVER (PARTITION BY word ORDER BY round(tfidf, 9) DESC, label) AS posting_no
FROM weights
"""

KEY_WORDS_BY_FILE = f"""
WITH {ARCHIVE},
scores AS (SELECT {FILE_PATH_FROM_LABEL} AS file_path, word, sum(tfidf) AS score FROM weights GROUP BY ALL HAVING score > 0)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY round(score, 9) DESC, word)::INT AS word_rank,
       word, score
FROM scores QUALIFY word_rank <= 10
"""
