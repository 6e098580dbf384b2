"""SQL equivalents of the jobs in ``search``."""

from paraloom.plans.shared_sql import (
    ARCHIVE,
    ARCHIVE_HITS,
    BUCKETS,
    FILE_PATH_FROM_LABEL,
    NUMBERED_CHUNKS,
    MIN_WIDTH_CHUNK_PATTERN,
    RANKED_HITS,
    REQUESTS,
    TOPICS,
    WORD_WEIGHTS,
)

DOCUMENT_HITS = rf"""
WITH tidied AS (
    SELECT doc_id, regexp_replace(text, '[ \t\n\f\r]+', ' ', 'g') AS collapsed,
           regexp_replace(collapsed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
    FROM documents
),
texts AS (SELECT doc_id AS name, regexp_extract_all(body, {MIN_WIDTH_CHUNK_PATTERN}) AS pieces FROM tidied),
{NUMBERED_CHUNKS},
paragraphs AS (
    SELECT name || '/' || ordinal AS label, regexp_extract_all(lower(paragraph), '[\pL\pN]+') AS kept
    FROM numbered WHERE len(kept) > 0
),
{WORD_WEIGHTS},
keywords AS (SELECT 0 AS request_id, unnest(['the', 'de', 'the', 'und']) AS word),
{RANKED_HITS}
SELECT label, hit, hit_rank FROM hits
"""

EXACT_HITS = f"WITH {ARCHIVE_HITS} SELECT * FROM hits"

HASHED_HITS = f"""
WITH {ARCHIVE}, {BUCKETS}, {REQUESTS}
SELECT request_id, label, sum(tfidf) AS hit,
       row_number() OVER (PARTITION BY request_id ORDER BY round(sum(tfidf), 9) DESC, label) AS hit_rank
FROM keywords JOIN buckets USING (word) JOIN bucket_weights USING (bucket)
GROUP BY request_id, label HAVING hit > 0
"""

HITS_WITH_ALL_TERMS = f"""
WITH {ARCHIVE}, {REQUESTS}
SELECT request_id, label, sum(tfidf) AS hit,
       row_number() OVER (PARTITION BY request_id ORDER BY round(sum(tfidf), 9) DESC, label) AS hit_rank
FROM requests JOIN keywords USING (request_id) JOIN weights USING (word)
GROUP BY request_id, label, typed HAVING count(*) = len(typed)
"""

PHRASE_MATCHES = f"""
WITH {ARCHIVE}, {REQUESTS}
SELECT request_id, label, count(*)::INT AS matches, min(place) AS first_position
FROM requests JOIN tokens ON word = typed[1] JOIN paragraphs USING (label)
WHERE kept[place:place + len(typed) - 1] = typed GROUP BY ALL
"""

BEST_BY_BM25 = f"""
WITH {ARCHIVE}, {REQUESTS},
scores AS (
    SELECT request_id, label,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * len(positions)
               / (len(positions) + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM collection, keywords JOIN weights USING (word) JOIN vocabulary USING (word) GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, label)::INT AS hit_rank,
       label, score
FROM scores QUALIFY hit_rank <= 10
"""

RANKED_FILES = f"""
WITH {ARCHIVE_HITS},
files AS (
    SELECT request_id, {FILE_PATH_FROM_LABEL} AS file_path, count(*) AS paragraphs, sum(hit) AS total_hit,
           arg_min(label, hit_rank) AS best_label
    FROM hits GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(total_hit, 9) DESC, file_path) AS file_rank
FROM files
"""

FIRST_RESULT_PAGES = f"""
WITH {ARCHIVE_HITS},
page AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS total_hits FROM hits QUALIFY hit_rank <= 10),
starts AS (SELECT request_id, label, min(place) AS place FROM keywords JOIN tokens USING (word) GROUP BY ALL)
SELECT request_id, hit_rank::INT AS hit_rank, label, hit, total_hits, kept[greatest(place - 3, 1):place + 3] AS snippet
FROM page JOIN starts USING (request_id, label) JOIN paragraphs USING (label)
"""

FALSE_HITS = f"""
WITH {ARCHIVE}, {BUCKETS}, {REQUESTS},
missing AS (
    SELECT request_id, list(DISTINCT word ORDER BY word) AS words
    FROM keywords ANTI JOIN vocabulary USING (word) GROUP BY ALL
),
by_word AS (SELECT request_id, count(DISTINCT label) AS n FROM keywords JOIN tokens USING (word) GROUP BY ALL),
by_bucket AS (
    SELECT request_id, count(DISTINCT label) AS n
    FROM keywords JOIN buckets USING (word) JOIN bucket_counts USING (bucket) GROUP BY ALL
)
SELECT request_id, coalesce(words, []) AS unknown_terms, coalesce(by_word.n, 0) AS word_hits,
       coalesce(by_bucket.n, 0) AS bucket_hits, bucket_hits - word_hits AS false_hits
FROM requests LEFT JOIN missing USING (request_id)
LEFT JOIN by_word USING (request_id) LEFT JOIN by_bucket USING (request_id)
"""

MODE_AGREEMENT = f"""
SELECT request_id, count(a.hit) AS exact_hits, count(b.hit) AS hashed_hits, count(a.hit * b.hit) AS shared_hits,
       count(*) FILTER (a.hit_rank = 1 AND b.hit_rank = 1) > 0 AS same_best
FROM (FROM ({EXACT_HITS}) WHERE hit_rank <= 10) a
FULL JOIN (FROM ({HASHED_HITS}) WHERE hit_rank <= 10) b USING (request_id, label)
GROUP BY request_id
"""

FEEDBACK_WORDS = f"""
WITH {ARCHIVE_HITS},
scores AS (
    SELECT request_id, word, sum(tfidf) AS score
    FROM hits JOIN weights USING (label) ANTI JOIN keywords USING (request_id, word)
    WHERE hit_rank <= 10 GROUP BY ALL HAVING score > 0
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, word)::INT AS word_rank,
       word, score
FROM scores QUALIFY word_rank <= 5
"""

SIMILAR_TO_BEST_HIT = f"""
WITH {ARCHIVE_HITS},
unit AS (
    SELECT label, word, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY label)) AS x FROM weights WHERE tfidf > 0
),
cosines AS (
    SELECT request_id, best.label AS best_label, other.label, sum(best.x * other.x) AS cosine
    FROM hits JOIN unit best USING (label) JOIN unit other ON other.word = best.word AND other.label <> best.label
    WHERE hit_rank = 1 GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(cosine, 9) DESC, label)::INT AS similar_rank,
       best_label, label, cosine
FROM cosines QUALIFY similar_rank <= 10
"""

BEST_PER_TOPIC_LIST = f"""
WITH {ARCHIVE_HITS}, {TOPICS}
SELECT request_id, arg_min(label, hit_rank) AS label, arg_min(hit, hit_rank) AS hit, topics, count(*) AS group_hits
FROM hits JOIN lists USING (label) GROUP BY request_id, topics
"""

TOPIC_FACETS = f"""
WITH {ARCHIVE_HITS}, {TOPICS}
SELECT request_id, coalesce(topic, -1) AS topic, count(*) AS hits, sum(hit) AS total_hit,
       arg_min(label, hit_rank) AS best_label
FROM hits LEFT JOIN members USING (label) GROUP BY ALL
"""

RELATED_PARAGRAPHS = f"""
WITH {ARCHIVE_HITS}, {TOPICS},
related AS (
    SELECT own.label, count(DISTINCT other.label) AS related_count
    FROM members own JOIN members other ON own.topic = other.topic AND own.label <> other.label
    WHERE own.label IN (SELECT label FROM hits) GROUP BY ALL
),
typical AS (SELECT topic, list(label ORDER BY share DESC, label)[:6] AS labels FROM members GROUP BY topic)
SELECT request_id, label, hit, topics, related_count, list_filter(labels, lambda other: other <> label)[:5] AS suggested
FROM hits JOIN lists USING (label) JOIN related USING (label) JOIN typical ON topic = topics[1]
"""

MATCHES_BY_TOPIC_MIX = f"""
WITH {ARCHIVE_HITS}, {TOPICS},
profiles AS (
    SELECT request_id, topic, sum(hit * share) / sum(hit) AS mean FROM hits JOIN topic_shares USING (label) GROUP BY ALL
),
scores AS (
    SELECT request_id, label, sum(mean * share) AS score
    FROM profiles JOIN topic_shares USING (topic) GROUP BY ALL HAVING score > 0
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, label)::INT AS match_rank,
       label, score
FROM scores ANTI JOIN hits USING (request_id, label) QUALIFY match_rank <= 10
"""
