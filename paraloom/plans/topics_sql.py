"""Reference SQL for the jobs in ``topics``."""

from paraloom.plans.shared_sql import (
    ARCHIVE,
    ARCHIVE_PARAGRAPHS,
    FILE_PATH_FROM_LABEL,
    TOPICS,
)

TOPIC_LISTS = f"WITH {TOPICS} SELECT * FROM lists"

CLUSTER_SUMMARIES = f"""
WITH {ARCHIVE}, {TOPICS},
sizes AS (
    SELECT topics, count(*) AS paragraphs, count(DISTINCT site) AS sites
    FROM paragraphs JOIN lists USING (label) GROUP BY topics
),
scores AS (SELECT topics, word, sum(tfidf) AS score FROM weights JOIN lists USING (label) GROUP BY ALL)
SELECT coalesce(array_to_string(topics, ','), '') AS topic_list, paragraphs, sites,
       list(word ORDER BY round(score, 9) DESC, word)[:5] AS top_words
FROM sizes JOIN scores USING (topics) GROUP BY topics, paragraphs, sites
"""

EXEMPLARS = f"""
WITH {TOPICS},
best_of_file AS (
    SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY topic, file_path ORDER BY share DESC, label) = 1
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY share DESC, label)::INT AS exemplar_rank,
       label, file_path, share
FROM best_of_file QUALIFY exemplar_rank <= 20
"""

TOPIC_OVERLAP = f"""
WITH {TOPICS},
sized AS (SELECT label, topic, count(*) OVER (PARTITION BY topic) AS size FROM members)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS together, together / (a.size + b.size - together) AS jaccard,
       together * (SELECT count(*) FROM topic_mixes) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.label = b.label AND a.topic < b.topic GROUP BY a.topic, b.topic, a.size, b.size
"""

CLUSTERS_BY_THRESHOLD = f"""
WITH {TOPICS},
thresholds AS (SELECT unnest([5, 10, 15, 20, 30, 50]) AS threshold_percent),
assigned AS (
    SELECT threshold_percent, label,
           coalesce(list(topic ORDER BY share DESC, topic DESC) FILTER (share > threshold_percent / 100), []) AS topics
    FROM thresholds, topic_mixes LEFT JOIN topic_shares USING (label) GROUP BY threshold_percent, label
),
sizes AS (
    SELECT threshold_percent, len(topics) AS length, count(*) AS size FROM assigned GROUP BY threshold_percent, topics
)
SELECT threshold_percent, coalesce(sum(size) FILTER (length = 0), 0)::BIGINT AS unassigned,
       coalesce(sum(size) FILTER (length > 1), 0)::BIGINT AS multi_topic,
       coalesce(sum(size * length), 0)::BIGINT AS assignments, count(*) FILTER (length > 0) AS clusters,
       coalesce(max(size) FILTER (length > 0), 0) AS largest_cluster
FROM thresholds LEFT JOIN sizes USING (threshold_percent) GROUP BY threshold_percent
"""

FILE_PROFILES = f"""
WITH {ARCHIVE_PARAGRAPHS}, {TOPICS},
means AS (
    SELECT file_path, topic, count(*) AS paragraphs, sum(share * len(kept)) / sum(len(kept)) AS mean
    FROM paragraphs JOIN topic_shares USING (label) GROUP BY ALL
)
SELECT file_path, paragraphs, list(mean ORDER BY topic) AS shares,
       coalesce(list(topic ORDER BY round(mean, 9) DESC, topic DESC)
                FILTER (round(mean, 9) > 0.1::DOUBLE), []) AS topics
FROM means GROUP BY file_path, paragraphs
"""

SECTIONS = f"""
WITH {TOPICS},
placed AS (
    SELECT {FILE_PATH_FROM_LABEL} AS file_path, regexp_extract(label, '[0-9]+$')::INT AS ordinal,
           coalesce(topics[1], -1) AS topic
    FROM lists
),
marked AS (
    SELECT *, topic IS DISTINCT FROM lag(topic) OVER (PARTITION BY file_path ORDER BY ordinal) AS opens FROM placed
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY file_path ORDER BY ordinal)::INT AS section_no FROM marked)
SELECT file_path, section_no, topic, min(ordinal) AS first_ordinal, max(ordinal) AS last_ordinal, count(*) AS paragraphs
FROM numbered GROUP BY ALL
"""
