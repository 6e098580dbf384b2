"""Reference SQL for the final results of the jobs in ``streams``, where expressible in SQL."""

from paraloom.plans.search_sql import BEST_PER_TOPIC_LIST
from paraloom.plans.shared_sql import ARCHIVE, REQUESTS, TOPICS

WORD_FREQUENCIES = f"""
WITH {ARCHIVE}
SELECT word, occurrences, df, idf, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM vocabulary JOIN tokens USING (word) GROUP BY ALL
"""

ANSWERS = f"""
WITH answers AS (
    SELECT request_id, list(label ORDER BY round(hit, 9) DESC, label) AS labels,
           list(hit ORDER BY round(hit, 9) DESC, label) AS hits
    FROM ({BEST_PER_TOPIC_LIST}) GROUP BY request_id
)
SELECT DISTINCT request_id, asked_at, coalesce(labels, []) AS labels, coalesce(hits, []) AS hits
FROM search_requests LEFT JOIN answers USING (request_id)
"""

ALERTS = f"""
WITH {ARCHIVE}, {REQUESTS}
SELECT request_id, label, fetched_at, list(DISTINCT word ORDER BY word) AS matched, count(DISTINCT place) AS occurrences
FROM requests JOIN keywords USING (request_id) JOIN tokens USING (word) WHERE fetched_at >= asked_at GROUP BY ALL
"""

DAILY_TOPICS = f"""
WITH {TOPICS},
matched AS (
    SELECT label, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day
    FROM paragraph_words SEMI JOIN topic_mixes USING (label) WHERE fetched_at IS NOT NULL
),
days AS (SELECT fetch_day, count(*) AS size FROM matched GROUP BY fetch_day)
SELECT fetch_day, topic, count(*) AS paragraphs, avg(share) AS mean_share, count(*) / size AS day_fraction
FROM matched JOIN members USING (label) JOIN days USING (fetch_day) GROUP BY fetch_day, topic, size
"""
