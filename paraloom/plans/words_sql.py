"""Reference SQL for the jobs in ``words``, where expressible in SQL."""

from paraloom.plans.shared_sql import ARCHIVE

STOP_WORD_CANDIDATES = rf"""
WITH {ARCHIVE},
by_site AS (SELECT word, site, count(DISTINCT label) AS holders FROM tokens GROUP BY ALL)
SELECT word, df, count(*) AS sites, occurrences / (SELECT count(*) FROM tokens) AS token_share,
       sum(holders / df * ln(df / holders)) AS site_entropy
FROM vocabulary JOIN by_site USING (word)
WHERE 50 * df >= (SELECT n FROM collection)
  AND word NOT IN (SELECT lower(regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) FROM stop_words)
GROUP BY word, df, occurrences
"""

COLLOCATIONS = f"""
WITH {ARCHIVE},
pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS occurrences, count(DISTINCT a.label) AS paragraphs
    FROM tokens a JOIN tokens b ON a.label = b.label AND a.place + 1 = b.place GROUP BY ALL
)
SELECT *, ln(occurrences * sum(occurrences) OVER ()
             / sum(occurrences) OVER (PARTITION BY first_word)
             / sum(occurrences) OVER (PARTITION BY second_word)) AS pmi
FROM pairs QUALIFY occurrences >= 5
"""
