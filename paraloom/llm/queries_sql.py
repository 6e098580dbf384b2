"""DuckDB SQL equivalents of some of the jobs in ``queries``."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT row, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM positions WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT row, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row) GROUP BY row, doc_id
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""

EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
