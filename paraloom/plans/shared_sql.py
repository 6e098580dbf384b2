"""Shared CTEs for the ``*_sql`` modules, which define the expected output of each job in DuckDB SQL.

The queries favour readability over performance. Jobs never run them; the tests use them as reference implementations.
"""

ARCHIVE_PARAGRAPHS = """
paragraphs AS (
    SELECT label, site, fetched_at, list_filter(words, lambda word: word <> '') AS kept
    FROM paragraph_words
    WHERE len(kept) > 0
)"""

# Requires the ``paragraphs`` CTE.
WORD_WEIGHTS = """
collection AS (SELECT count(*) AS n, avg(len(kept)) AS mean_length FROM paragraphs),
tokens AS (
    SELECT * EXCLUDE (kept), len(kept) AS length, unnest(kept) AS word, generate_subscripts(kept, 1)::INT AS place
    FROM paragraphs
),
vocabulary AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT label) AS df,
           ln(((SELECT n FROM collection) + 1) / (df + 1)) AS idf
    FROM tokens GROUP BY word
),
weights AS (
    SELECT label, word, length, list(place ORDER BY place) AS positions,
           count(*) / length AS tf, count(*) / length * idf AS tfidf
    FROM tokens JOIN vocabulary USING (word) GROUP BY label, word, length, idf
)"""

ARCHIVE = f"{ARCHIVE_PARAGRAPHS}, {WORD_WEIGHTS}"

# Requires ``ARCHIVE``. Implements 32-bit Murmur3 with seed 42; each trailing byte is hashed as a signed block.
BUCKETS = """
word_bytes AS (
    SELECT word, [('0x' || pair)::UBIGINT FOR pair IN regexp_extract_all(hex(word), '..')] AS b FROM vocabulary
),
word_blocks AS (
    SELECT word,
           [b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24) FOR i IN range(1, len(b) - 2, 4)]
           || [if(x < 128, x, x + 4294967040) FOR x IN b[len(b) // 4 * 4 + 1:]] AS blocks
    FROM word_bytes
),
word_keys AS (
    SELECT word, [((k << 15) % 4294967296 + (k >> 17)) * 461845907 % 4294967296
                  FOR k IN [block * 3432918353 % 4294967296 FOR block IN blocks]] AS mixed
    FROM word_blocks
),
word_states AS (
    SELECT word, xor(strlen(word)::UBIGINT, list_reduce(
        [42::UBIGINT] || mixed, lambda h, k: (((xor(h, k) << 13) + (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
    )) AS h1
    FROM word_keys
),
word_hashes AS (
    SELECT word, xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2, xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3
    FROM word_states
),
buckets AS (SELECT word, xor(h3, h3 >> 16)::BIGINT AS code, code % 262144 AS bucket FROM word_hashes),
bucket_counts AS (SELECT label, bucket, count(*) AS tf FROM tokens JOIN buckets USING (word) GROUP BY ALL),
bucket_weights AS (
    SELECT *, tf * ln(((SELECT n FROM collection) + 1) / (count(*) OVER (PARTITION BY bucket) + 1)) AS tfidf
    FROM bucket_counts
)"""

REQUESTS = """
requests AS (
    SELECT DISTINCT request_id, asked_at, coalesce(list_filter(terms, lambda term: term <> ''), []) AS typed
    FROM search_requests
),
keywords AS (SELECT request_id, unnest(typed) AS word FROM requests)"""

# Requires the ``weights`` and ``keywords`` CTEs.
RANKED_HITS = """
hits AS (
    SELECT request_id, label, sum(tfidf) AS hit,
           row_number() OVER (PARTITION BY request_id ORDER BY round(sum(tfidf), 9) DESC, label) AS hit_rank
    FROM keywords JOIN weights USING (word) GROUP BY request_id, label HAVING hit > 0
)"""

ARCHIVE_HITS = f"{ARCHIVE}, {REQUESTS}, {RANKED_HITS}"

TOPICS = """
topic_shares AS (
    SELECT label, regexp_replace(label, '/[0-9]+$', '') AS file_path,
           unnest(shares) AS share, generate_subscripts(shares, 1)::INT - 1 AS topic
    FROM topic_mixes
),
members AS (SELECT * FROM topic_shares WHERE share > 0.1::DOUBLE),
lists AS (
    SELECT label, coalesce(list(topic ORDER BY share DESC, topic DESC) FILTER (topic IS NOT NULL), []) AS topics
    FROM topic_mixes LEFT JOIN members USING (label) GROUP BY label
)"""

FILE_PATH_FROM_LABEL = "regexp_replace(label, '/[0-9]+$', '')"

# Requires a ``texts`` CTE with ``name`` and ``pieces`` columns.
NUMBERED_CHUNKS = r"""
trimmed AS (
    SELECT name, [regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR piece IN pieces] AS pieces
    FROM texts
),
numbered AS (
    SELECT name, generate_subscripts(pieces, 1)::INT AS ordinal, unnest(pieces) AS paragraph
    FROM (SELECT name, list_filter(pieces, lambda piece: piece <> '') AS pieces FROM trimmed)
)"""

MIN_WIDTH_CHUNK_PATTERN = r"'(?s).{99}(?:[ 。\r\n!！?？]|[^ 。\r\n!！?？]+)|.+'"
