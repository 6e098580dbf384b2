"""SQL equivalents of the jobs in ``ingest``, where expressible in SQL."""

from paraloom.plans.shared_sql import NUMBERED_CHUNKS, MIN_WIDTH_CHUNK_PATTERN

FIXED_WIDTH_PARAGRAPHS = f"""
WITH texts AS (SELECT file_path AS name, regexp_extract_all(body, '(?s).{{1,100}}') AS pieces FROM plain_texts),
{NUMBERED_CHUNKS}
SELECT name || '/' || ordinal AS label, name AS file_path, ordinal, paragraph FROM numbered
"""

MIN_WIDTH_PARAGRAPHS = f"""
WITH texts AS (SELECT file_path AS name, regexp_extract_all(body, {MIN_WIDTH_CHUNK_PATTERN}) AS pieces FROM plain_texts),
{NUMBERED_CHUNKS}
SELECT name || '/' || ordinal AS label, name AS file_path, ordinal, paragraph FROM numbered
"""
