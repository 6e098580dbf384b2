"""Reference SQL for the jobs in ``updates``, where expressible in SQL."""

MERGED_FILES = """
WITH decided AS (
    SELECT * FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT file_path, 'kept' AS status, NULL::BIGINT AS change_id, modified_at, sha256(raw_bytes) AS sha256
FROM html_files ANTI JOIN decided USING (file_path)
UNION ALL
SELECT file_path, if(file_path IN (SELECT file_path FROM html_files), 'replaced', 'added'), change_id, changed_at,
       sha256(raw_bytes)
FROM decided WHERE change_kind = 'put'
"""
