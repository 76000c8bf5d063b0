SELECT
    source, file_id, kind, file_name, sha256(content) AS sha256,
    min(file_id) OVER (PARTITION BY source, kind, content) AS first_file_id
FROM (
    SELECT 'csv' AS source, * REPLACE (encode(content) AS content) FROM csv_files
    UNION ALL SELECT 'workbook', * FROM workbook_files
)
WHERE octet_length(content) > 0
QUALIFY file_id > first_file_id
