"""DuckDB SQL equivalents of the intake checks that do not parse file contents."""

RESENT_FILE_DETECTION = """
SELECT file_id, district, feed, file_name, first_value(file_id) OVER copies AS original_file_id,
    (epoch_us(modified_at) - epoch_us(first_value(modified_at) OVER copies)) // 1000000 AS seconds_later
FROM inbox_files WHERE octet_length(file_bytes) > 0
WINDOW copies AS (PARTITION BY district, feed, file_bytes ORDER BY modified_at, file_id)
QUALIFY file_id <> original_file_id
"""
