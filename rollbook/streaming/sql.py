"""DuckDB reference SQL for the expected output of each streaming job once all input has been processed."""

from rollbook.plans.consolidation.sql import (
    HISTORY_SUMMARIES,
    RANKED_LEVEL,
    RECORD_ERROR_FLAGS,
)
from rollbook.plans.corrections.sql import TICKETED_ACCOMMODATIONS
from rollbook.sources.sql import DATED_ASSESSMENTS, LATEST_EPISODES, NOW

STREAM_ASSESSMENT_INTAKE = f"""
WITH {DATED_ASSESSMENTS}
SELECT row_id, district, local_student_id, string_split(file_path, '/')[-1] AS source_file, tested_at AS test_date,
    {RANKED_LEVEL} AS performance_level,
    CASE WHEN missing_id THEN 'missing_id' WHEN tested_at IS NULL THEN 'bad_date'
        WHEN unknown_student THEN 'unknown_student' ELSE 'accepted' END AS verdict
FROM (SELECT *, {RECORD_ERROR_FLAGS} FROM unprocessed t)
"""

STREAM_ASSESSMENT_DEDUP = f"""
WITH {DATED_ASSESSMENTS}
SELECT DISTINCT district, local_student_id, test_day, oral_scaled_score, oral_prof_level
FROM tests WHERE local_student_id IS NOT NULL AND test_day IS NOT NULL
"""

STREAM_HISTORY_UPSERT = f"""
WITH {HISTORY_SUMMARIES}
SELECT district, local_student_id, last_row_id, lep_status, parent_permission_codes, record_count, entry_date,
    first_start, CASE WHEN last_end > last_start THEN last_end END AS exit_date
FROM summaries
JOIN (SELECT district, local_student_id, count(*) AS record_count FROM history GROUP BY ALL)
    USING (district, local_student_id)
"""

STREAM_CURRENT_EPISODES = f"""
WITH {LATEST_EPISODES}
SELECT district, local_student_id, file_name, modified_at, count(*) AS record_count,
    count(start_date) FILTER (end_date IS NULL) AS open_episodes,
    last(elp_designation ORDER BY row_id) AS elp_designation
FROM newest WHERE local_student_id IS NOT NULL GROUP BY ALL
"""

STREAM_INACTIVE_EDIT_ALERTS = """
SELECT district, accommodation_code, date_trunc('hour', last_changed) AS window_start, count(*) AS edit_count,
    min(last_changed) AS first_edit, max(last_changed) AS last_edit
FROM accommodations
JOIN (SELECT student_id, min(district) AS district FROM student_master WHERE student_active = 0 GROUP BY ALL)
    USING (student_id)
WHERE last_changed IS NOT NULL AND accommodation_code IS NOT NULL GROUP BY ALL HAVING edit_count >= 3
"""

STREAM_EDITOR_SESSIONS = """
WITH times AS (
    SELECT last_changed_by, last_changed, count(*) AS edits,
        lag(last_changed) OVER (PARTITION BY last_changed_by ORDER BY last_changed) AS before
    FROM accommodations WHERE last_changed IS NOT NULL AND last_changed_by IS NOT NULL
    GROUP BY last_changed_by, last_changed
)
SELECT last_changed_by, min(last_changed) AS session_start, max(last_changed) AS session_end,
    sum(edits)::BIGINT AS edit_count
FROM (
    SELECT *, count(*) FILTER (last_changed > before + INTERVAL 30 MINUTE)
        OVER (PARTITION BY last_changed_by ORDER BY last_changed) AS sitting
    FROM times
) GROUP BY last_changed_by, sitting
"""

STREAM_PURGE_REQUESTS = f"""
WITH {TICKETED_ACCOMMODATIONS} SELECT * EXCLUDE (request_id) FROM ticketed WHERE request_id IS NULL
"""

STREAM_FEED_FRESHNESS = f"""
SELECT district, feed, count(*) AS file_count, count(*) FILTER (octet_length(file_bytes) = 0) AS empty_files,
    sum(octet_length(file_bytes))::BIGINT AS total_bytes, last(file_id ORDER BY modified_at, file_id) AS newest_file_id,
    max(modified_at) AS newest_at, max(modified_at) < {NOW} - INTERVAL 168 HOUR AS overdue
FROM inbox_files GROUP BY ALL
"""
