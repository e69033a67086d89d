"""DuckDB reference queries for the record-level jobs."""

from rollbook.plans.consolidation.sql import HISTORY_SUMMARIES, monitoring_year
from rollbook.sources.sql import (
    CLEAN_EPISODES,
    CLEAN_HISTORY,
    CLEAN_STUDENTS,
    CLEAN_USERS,
    DATED_HISTORY,
    LATEST_EPISODES,
    parse_timestamp_sql,
)

STUDENT_HISTORY_JOIN = f"""
WITH {CLEAN_STUDENTS}, {CLEAN_HISTORY}
SELECT s.row_id AS student_row_id, h.row_id AS history_row_id, s.district, s.local_student_id, grade, lep_status,
    s.home_lang AS home_lang_x, h.home_lang AS home_lang_y,
    s.lep_start_date AS lep_start_date_x, h.lep_start_date AS lep_start_date_y,
    s.lep_end_date AS lep_end_date_x, h.lep_end_date AS lep_end_date_y,
    s.years_in_us_schools AS years_in_us_schools_x, h.years_in_us_schools AS years_in_us_schools_y,
    s.first_entry_dt AS first_entry_dt_x, h.first_entry_dt AS first_entry_dt_y
FROM students s
LEFT JOIN history h ON h.district = s.district AND h.local_student_id IS NOT DISTINCT FROM s.local_student_id
"""

HISTORY_ROWS_WITH_STUDENT_DATES = f"""
WITH {HISTORY_SUMMARIES}
SELECT row_id, district, local_student_id, first_start, last_start, last_end,
    coalesce(last_end > last_start, false) AS exited
FROM spanned
"""

HISTORY_NEWEST_EPISODE = f"""
WITH {DATED_HISTORY}
SELECT district, local_student_id, row_id, start_at AS lep_start_date, end_at AS lep_end_date, lep_status,
    parent_permission_codes, row_id = max(row_id) OVER student AS last_in_file
FROM dated_history WINDOW student AS (PARTITION BY district, local_student_id)
QUALIFY row_number() OVER (student ORDER BY start_at DESC NULLS LAST, row_id) = 1
"""

HISTORY_DISTINCT_RECORDS = f"""
WITH {CLEAN_HISTORY}
SELECT first_row_id AS row_id, district, local_student_id, last_row_id, copies
FROM (
    SELECT * EXCLUDE (row_id), min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies
    FROM history GROUP BY ALL
)
"""

HISTORY_BEST_KNOWN_RECORD = f"""
WITH {CLEAN_HISTORY},
records AS (
    SELECT row_id, district, local_student_id, home_lang, lep_status, parent_permission_codes, refused_services,
        nullif(years_in_us_schools, 'Blank - Not Applicable') AS years_in_us_schools, bil_credit_date
    FROM history WHERE local_student_id IS NOT NULL
),
best AS (
    SELECT district, local_student_id,
        any_value(COLUMNS(* EXCLUDE (row_id, district, local_student_id, known)) ORDER BY row_id DESC),
        first(known ORDER BY row_id DESC) AS known_in_last, count(*) AS record_count
    FROM (SELECT *, list_count([*COLUMNS(* EXCLUDE (row_id, district, local_student_id))]) AS known FROM records)
    GROUP BY district, local_student_id
)
SELECT * EXCLUDE (known_in_last, record_count),
    (list_count([home_lang, lep_status, parent_permission_codes, refused_services, years_in_us_schools,
        bil_credit_date]) - known_in_last)::INT AS recovered_fields,
    record_count
FROM best
"""

DIRECTORY_SOURCES = f"""{CLEAN_STUDENTS}, {CLEAN_USERS}, {CLEAN_EPISODES},
sources AS (
    SELECT * FROM (
        SELECT 1 AS priority, row_id, district, local_student_id, 'sis_students' AS source_table, first_name,
            last_name, grade, native_language, NULL AS race FROM students
        UNION ALL
        SELECT 2, row_id, district, sourced_id, 'roster_users', given_name, family_name, grades, NULL, NULL
        FROM users WHERE user_role = 'student'
        UNION ALL
        SELECT 3, row_id, district, local_student_id, 'learner_episodes', NULL, NULL, NULL, NULL, race FROM episodes
    ) WHERE local_student_id IS NOT NULL
)"""

STUDENT_DIRECTORY_UNION = f"""
WITH {DIRECTORY_SOURCES}
SELECT * EXCLUDE (priority, row_id) FROM sources
QUALIFY row_number() OVER (PARTITION BY district, local_student_id ORDER BY priority, row_id) = 1
"""

RACE_FORWARD_FILL = f"""
WITH {CLEAN_EPISODES},
traced AS (
    SELECT *, max(row_id) FILTER (race IS NOT NULL)
        OVER (PARTITION BY district, file_name, modified_at ORDER BY row_id) AS source_row_id
    FROM episodes
)
SELECT t.row_id, s.race, source_row_id,
    s.row_id IS NOT NULL AND s.local_student_id IS DISTINCT FROM t.local_student_id AS from_other_student
FROM traced t LEFT JOIN episodes s ON s.row_id = t.source_row_id
"""

EPISODE_FILL_WITHIN_STUDENT = f"""
WITH {CLEAN_EPISODES},
filled AS (
    SELECT row_id, last_value(race IGNORE NULLS) OVER student AS race,
        last_value(years_in_us_schools IGNORE NULLS) OVER student AS years_in_us_schools,
        last_value(elp_designation IGNORE NULLS) OVER student AS elp_designation,
        last_value(parent_permission_code IGNORE NULLS) OVER student AS parent_permission_code,
        list_count([e.race, e.years_in_us_schools, e.elp_designation, e.parent_permission_code]) AS sent
    FROM episodes e
    WINDOW student AS (
        PARTITION BY district, file_name, modified_at, local_student_id, if(local_student_id IS NULL, row_id, 0)
        ORDER BY row_id)
)
SELECT * EXCLUDE (sent),
    (list_count([race, years_in_us_schools, elp_designation, parent_permission_code]) - sent)::INT AS filled_fields
FROM filled
"""

HISTORY_CSV_EXPORT = """
SELECT row_id, nullif(district, '') AS district, nullif(local_student_id, '') AS local_student_id,
    nullif(lep_start_date, '') AS lep_start_date, nullif(years_in_us_schools, '') AS years_in_us_schools,
    nullif(parent_permission_codes, '') AS parent_permission_codes, nullif(remarks, '') AS remarks
FROM program_history
"""

HISTORY_SORTED_EXPORT = f"""
WITH {DATED_HISTORY}
SELECT row_id, district, entry_at AS entry_date,
    row_number() OVER (ORDER BY entry_at DESC NULLS LAST, row_id) AS line_no
FROM dated_history
"""

EPISODE_DATED_ARCHIVE = """
SELECT district, strftime(modified_at, '%Y%m%d') AS run_date, file_name, count(*) AS record_count,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM learner_episodes GROUP BY district, file_name, modified_at
QUALIFY row_number() OVER (PARTITION BY district, run_date ORDER BY modified_at DESC, file_name DESC) = 1
"""

EPISODE_DELIVERY_DIFF = f"""
WITH {LATEST_EPISODES},
contents AS (
    SELECT district, local_student_id,
        coalesce(list(DISTINCT content) FILTER (age = 1), []) AS new_set,
        coalesce(list(DISTINCT content) FILTER (age = 2), []) AS old_set
    FROM (
        SELECT *, dense_rank() OVER (
            ORDER BY start_date, end_date, years_in_us_schools, elp_designation, parent_permission_code) AS content
        FROM aged_episodes WHERE age <= 2 AND local_student_id IS NOT NULL
    ) GROUP BY ALL
)
SELECT district, local_student_id,
    CASE WHEN len(old_set) = 0 THEN 'added' WHEN len(new_set) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    len(new_set) - len(list_intersect(new_set, old_set)) AS episodes_added,
    len(old_set) - len(list_intersect(new_set, old_set)) AS episodes_removed
FROM contents WHERE list_sort(new_set) <> list_sort(old_set)
"""

EPISODE_STATUS_CHANGES = f"""
WITH {LATEST_EPISODES},
statuses AS (
    SELECT district, local_student_id, age,
        CASE WHEN start_date IS NULL THEN 'Non-EB'
            WHEN parent_permission_code = 'C' THEN 'Parent Denial'
            WHEN elp_designation IS DISTINCT FROM 'Y' THEN 'Non-EB'
            WHEN end_date IS NULL THEN 'EB'
            ELSE {monitoring_year("ended_at")} END AS status
    FROM (SELECT *, {parse_timestamp_sql("end_date")} AS ended_at FROM aged_episodes)
    QUALIFY row_number() OVER (
        PARTITION BY district, local_student_id, age
        ORDER BY start_date IS NULL, end_date DESC NULLS FIRST, row_id DESC) = 1
)
SELECT district, local_student_id, earlier.status AS old_status, later.status AS new_status
FROM statuses earlier JOIN statuses later USING (district, local_student_id)
WHERE earlier.age = 2 AND later.age = 1 AND earlier.status IS DISTINCT FROM later.status
"""

EPISODE_VERSION_HISTORY = f"""
WITH {LATEST_EPISODES},
states AS (
    SELECT * FROM aged_episodes WHERE local_student_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY district, age, local_student_id)
),
runs AS (
    SELECT district, local_student_id, elp_designation, parent_permission_code, run,
        min(modified_at) AS valid_from, min(age) AS last_age
    FROM (
        SELECT *, age - row_number() OVER (
            PARTITION BY district, local_student_id, elp_designation, parent_permission_code ORDER BY age) AS run
        FROM states
    ) GROUP BY ALL
)
SELECT district, local_student_id,
    (row_number() OVER (PARTITION BY district, local_student_id ORDER BY last_age DESC))::INT AS version_no,
    elp_designation, parent_permission_code, valid_from,
    (SELECT min(modified_at) FROM aged_episodes e WHERE e.district = r.district AND e.age = last_age - 1) AS valid_to
FROM runs r
"""
