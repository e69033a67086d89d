"""DuckDB reference queries for the data quality reports."""

from rollbook.sources.sql import (
    CLEAN_ASSESSMENTS,
    CLEAN_DEMOGRAPHICS,
    CLEAN_EPISODES,
    CLEAN_HISTORY,
    CLEAN_STUDENTS,
    CLEAN_SUPPLEMENT,
    CLEAN_USERS,
    DATED_HISTORY,
    LATEST_EPISODES,
    NOW,
    parse_timestamp_sql,
)


def _unpivot_sql(table_name: str, cte_name: str, fields: str) -> str:
    return f"""SELECT '{table_name}' AS table_name, field_name, district, row_id, cell
        FROM {cte_name} UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({fields}))"""


# One boolean per status rule, indicating whether the rule matches a supplement row.
RULE_MATCH_FLAGS = """[lep_status = '1' AND parent_permission_code IS DISTINCT FROM 'C', parent_permission_code = 'C',
    lep_status IS NULL, lep_status = '0', lep_status = 'F', lep_status = 'S', lep_status = '3', lep_status = '4',
    lep_status = '5', true]"""

STATUS_RULE_HITS = f"""
WITH {CLEAN_SUPPLEMENT}
SELECT district, rule_no::INT AS rule_no, count(*) FILTER (holding[rule_no]) AS matched_rows,
    count(*) FILTER (list_position(holding, true) = rule_no) AS decided_rows
FROM (SELECT district, {RULE_MATCH_FLAGS} AS holding, unnest(range(1, 11)) AS rule_no FROM supplement)
GROUP BY ALL
"""

UNKNOWN_CODE_REPORT = f"""
WITH {CLEAN_SUPPLEMENT}, {CLEAN_STUDENTS}, {CLEAN_HISTORY}, {CLEAN_EPISODES}, {CLEAN_ASSESSMENTS}
SELECT table_name, field_name, district, cell AS code_value, count(*) AS record_count, min(row_id) AS first_row_id
FROM (
    {_unpivot_sql("roster_supplement", "supplement", "lep_status")} WHERE cell NOT IN ('0', '1', '3', '4', '5', 'F', 'S')
    UNION ALL {_unpivot_sql("roster_supplement", "supplement", "iep")} WHERE cell NOT IN ('Yes', 'No')
    UNION ALL {_unpivot_sql("sis_students", "students", "dyslexia_identified")} WHERE cell NOT IN ('Yes', 'No')
    UNION ALL {_unpivot_sql("program_history", "history", "lep_status")} WHERE cell NOT IN ('0', '1')
    UNION ALL {_unpivot_sql("program_history", "history", "refused_services")} WHERE cell NOT IN ('TRUE', 'FALSE')
    UNION ALL {_unpivot_sql("learner_episodes", "episodes", "elp_designation")} WHERE cell NOT IN ('Y', 'N')
    UNION ALL {_unpivot_sql("oral_assessments", "assessments", "oral_prof_level")}
        WHERE cell NOT IN ('Beginning', 'Early Intermediate', 'Intermediate', 'Early Advanced', 'Advanced')
) GROUP BY ALL
"""

DATE_FORMAT_CENSUS = f"""
WITH {CLEAN_SUPPLEMENT}, {CLEAN_HISTORY}, {CLEAN_EPISODES}, {CLEAN_ASSESSMENTS},
cells AS (
    {_unpivot_sql("roster_supplement", "supplement", "date_enrolled_district")}
    UNION ALL {_unpivot_sql("program_history", "history", "lep_start_date, lep_end_date, first_entry_dt")}
    UNION ALL {_unpivot_sql("learner_episodes", "episodes", "start_date, end_date")}
    UNION ALL {_unpivot_sql("oral_assessments", "assessments", "oral_test_date")}
)
SELECT table_name, field_name, district, count(*) - count(cell) AS missing_count,
    count(parsed) FILTER (cell[5] = '-') AS iso_count, count(parsed) FILTER (cell[5] <> '-') AS us_count,
    count(cell) - count(parsed) AS unreadable_count, count(*) FILTER (parsed > {NOW}) AS future_count,
    min(parsed) AS earliest, max(parsed) AS latest
FROM (SELECT *, {parse_timestamp_sql("cell")} AS parsed FROM cells) GROUP BY ALL
"""

STUDENT_FILE_PROFILE = f"""
WITH {CLEAN_STUDENTS},
cells AS (
    SELECT district, field_name, cell, count(cell) OVER (PARTITION BY district, field_name, cell) AS frequency
    FROM students UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_id, district))))
)
SELECT district, field_name, count(*) AS record_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length,
    first(cell ORDER BY frequency DESC, cell) AS top_value, max(frequency) AS top_count
FROM cells GROUP BY ALL
"""

ROSTER_KEY_RECONCILIATION = f"""
WITH {CLEAN_DEMOGRAPHICS}, {CLEAN_SUPPLEMENT}, {CLEAN_USERS}
SELECT district, sourced_id, count(*) FILTER (source = 1) AS demographics_rows,
    count(*) FILTER (source = 2) AS supplement_rows, count(*) FILTER (source = 3) AS user_rows,
    CASE WHEN demographics_rows = 0 THEN 'dropped' WHEN supplement_rows = 0 THEN 'no_supplement'
        WHEN user_rows = 0 THEN 'no_user' ELSE 'repeated' END AS issue
FROM (
    SELECT district, sourced_id, 1 AS source FROM demographics
    UNION ALL SELECT district, per_id, 2 FROM supplement
    UNION ALL SELECT district, sourced_id, 3 FROM users WHERE user_role = 'student'
) GROUP BY district, sourced_id HAVING demographics_rows <> 1 OR supplement_rows <> 1 OR user_rows <> 1
"""

ORPHAN_STUDENT_IDS = """
SELECT table_name, student_id, count(*) AS record_count, min(changed) AS first_changed, max(changed) AS last_changed
FROM (
    SELECT 'test_results' AS table_name, student_id, last_changed AS changed FROM test_results
    UNION ALL SELECT 'accommodations', student_id, last_changed FROM accommodations
) r WHERE NOT EXISTS (SELECT 1 FROM student_master m WHERE m.student_id = r.student_id) GROUP BY ALL
"""

LOCAL_ID_REPAIR = f"""
WITH {CLEAN_ASSESSMENTS},
unknown_ids AS (
    SELECT district, local_student_id, count(*) AS record_count
    FROM assessments ANTI JOIN student_master USING (district, local_student_id)
    WHERE local_student_id IS NOT NULL GROUP BY ALL
)
SELECT u.*, count(DISTINCT m.local_student_id) AS candidate_count,
    CASE WHEN candidate_count = 1 THEN min(m.local_student_id) END AS repaired_id
FROM unknown_ids u
LEFT JOIN student_master m ON m.district = u.district
    AND ltrim(trim(m.local_student_id, ' '), '0') = nullif(ltrim(trim(u.local_student_id, ' '), '0'), '')
GROUP BY u.district, u.local_student_id, u.record_count
"""

SUPPLEMENT_CONFLICTS = f"""
WITH {CLEAN_SUPPLEMENT},
cells AS (
    SELECT *, first_value(cell) OVER (PARTITION BY district, per_id, field_name ORDER BY row_id) AS kept_value
    FROM supplement UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_id, district, per_id))))
    WHERE per_id IS NOT NULL
)
SELECT district, per_id, field_name, kept_value, list_sort(list(DISTINCT cell)) AS lost_values
FROM cells WHERE cell IS NOT NULL AND cell IS DISTINCT FROM kept_value GROUP BY ALL
"""

HISTORY_EPISODE_ANOMALIES = f"""
WITH {DATED_HISTORY},
records AS (
    SELECT row_id, district, local_student_id, start_day, end_day FROM dated_history
    WHERE local_student_id IS NOT NULL
),
sound AS (SELECT * FROM records WHERE start_day <= coalesce(end_day, start_day))
SELECT row_id, 'end_without_start' AS anomaly, district, local_student_id
FROM records WHERE start_day IS NULL AND end_day IS NOT NULL
UNION
SELECT row_id, 'end_before_start', district, local_student_id FROM records WHERE end_day < start_day
UNION
SELECT e.row_id, 'overlap', district, local_student_id FROM sound e JOIN sound o USING (district, local_student_id)
WHERE (o.start_day, o.row_id) < (e.start_day, e.row_id) AND (o.end_day IS NULL OR o.end_day > e.start_day)
UNION
SELECT e.row_id, 'left_open', district, local_student_id FROM sound e JOIN sound o USING (district, local_student_id)
WHERE e.end_day IS NULL AND o.start_day > e.start_day
"""

CROSS_FEED_DISAGREEMENTS = f"""
WITH {CLEAN_SUPPLEMENT}, {CLEAN_HISTORY}, {LATEST_EPISODES},
by_roster AS (
    SELECT district, per_id AS local_student_id,
        first(lep_status ORDER BY row_id) IS NOT DISTINCT FROM '1' AS roster_learner
    FROM supplement GROUP BY ALL
),
by_history AS (
    SELECT district, local_student_id, last(lep_status ORDER BY row_id) IS NOT DISTINCT FROM '1' AS history_learner
    FROM history GROUP BY ALL
),
by_episodes AS (
    SELECT district, local_student_id,
        count(start_date) FILTER (elp_designation = 'Y' AND end_date IS NULL) > 0 AS episode_learner
    FROM newest GROUP BY ALL
)
SELECT * FROM by_roster
FULL JOIN by_history USING (district, local_student_id) FULL JOIN by_episodes USING (district, local_student_id)
WHERE local_student_id IS NOT NULL AND list_has_all([roster_learner, history_learner, episode_learner], [true, false])
"""
