"""DuckDB reference queries for the individual pipeline steps."""

from rollbook.plans.consolidation.sql import (
    CLASSIFIED_EPISODES,
    CLASSIFIED_ROSTER,
    CLASSIFIED_STUDENTS,
    DAYS_ENROLLED,
    HISTORY_SUMMARIES,
    IMPORT_METADATA_COLUMNS,
    RANKED_LEVEL,
    RECORD_ERROR_FLAGS,
    SCORE_SLOTS,
    TEST_LABELS,
    monitoring_year,
)
from rollbook.plans.corrections.sql import (
    ACCOMMODATION_PURGE,
    IN_MISFILED_SCOPE,
    PURGE_PREVIEW,
    RESULT_REASSIGNMENT,
)
from rollbook.plans.quality.sql import RULE_MATCH_FLAGS
from rollbook.plans.records.sql import DIRECTORY_SOURCES
from rollbook.sources.sql import (
    CLEAN_ASSESSMENTS,
    CLEAN_DEMOGRAPHICS,
    CLEAN_EPISODES,
    CLEAN_HISTORY,
    CLEAN_STUDENTS,
    CLEAN_SUPPLEMENT,
    CLEAN_USERS,
    DATED_ASSESSMENTS,
    DATED_HISTORY,
    NOW,
    parse_timestamp_sql,
)

_STUDENT_KEY = "district, local_student_id"

# Selections

STORED_RESULTS = "SELECT * FROM test_results"

CREDIT_DATES = (
    f"WITH {CLEAN_HISTORY} SELECT row_id, {_STUDENT_KEY}, bil_credit_date FROM history"
)

SUPPLEMENT_BY_ROSTER_ID = (
    f"WITH {CLEAN_SUPPLEMENT} SELECT * RENAME (per_id AS sourced_id) FROM supplement"
)

CURRENT_STUDENT_FIELDS = f"""
WITH {CLEAN_STUDENTS}
SELECT row_id, {_STUDENT_KEY}, first_name, last_name, school_code, student_status, grade, native_language,
    dyslexia_identified, dyslexia_dismissal_date
FROM students
"""

ASSESSMENT_LABELS = f"""
WITH {CLEAN_ASSESSMENTS}
SELECT * EXCLUDE (test_date, district_db_name, source_file)
FROM (SELECT row_id, {TEST_LABELS}, {IMPORT_METADATA_COLUMNS} FROM assessments)
"""

_NULL_SCORE_SLOTS = ", ".join(
    f"NULL::TEXT AS score{slot}_{part}"
    for slot in range(2, 8)
    for part in ("label", "type", "value")
)

SCALE_SCORE_LAYOUT = f"""
WITH {CLEAN_ASSESSMENTS}
SELECT row_id, local_student_id AS student_local_id, NULL::TEXT AS student_state_id, {TEST_LABELS},
    'Scale Score' AS score1_label, 'Scale' AS score1_type, oral_scaled_score AS score1_value, {_NULL_SCORE_SLOTS},
    {IMPORT_METADATA_COLUMNS}
FROM assessments
"""

FILLED_SCORE_SLOTS = (
    f"WITH {CLEAN_ASSESSMENTS} SELECT row_id, {SCORE_SLOTS} FROM assessments"
)

ASSESSMENT_VALIDATION_ERRORS = f"""
WITH {DATED_ASSESSMENTS}
SELECT row_id, district, file_path, fault
FROM (SELECT row_id, district, file_path, {RECORD_ERROR_FLAGS} FROM tests t)
UNPIVOT (found FOR fault IN (missing_id, unknown_student, missing_date, unreadable_date))
WHERE found
"""

ROSTER_STUDENT_ACCOUNTS = (
    f"WITH {CLEAN_USERS} SELECT * FROM users WHERE user_role = 'student'"
)

RESULTS_OF_REASSIGNED_TYPES = (
    "SELECT * FROM test_results WHERE assessment_type IN (77, 79, 84)"
)

NON_ENGLISH_SUPPLEMENT_ROWS = f"""
WITH {CLEAN_SUPPLEMENT}
SELECT * FROM supplement WHERE home_language IS DISTINCT FROM 'English' AND student_language IS DISTINCT FROM 'English'
"""

NON_NULL_ENTRY_DATES = f"""
WITH {CLEAN_HISTORY} SELECT row_id, {_STUDENT_KEY}, first_entry_dt FROM history WHERE first_entry_dt IS NOT NULL
"""

EPISODE_ROW_TYPES = f"""
WITH {CLEAN_EPISODES} SELECT row_id, {_STUDENT_KEY}, if(start_date IS NULL, 'non_learner', 'episode') AS kind FROM episodes
"""

CHANGES_ON_PURGE_DATE = (
    "SELECT * FROM accommodations WHERE last_changed::DATE = DATE '2022-02-15'"
)

# Merges

DEMOGRAPHICS_WITH_SUPPLEMENTS = f"""
WITH {CLEAN_DEMOGRAPHICS}, {CLEAN_SUPPLEMENT}
SELECT d.* RENAME (row_id AS row_id_x), s.* EXCLUDE (district, per_id) RENAME (row_id AS row_id_y)
FROM demographics d LEFT JOIN supplement s ON s.district = d.district AND s.per_id IS NOT DISTINCT FROM d.sourced_id
"""

DEMOGRAPHICS_WITH_ACCOUNTS = f"""
WITH {CLEAN_DEMOGRAPHICS}, {CLEAN_USERS}
SELECT d.* RENAME (row_id AS row_id_x, record_status AS record_status_x),
    u.* EXCLUDE (district, sourced_id) RENAME (row_id AS row_id_y, record_status AS record_status_y)
FROM demographics d
LEFT JOIN users u
    ON u.district = d.district AND u.sourced_id IS NOT DISTINCT FROM d.sourced_id AND user_role = 'student'
"""

MERGED_ROSTER = f"WITH {CLASSIFIED_ROSTER} SELECT * FROM merged_roster"

HISTORY_WITH_SCHOOL_SUMMARY = f"""
WITH {HISTORY_SUMMARIES}
SELECT row_id, if(local_student_id IS NULL, NULL, max_years) AS max_years,
    if(local_student_id IS NULL, NULL, entry_date) AS entry_date
FROM spanned
"""

PREVIEWED_ACCOMMODATIONS = f"SELECT * EXCLUDE (district) FROM ({PURGE_PREVIEW})"

ACCOMMODATIONS_BY_PURGE_ELIGIBILITY = """
SELECT if(student_id IN (SELECT student_id FROM student_master WHERE student_active = 0), 'purgeable', 'protected')
    AS side, *
FROM accommodations
"""

DIRECTORY_CANDIDATES = (
    f"WITH {DIRECTORY_SOURCES} SELECT * EXCLUDE (priority) FROM sources"
)

PASSTHROUGH_EPISODE_ROWS = f"""
WITH {CLASSIFIED_EPISODES} SELECT * FROM newest WHERE row_id IN (SELECT row_id FROM passed)
"""

# Reductions

DISTINCT_STUDENT_ROWS = (
    f"WITH {CLEAN_STUDENTS} SELECT DISTINCT * EXCLUDE (row_id) FROM students"
)

FIRST_SUPPLEMENT_ROWS = f"WITH {CLASSIFIED_ROSTER} SELECT * FROM first_supplement"

LAST_HISTORY_RECORDS = f"""
WITH {CLEAN_HISTORY} SELECT * FROM history QUALIFY row_id = max(row_id) OVER (PARTITION BY {_STUDENT_KEY})
"""

MAX_YEARS_IN_US_SCHOOLS = (
    f"WITH {HISTORY_SUMMARIES} SELECT {_STUDENT_KEY}, max_years FROM summaries"
)

ENTRY_DATES = (
    f"WITH {HISTORY_SUMMARIES} SELECT {_STUDENT_KEY}, entry_date FROM summaries"
)

EXIT_DATES = f"WITH {HISTORY_SUMMARIES} SELECT {_STUDENT_KEY}, last_start, last_end, exit_date FROM summaries"

FIRST_START_PER_RECORD = (
    f"WITH {HISTORY_SUMMARIES} SELECT row_id, first_start FROM spanned"
)

LAST_DATES_PER_RECORD = (
    f"WITH {HISTORY_SUMMARIES} SELECT row_id, last_start, last_end FROM spanned"
)

EXPORTED_START_DATES = f"WITH {CLASSIFIED_EPISODES} SELECT {_STUDENT_KEY}, lep_start_date FROM episode_students"

EXPORTED_END_DATES = f"WITH {CLASSIFIED_EPISODES} SELECT {_STUDENT_KEY}, current_end_date FROM episode_students"

DECIDING_FIELDS = f"WITH {CLASSIFIED_EPISODES} SELECT {_STUDENT_KEY}, COLUMNS('^current_') FROM episode_students"

EFFECTIVE_EPISODES = f"WITH {CLASSIFIED_EPISODES} SELECT * FROM deciding"

FORWARD_FILLED_RACES = (
    f"WITH {CLASSIFIED_EPISODES} SELECT row_id, {_STUDENT_KEY}, race FROM filled"
)

EPISODES_BY_END_TEXT = f"""
WITH {CLEAN_EPISODES}
SELECT row_id, end_date, row_number() OVER (ORDER BY end_date NULLS LAST, row_id) AS place FROM episodes
"""

# Fields

NORMALIZED_GRADES = f"WITH {CLEAN_USERS} SELECT row_id, grades, ltrim(grades, '0') AS stripped FROM users"

PROCESSED_FILE_FLAGS = "SELECT row_id, file_path, contains(file_path, '-processed') AS processed FROM oral_assessments"

DATABASE_NAMES = "SELECT row_id, district, 'DB-' || upper(district) AS district_db_name FROM oral_assessments"

RANKED_LEVELS = f"""
WITH {CLEAN_ASSESSMENTS} SELECT row_id, oral_prof_level, {RANKED_LEVEL} AS ranked_level FROM assessments
"""

MAPPED_TEST_DATES = f"""
WITH {CLEAN_ASSESSMENTS} SELECT row_id, oral_test_date AS with_column, '2022-03-01' AS without_column FROM assessments
"""

EPISODE_DATE_FLAGS = f"""
WITH {CLEAN_EPISODES} SELECT row_id, start_date IS NOT NULL AS has_start, end_date IS NULL AS lacks_end FROM episodes
"""

CLEANED_YEARS_IN_US_SCHOOLS = f"""
WITH {CLEAN_HISTORY}
SELECT row_id, years_in_us_schools, nullif(years_in_us_schools, 'Blank - Not Applicable') AS valid_years FROM history
"""

ENROLMENT_TIMES = f"""
WITH {CLEAN_SUPPLEMENT}
SELECT row_id, date_enrolled_district, {parse_timestamp_sql("date_enrolled_district")} AS enrolled_at FROM supplement
"""

DAYS_SINCE_ENROLMENT = f"""
WITH {CLEAN_SUPPLEMENT} SELECT row_id, date_enrolled_district, {DAYS_ENROLLED} AS days_enrolled FROM supplement
"""

FILES_AS_OF = f"SELECT file_id, modified_at, {NOW} AS as_of, modified_at <= as_of AS arrived FROM inbox_files"

ASSESSMENT_DEADLINES = f"""
WITH {DATED_HISTORY}
SELECT row_id, first_entry_dt, {NOW} - INTERVAL 60 DAY AS cutoff, coalesce(entry_at < cutoff, false) AS deadline_passed
FROM dated_history
"""

CLOSED_RECORD_FLAGS = f"""
WITH {DATED_HISTORY}
SELECT row_id, lep_start_date, lep_end_date, coalesce(end_at > start_at, false) AS ends_after_start FROM dated_history
"""

FORMATTED_END_DATES = f"""
WITH {DATED_HISTORY}
SELECT row_id, lep_end_date, strftime(end_at, '%Y-%m-%d') AS end_day, strftime(end_at, '%Y%m%d') AS end_stamp
FROM dated_history
"""

CHANGES_PER_DAY = """
SELECT year(last_changed)::INT AS change_year, month(last_changed)::INT AS change_month,
    day(last_changed)::INT AS change_day, count(*) AS record_count
FROM accommodations GROUP BY ALL
"""

EXIT_PATTERN_MATCHES = f"""
WITH {CLASSIFIED_STUDENTS}
SELECT row_id, {_STUDENT_KEY}, learner_status, regexp_matches(learner_status, 'Monitored|Exited') AS exited FROM classified
"""

# Statuses

MATCHED_STATUS_RULES = f"""
WITH {CLEAN_SUPPLEMENT} SELECT row_id, district, list_position({RULE_MATCH_FLAGS}, true) AS rule_no FROM supplement
"""

ROSTER_STATUSES = f"""
WITH {CLASSIFIED_ROSTER} SELECT district, sourced_id, lep_status, parent_permission_code, eb_status FROM roster
"""

ENROLMENT_WEEKS = f"""
WITH {CLASSIFIED_ROSTER} SELECT district, sourced_id, date_enrolled_district, days_in_district FROM roster
"""

EARLY_EDUCATION_FLAGS = f"""
WITH {CLASSIFIED_ROSTER} SELECT district, sourced_id, grades, iep, early_education FROM roster
"""

CREDIT_FLAGS = f"WITH {CLASSIFIED_STUDENTS} SELECT row_id, {_STUDENT_KEY}, bilingual_credit FROM classified"

HISTORY_STATUSES = f"WITH {CLASSIFIED_STUDENTS} SELECT row_id, {_STUDENT_KEY}, learner_status FROM classified"

DYSLEXIA_STATUSES = f"""
WITH {CLASSIFIED_STUDENTS} SELECT row_id, {_STUDENT_KEY}, dyslexia_identified, dyslexic_status FROM classified
"""

REPORTABLE_YEARS = f"WITH {CLASSIFIED_STUDENTS} SELECT row_id, {_STUDENT_KEY}, max_years, reported_years FROM classified"

SERVICE_FLAGS = f"""
WITH {CLASSIFIED_STUDENTS} SELECT row_id, {_STUDENT_KEY}, parent_permission_codes, receiving_services FROM classified
"""

EPISODE_STATUSES = f"WITH {CLASSIFIED_EPISODES} SELECT {_STUDENT_KEY}, learner_status FROM episode_students"

IMPORTED_PERMISSION_CODES = f"""
WITH {CLASSIFIED_EPISODES}
SELECT {_STUDENT_KEY}, current_parent_permission_code, final_permission_code FROM episode_students
"""

MONITORING_YEARS = f"""
WITH {HISTORY_SUMMARIES}
SELECT {_STUDENT_KEY}, exit_date, {monitoring_year("last_end")} AS monitoring_year
FROM summaries WHERE exit_date IS NOT NULL
"""

# Changes

MISFILED_BACKUP = (
    f"SELECT * FROM test_results WHERE student_id = 15812 AND {IN_MISFILED_SCOPE}"
)

REASSIGNMENT_DRY_RUN = RESULT_REASSIGNMENT

PURGE_DRY_RUN = ACCOMMODATION_PURGE

_STAGES = f"SELECT 'before' AS stage, * FROM test_results UNION ALL SELECT 'after', * FROM ({RESULT_REASSIGNMENT})"

REASSIGNMENT_BEFORE_AND_AFTER = f"""
SELECT * FROM ({_STAGES}) WHERE student_id = if(stage = 'before', 15812, 16096) AND {IN_MISFILED_SCOPE}
"""

_COUNTS = f"""count(*) AS table_rows, count(*) FILTER (student_id = 15812 AND {IN_MISFILED_SCOPE}) AS matching_rows,
    count(*) FILTER (student_id = 16096 AND {IN_MISFILED_SCOPE}) AS target_rows"""

REASSIGNMENT_COUNTS = f"""
SELECT 'before' AS stage, {_COUNTS} FROM test_results UNION ALL SELECT 'after', {_COUNTS} FROM ({RESULT_REASSIGNMENT})
"""

# Outputs

EPISODE_EXPORT_ROWS = f"WITH {CLASSIFIED_EPISODES} SELECT * FROM episode_students"

ROSTER_EXPORT_ROWS = f"""
WITH {CLASSIFIED_ROSTER}
SELECT * REPLACE (nullif(district, '') AS district, nullif(grades, '') AS grades), '20220301' AS run_date FROM roster
"""
