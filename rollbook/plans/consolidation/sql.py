"""DuckDB SQL reference queries for the expected output of the consolidation jobs."""

from rollbook.sources.sql import (
    CLEAN_DEMOGRAPHICS,
    CLEAN_STUDENTS,
    CLEAN_SUPPLEMENT,
    CLEAN_USERS,
    DATED_ASSESSMENTS,
    DATED_HISTORY,
    LATEST_EPISODES,
    NOW,
    parse_timestamp_sql,
)


def monitoring_year(exited_at: str) -> str:
    """Return a SQL expression that derives a student's monitoring status from the `exited_at` timestamp."""
    return f"""CASE
        WHEN {exited_at} > {NOW} - INTERVAL 1 YEAR THEN 'Monitored_Year_1'
        WHEN {exited_at} > {NOW} - INTERVAL 2 YEAR THEN 'Monitored_Year_2'
        WHEN {exited_at} > {NOW} - INTERVAL 3 YEAR THEN 'Monitored_Year_3'
        WHEN {exited_at} > {NOW} - INTERVAL 4 YEAR THEN 'Monitored_Year_4'
        WHEN {exited_at} IS NOT NULL THEN 'Fully_Exited' END"""


DAYS_ENROLLED = f"floor(epoch({NOW} - {parse_timestamp_sql('date_enrolled_district')}) / 86400)::INT"

ENROLMENT_WEEK = """CASE WHEN days_enrolled <= 28 THEN 'Week ' || greatest(1, ceil(days_enrolled / 7)::INT)
    ELSE 'Beyond 4 Weeks' END"""

RANKED_LEVEL = """coalesce(
    list_position(['Beginning', 'Intermediate', 'Early Intermediate', 'Early Advanced', 'Advanced'], oral_prof_level)
        || ' - ' || oral_prof_level,
    oral_prof_level)"""

FIRST_ROSTER_ROWS = f"""{CLEAN_SUPPLEMENT}, {CLEAN_USERS},
first_supplement AS (SELECT * FROM supplement QUALIFY row_id = min(row_id) OVER (PARTITION BY district, per_id)),
first_account AS (
    SELECT * FROM users WHERE user_role = 'student'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY district, sourced_id)
)"""

CLASSIFIED_ROSTER = f"""{CLEAN_DEMOGRAPHICS}, {FIRST_ROSTER_ROWS},
merged_roster AS (
    SELECT d.district, d.sourced_id, d.record_status AS record_status_x, birth_date, sex,
        s.* EXCLUDE (row_id, district, per_id), u.record_status AS record_status_y,
        u.* EXCLUDE (row_id, district, sourced_id, record_status)
    FROM (SELECT * FROM demographics QUALIFY row_id = min(row_id) OVER (PARTITION BY district, sourced_id)) d
    LEFT JOIN first_supplement s ON s.district = d.district AND s.per_id IS NOT DISTINCT FROM d.sourced_id
    LEFT JOIN first_account u ON u.district = d.district AND u.sourced_id IS NOT DISTINCT FROM d.sourced_id
),
roster AS (
    SELECT * EXCLUDE (days_enrolled),
        CASE WHEN parent_permission_code = 'C' THEN 'Parent Denial'
            WHEN lep_status IS NULL THEN 'Never Identified'
            WHEN lep_status = '1' THEN 'EB'
            WHEN lep_status = '0' THEN 'Did Not Qualify'
            WHEN lep_status = '5' THEN 'Exited_Monitored_Complete'
            ELSE 'Monitored_Year_' || list_position(['F', 'S', '3', '4'], lep_status) END AS eb_status,
        CASE WHEN eb_status = 'Never Identified' AND home_language IS DISTINCT FROM 'English'
            AND student_language IS DISTINCT FROM 'English' THEN {ENROLMENT_WEEK} END AS days_in_district,
        CASE WHEN eb_status = 'EB' AND grades = 'PK' AND iep IN ('Yes', 'No') THEN iep END AS early_education
    FROM (SELECT * REPLACE (ltrim(grades, '0') AS grades), {DAYS_ENROLLED} AS days_enrolled FROM merged_roster)
)"""

ROSTER_CONSOLIDATION = f"""
WITH {CLASSIFIED_ROSTER}
SELECT district, sourced_id, sex, school_code, grades, eb_status, days_in_district, early_education FROM roster
"""

HISTORY_SUMMARIES = f"""{DATED_HISTORY},
spanned AS (
    SELECT *, max(nullif(years_in_us_schools, 'Blank - Not Applicable')) OVER student AS max_years,
        min(entry_at) OVER student AS entry_date,
        min(start_at) FILTER (local_student_id IS NOT NULL) OVER student AS first_start,
        max(start_at) FILTER (local_student_id IS NOT NULL) OVER student AS last_start,
        max(end_at) FILTER (local_student_id IS NOT NULL) OVER student AS last_end,
        first_value(bil_credit_date) OVER (student ORDER BY row_id) AS first_credit_date,
        max(row_id) OVER student AS last_row_id
    FROM dated_history WINDOW student AS (PARTITION BY district, local_student_id)
),
summaries AS (
    SELECT *, CASE WHEN last_end > last_start THEN strftime(last_end, '%Y-%m-%d') END AS exit_date,
        if(first_credit_date IS NULL, 'N', 'Y') AS bilingual_credit
    FROM spanned WHERE row_id = last_row_id
)"""

CLASSIFIED_STUDENTS = f"""{CLEAN_STUDENTS}, {HISTORY_SUMMARIES},
with_status AS (
    SELECT s.row_id, s.district, s.local_student_id, school_code, grade, student_status, dyslexia_identified,
        dyslexia_dismissal_date, h.home_lang, h.years_in_us_schools, parent_permission_codes, max_years,
        bilingual_credit,
        CASE WHEN last_end > last_start THEN {monitoring_year("last_end")}
            WHEN refused_services = 'TRUE' THEN 'Parent Denial'
            WHEN parent_permission_codes = '3' THEN 'TDNQ'
            WHEN parent_permission_codes = 'G' THEN 'Exited-Monitored'
            WHEN parent_permission_codes = 'E' OR lep_status = '1' OR last_start IS NOT NULL
                OR program_participation = 'Student Participates in an ESL Program' THEN 'ELL'
            WHEN coalesce(native_language, '98') = '98' AND coalesce(h.home_lang, '98') = '98'
                THEN 'Never Identified as EL'
            WHEN entry_date < {NOW} - INTERVAL 60 DAY THEN 'TDNQ'
            WHEN entry_date > {NOW} - INTERVAL 60 DAY AND lep_status = '0' THEN 'Action Required'
            ELSE 'Lang Other than Eng or Blank' END AS learner_status
    FROM students s
    LEFT JOIN summaries h ON h.district = s.district AND h.local_student_id IS NOT DISTINCT FROM s.local_student_id
),
classified AS (
    SELECT *,
        CASE WHEN dyslexia_identified = 'No' THEN 'Not Dyslexic'
            WHEN dyslexia_identified = 'Yes' THEN if(dyslexia_dismissal_date IS NULL, 'Dyslexic', 'Not Dyslexic')
            ELSE dyslexia_identified END AS dyslexic_status,
        CASE WHEN learner_status NOT IN ('ELL', 'Parent Denial', 'Action Required') THEN ''
            WHEN grade IN ('EE', 'PK', 'K') THEN 'N/A' ELSE max_years END AS reported_years,
        if(parent_permission_codes IN ('E', '3') OR (parent_permission_codes <> 'G' AND learner_status = 'ELL'),
            'Yes', 'No') AS receiving_services
    FROM with_status
),
exported AS (SELECT * FROM classified WHERE learner_status <> 'Never Identified as EL')"""

HISTORY_CONSOLIDATION = f"""
WITH {CLASSIFIED_STUDENTS}
SELECT DISTINCT district, local_student_id, school_code, grade, home_lang, parent_permission_codes, learner_status
FROM exported
"""

HISTORY_STUDENT_SUMMARY = f"""
WITH {HISTORY_SUMMARIES}
SELECT district, local_student_id, last_row_id, lep_status, max_years, entry_date, first_start, last_start,
    last_end, exit_date, bilingual_credit
FROM summaries
"""

HISTORY_SERVICE_ATTRIBUTES = f"""
WITH {CLASSIFIED_STUDENTS}
SELECT DISTINCT district, local_student_id, learner_status, dyslexic_status, reported_years, receiving_services
FROM exported
"""

ACTIVE_LEARNER_YEARS = f"""
WITH {CLASSIFIED_STUDENTS}
SELECT DISTINCT district, local_student_id, learner_status,
    regexp_matches(learner_status, 'Monitored|Exited') AS exited,
    CASE WHEN NOT exited THEN years_in_us_schools END AS years_in_us_schools
FROM exported WHERE student_status = 'A'
"""

CLASSIFIED_EPISODES = f"""{LATEST_EPISODES},
filled AS (
    SELECT * REPLACE (last_value(race IGNORE NULLS) OVER (PARTITION BY district ORDER BY row_id) AS race) FROM newest
),
passed AS (
    SELECT *, max(start_date) OVER (PARTITION BY district, local_student_id) AS lep_start_date FROM filled
    QUALIFY row_number() OVER (PARTITION BY district, local_student_id ORDER BY start_date IS NULL, row_id) = 1
),
deciding AS (
    SELECT * FROM newest WHERE start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY district, local_student_id ORDER BY end_date DESC NULLS FIRST, row_id DESC) = 1
),
episode_students AS (
    SELECT p.* EXCLUDE (row_id, file_name, modified_at), d.end_date AS current_end_date,
        d.years_in_us_schools AS current_years_in_us_schools, d.elp_designation AS current_elp_designation,
        d.parent_permission_code AS current_parent_permission_code,
        CASE WHEN d.parent_permission_code = 'C' THEN 'Parent Denial'
            WHEN d.elp_designation IS DISTINCT FROM 'Y' THEN 'Non-EB'
            WHEN d.end_date IS NULL THEN 'EB'
            ELSE {monitoring_year("ended_at")} END AS learner_status,
        if(learner_status LIKE 'Monitored%' OR learner_status = 'Fully_Exited', ' ', d.parent_permission_code)
            AS final_permission_code
    FROM passed p
    LEFT JOIN (SELECT *, {parse_timestamp_sql("end_date")} AS ended_at FROM deciding) d
        ON d.district = p.district AND d.local_student_id IS NOT DISTINCT FROM p.local_student_id
)"""

EPISODE_CONSOLIDATION = f"""
WITH {CLASSIFIED_EPISODES}
SELECT district, local_student_id, race, lep_start_date, current_end_date AS end_date,
    current_years_in_us_schools AS years_in_us_schools, current_elp_designation AS elp_designation,
    current_parent_permission_code AS parent_permission_code, learner_status, final_permission_code
FROM episode_students
"""

EPISODE_CALENDAR_ORDER = f"""
WITH {LATEST_EPISODES},
dated AS (SELECT *, {parse_timestamp_sql("start_date")} AS start_at, {parse_timestamp_sql("end_date")} AS end_at FROM newest)
SELECT district, local_student_id, min(start_at) OVER student AS first_start, end_at AS last_end,
    parent_permission_code,
    end_at IS NOT NULL AND first_value(end_at) OVER (student ORDER BY end_date DESC) <> end_at AS text_order_wrong
FROM dated WHERE local_student_id IS NOT NULL AND start_at IS NOT NULL
WINDOW student AS (PARTITION BY district, local_student_id)
QUALIFY row_number() OVER (student ORDER BY end_at DESC NULLS FIRST, row_id DESC) = 1
"""

TEST_LABELS = """grade_assessed AS student_grade_level, grade_assessed AS test_grade_level,
    oral_test_date AS test_date, 'IPT' AS test_name, 'IPT I-Oral Spanish' AS test_type_name,
    'SLA' AS test_subject_name"""

SCORE_SLOTS = f"""'Scale Score' AS score1_label, 'Scale' AS score1_type, oral_scaled_score AS score1_value,
    'Performance Level' AS score2_label, 'Level' AS score2_type, {RANKED_LEVEL} AS score2_value,
    'Percentile Score' AS score3_label, 'Scale' AS score3_type, oral_percentile AS score3_value,
    'Oral Raw Score' AS score4_label, 'Scale' AS score4_type, oral_raw_score AS score4_value,
    'Score Level' AS score5_label, 'Level' AS score5_type, oral_score_level AS score5_value,
    'NCE Score' AS score6_label, 'Scale' AS score6_type, oral_plac_nce AS score6_value,
    'Oral Levels Taken' AS score7_label, 'Level' AS score7_type, oral_levels_taken AS score7_value"""

IMPORT_METADATA_COLUMNS = """'0' AS test_id, '0' AS test_type_id, '0' AS test_subject_id,
    'DB-' || upper(district) AS district_db_name, string_split(file_path, '/')[-1] AS source_file"""

ASSESSMENT_CONFORMANCE = f"""
WITH {DATED_ASSESSMENTS}
SELECT row_id, local_student_id AS student_local_id, {TEST_LABELS}, {SCORE_SLOTS}, {IMPORT_METADATA_COLUMNS} FROM unprocessed
"""

# Validation error flags for a test record aliased as `t`.
RECORD_ERROR_FLAGS = """t.local_student_id IS NULL AS missing_id,
    t.local_student_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM student_master m WHERE m.district = t.district AND m.local_student_id = t.local_student_id
    ) AS unknown_student,
    oral_test_date IS NULL AS missing_date, oral_test_date IS NOT NULL AND tested_at IS NULL AS unreadable_date"""

ASSESSMENT_QUALITY_REPORT = f"""
WITH {DATED_ASSESSMENTS}
SELECT district, file_path, modified_at, count(*) AS record_count, count(*) FILTER (missing_id) AS missing_ids,
    count(*) FILTER (unknown_student) AS unknown_students, count(*) FILTER (missing_date) AS missing_dates,
    count(*) FILTER (unreadable_date) AS unreadable_dates,
    count(*) FILTER (NOT (missing_id OR unknown_student OR missing_date OR unreadable_date)) AS clean_records,
    clean_records = record_count AS passed
FROM (SELECT *, {RECORD_ERROR_FLAGS} FROM unprocessed t) GROUP BY district, file_path, modified_at
"""

ASSESSMENT_SCORES_LONG = f"""
WITH {DATED_ASSESSMENTS},
slots AS (
    SELECT row_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS slot_no, unnest([*COLUMNS('_label$')]) AS score_label,
        unnest([*COLUMNS('_type$')]) AS score_type, unnest([*COLUMNS('_value$')]) AS score_value
    FROM (SELECT row_id, {SCORE_SLOTS} FROM unprocessed)
)
SELECT *, CASE WHEN score_type = 'Scale' AND regexp_full_match(score_value, '[0-9]{{1,4}}')
    THEN score_value::INT END AS score_number
FROM slots WHERE score_value IS NOT NULL
"""
