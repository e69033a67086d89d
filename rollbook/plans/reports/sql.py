"""DuckDB reference queries that define the expected output of the exact (non-approximate) program reports."""

from rollbook.plans.consolidation.sql import (
    CLASSIFIED_STUDENTS,
    DAYS_ENROLLED,
    ENROLMENT_WEEK,
    FIRST_ROSTER_ROWS,
    HISTORY_STUDENT_SUMMARY,
)
from rollbook.sources.sql import (
    CLEAN_STUDENTS,
    DATED_ASSESSMENTS,
    DATED_HISTORY,
    NOW,
    TODAY,
)

IDENTIFICATION_BACKLOG = f"""
WITH {FIRST_ROSTER_ROWS},
waiting AS (
    SELECT s.district, school_code, {DAYS_ENROLLED} AS days_enrolled
    FROM first_supplement s LEFT JOIN first_account u ON u.district = s.district AND u.sourced_id = s.per_id
    WHERE per_id IS NOT NULL AND lep_status IS NULL AND parent_permission_code IS DISTINCT FROM 'C'
        AND home_language IS DISTINCT FROM 'English' AND student_language IS DISTINCT FROM 'English'
)
SELECT district, school_code, {ENROLMENT_WEEK} AS wait_bucket, count(*) AS student_count,
    max(days_enrolled) AS longest_wait
FROM waiting GROUP BY ALL
"""

UPCOMING_STATUS_CHANGES = f"""
WITH {CLASSIFIED_STUDENTS},
later AS (
    WITH {CLASSIFIED_STUDENTS.replace(NOW, f"({NOW} + INTERVAL 30 DAY)")}
    SELECT row_id, learner_status AS coming_status FROM classified
)
SELECT DISTINCT district, local_student_id, school_code, learner_status, coming_status
FROM classified JOIN later USING (row_id) WHERE coming_status <> learner_status
"""

PROGRAM_SPELLS = f"""
WITH {DATED_HISTORY},
covering AS (
    SELECT district, local_student_id, start_day, least(end_day, {TODAY}) AS last_day
    FROM dated_history WHERE local_student_id IS NOT NULL AND start_day <= last_day
),
openings AS (
    SELECT DISTINCT district, local_student_id, start_day AS spell_start FROM covering e
    WHERE NOT EXISTS (
        SELECT 1 FROM covering o WHERE o.district = e.district AND o.local_student_id = e.local_student_id
            AND e.start_day - 1 BETWEEN o.start_day AND o.last_day)
),
spells AS (
    SELECT e.district, e.local_student_id, spell_start, max(last_day) AS spell_end, count(*) AS episode_count
    FROM covering e ASOF JOIN openings o
        ON o.district = e.district AND o.local_student_id = e.local_student_id AND e.start_day >= o.spell_start
    GROUP BY ALL
)
SELECT district, local_student_id, (row_number() OVER student)::INT AS spell_no, spell_start, spell_end,
    episode_count, (spell_start - lag(spell_end) OVER student - 1)::INT AS gap_days
FROM spells WINDOW student AS (PARTITION BY district, local_student_id ORDER BY spell_start)
"""

MONTHLY_LEARNER_CENSUS = f"""
WITH {DATED_HISTORY},
present AS (
    SELECT DISTINCT district, local_student_id, census_day FROM (
        SELECT *, unnest(generate_series(date_trunc('month', start_day), {TODAY}, INTERVAL 1 MONTH))::DATE
            AS census_day
        FROM dated_history WHERE local_student_id IS NOT NULL
    ) WHERE start_day <= census_day AND (end_day IS NULL OR end_day >= census_day)
),
compared AS (
    SELECT district, local_student_id, census_day, bool_or(is_now) AS is_in, bool_or(NOT is_now) AS was_in
    FROM (
        SELECT *, true AS is_now FROM present
        UNION ALL SELECT district, local_student_id, (census_day + INTERVAL 1 MONTH)::DATE, false FROM present
    ) WHERE census_day <= {TODAY} GROUP BY ALL
)
SELECT district, census_day, count(*) FILTER (is_in) AS learner_count,
    count(*) FILTER (NOT was_in) AS joined_count, count(*) FILTER (NOT is_in) AS left_count
FROM compared GROUP BY ALL
"""

TIME_TO_EXIT_CURVE = f"""
WITH {DATED_HISTORY},
learners AS (
    SELECT last(home_lang ORDER BY row_id) AS home_lang,
        coalesce(max(end_day) > max(start_day) AND max(end_day) <= {TODAY}, false) AS exited,
        ((if(exited, max(end_day), {TODAY}) - min(start_day)) // 365 + 1)::INT AS program_year
    FROM dated_history WHERE local_student_id IS NOT NULL
    GROUP BY district, local_student_id HAVING min(start_day) <= {TODAY}
),
program_years AS (
    SELECT DISTINCT home_lang, program_year,
        count(*) OVER (PARTITION BY home_lang ORDER BY program_year DESC) AS at_risk,
        count(*) FILTER (exited) OVER (PARTITION BY home_lang, program_year) AS exit_count
    FROM learners
)
SELECT *, product(1 - exit_count / at_risk) OVER (PARTITION BY home_lang ORDER BY program_year) AS remaining_share
FROM program_years
"""

PROGRAM_STATUS_AT_TEST = f"""
WITH {DATED_HISTORY}, {DATED_ASSESSMENTS},
pairs AS (
    SELECT t.row_id, h.row_id AS episode, test_day, start_day,
        test_day BETWEEN start_day AND coalesce(end_day, test_day) AS covers
    FROM tests t LEFT JOIN dated_history h USING (district, local_student_id)
    WHERE t.local_student_id IS NOT NULL AND test_day IS NOT NULL
)
SELECT row_id, last(episode ORDER BY start_day, episode) FILTER (covers) AS history_row_id,
    (min(test_day - start_day) FILTER (covers))::INT AS days_since_start,
    CASE WHEN bool_or(covers) THEN 'in_program' WHEN bool_or(start_day <= test_day) THEN 'after_exit'
        WHEN count(start_day) > 0 THEN 'before_start' ELSE 'no_episode' END AS program_state
FROM pairs GROUP BY row_id
"""

_CURRENT_LEARNERS = f"""{CLEAN_STUDENTS}, {DATED_HISTORY}, {DATED_ASSESSMENTS},
learners AS (
    SELECT district, local_student_id, max(start_day) AS last_start FROM dated_history
    SEMI JOIN (SELECT * FROM students WHERE student_status = 'A') USING (district, local_student_id)
    GROUP BY ALL HAVING coalesce(max(end_day), last_start) <= last_start
)"""

UNTESTED_LEARNERS = f"""
WITH {_CURRENT_LEARNERS}
SELECT district, local_student_id, last_start, max(test_day) FILTER (test_day < DATE '2021-08-01') AS last_test
FROM learners LEFT JOIN tests USING (district, local_student_id)
GROUP BY ALL HAVING count(*) FILTER (test_day BETWEEN DATE '2021-08-01' AND {TODAY}) = 0
"""

RECLASSIFICATION_CANDIDATES = f"""
WITH {_CURRENT_LEARNERS}
SELECT district, local_student_id, last_start, max(test_day) AS last_test
FROM learners JOIN tests USING (district, local_student_id) WHERE test_day BETWEEN DATE '2021-08-01' AND {TODAY}
GROUP BY ALL HAVING last(oral_prof_level ORDER BY tested_at, row_id) = 'Advanced'
"""

PROFICIENCY_TRANSITIONS = f"""
WITH {DATED_ASSESSMENTS},
yearly AS (
    SELECT district, local_student_id, year(test_day - INTERVAL 7 MONTH)::INT AS school_year,
        last(oral_prof_level ORDER BY tested_at, row_id) AS reached
    FROM tests WHERE tested_at IS NOT NULL
        AND oral_prof_level IN ('Beginning', 'Early Intermediate', 'Intermediate', 'Early Advanced', 'Advanced')
    GROUP BY ALL
),
moves AS (
    SELECT district, b.school_year, a.reached AS from_level, b.reached AS to_level, count(*) AS student_count
    FROM yearly a JOIN yearly b USING (district, local_student_id)
    WHERE b.school_year = a.school_year + 1 GROUP BY ALL
)
SELECT *, student_count / sum(student_count) OVER (PARTITION BY district, school_year, from_level) AS student_share
FROM moves
"""

SCORE_ROLLUP = """
WITH results AS (
    SELECT *, year(assessment_date)::INT AS test_year,
        (SELECT min(district) FROM student_master m WHERE m.student_id = r.student_id) AS district
    FROM test_results r WHERE assessment_type IS NOT NULL AND assessment_date IS NOT NULL
)
SELECT (3 - grouping(assessment_type) - grouping(test_year) - grouping(district))::INT AS detail_level,
    assessment_type, test_year, district, count(*) AS result_count, count(DISTINCT student_id) AS student_count,
    avg(scale_score) AS mean_score
FROM results GROUP BY ROLLUP (assessment_type, test_year, district) HAVING count(*) > 0
"""

FORMER_LEARNER_OUTCOMES = f"""
WITH owners AS (
    SELECT * FROM student_master WHERE local_student_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY district, local_student_id) = 1
),
staged AS (
    SELECT *, assessment_date::DATE AS day, exit_date::DATE AS exit_day,
        (strftime(day, '%Y%m%d')::INT - strftime(exit_day, '%Y%m%d')::INT) // 10000 AS years,
        CASE WHEN first_start IS NULL THEN 'Never Served' WHEN day < first_start::DATE THEN 'Before Program'
            WHEN exit_day IS NULL OR day <= exit_day THEN 'Not Exited'
            WHEN years < 4 THEN 'Monitored_Year_' || (years + 1) ELSE 'Fully_Exited' END AS stage
    FROM test_results JOIN owners USING (student_id)
    LEFT JOIN ({HISTORY_STUDENT_SUMMARY}) USING (district, local_student_id)
    WHERE assessment_type IS NOT NULL AND assessment_date IS NOT NULL AND scale_score IS NOT NULL
        AND district IN (SELECT district FROM program_history)
)
SELECT *, max(mean_score) FILTER (stage = 'Never Served') OVER (PARTITION BY district, assessment_type, test_year)
    AS peer_score
FROM (
    SELECT district, assessment_type, year(day)::INT AS test_year, stage, count(*) AS result_count,
        count(DISTINCT student_id) AS student_count, avg(scale_score) AS mean_score
    FROM staged GROUP BY ALL
)
"""
