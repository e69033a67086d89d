"""DuckDB SQL for the rows each model scores and their known outcomes. The predictions can't be expressed in SQL."""

from rollbook.plans.identity.sql import VALID_TICKETS
from rollbook.sources.sql import DATED_HISTORY

TESTS_TO_LEVEL = """
SELECT row_id, coalesce(right(local_student_id, 1) IN ('0', '5'), false) AS held_out,
    CASE WHEN oral_prof_level IN ('Beginning', 'Early Intermediate', 'Intermediate', 'Early Advanced', 'Advanced')
        THEN oral_prof_level END AS known_level
FROM oral_assessments WHERE held_out OR known_level IS NULL
"""

SCORES_TO_FORECAST = """
SELECT student_id, assessment_type, arg_max(score, test_year) FILTER (test_year < 2021) AS previous_score,
    max(score) FILTER (test_year = 2021) AS actual_score
FROM (
    SELECT student_id, assessment_type, year(assessment_date) AS test_year, avg(scale_score) AS score
    FROM test_results WHERE student_id IS NOT NULL AND assessment_type IS NOT NULL AND scale_score IS NOT NULL
    GROUP BY ALL
) GROUP BY ALL HAVING previous_score IS NOT NULL
"""

LEARNERS_TO_FOLLOW = f"""
WITH {DATED_HISTORY}
SELECT district, local_student_id, coalesce(exit_day < DATE '2022-03-01', false) AS exited
FROM (
    SELECT district, local_student_id, CASE WHEN max(end_day) > max(start_day) THEN max(end_day) END AS exit_day
    FROM dated_history WHERE local_student_id IS NOT NULL GROUP BY ALL HAVING min(start_day) < DATE '2021-03-01'
) WHERE exit_day IS NULL OR exit_day >= DATE '2021-03-01'
"""

PAIRS_TO_SCORE = f"""
WITH RECURSIVE {VALID_TICKETS},
links AS (
    SELECT unnest([from_student_id, to_student_id]) AS one, unnest([to_student_id, from_student_id]) AS other
    FROM usable
),
connected AS (
    SELECT one, other FROM links
    UNION
    SELECT connected.one, links.other FROM connected JOIN links ON links.one = connected.other
)
SELECT DISTINCT a.student_id AS student_id_a, b.student_id AS student_id_b, one IS NOT NULL AS ticketed,
    a.student_id % 5 = 0 AS held_out
FROM student_master a JOIN student_master b USING (district, birth_date)
LEFT JOIN connected ON one = a.student_id AND other = b.student_id
WHERE a.student_id < b.student_id AND (
    nullif(lower(trim(a.given_name, ' ')), '') = lower(trim(b.given_name, ' '))
    OR nullif(lower(trim(a.family_name, ' ')), '') = lower(trim(b.family_name, ' ')))
"""
