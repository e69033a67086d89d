"""DuckDB reference queries for the expected output of the correction jobs."""

from rollbook.plans.identity.sql import RESOLVED_CHAINS, VALID_TICKETS
from rollbook.sources.sql import CLEAN_STUDENTS, DATED_ASSESSMENTS

IN_MISFILED_SCOPE = (
    "assessment_date = TIMESTAMP '2021-05-01' AND assessment_type IN (77, 79, 84)"
)

RESULT_REASSIGNMENT = f"""
SELECT * REPLACE (
    if(student_id = 15812 AND {IN_MISFILED_SCOPE}, 16096, student_id) AS student_id,
    if(student_id = 15812 AND {IN_MISFILED_SCOPE}, '247847', last_changed_by) AS last_changed_by)
FROM test_results
"""

REASSIGNMENT_PRECHECK = f"""
WITH {VALID_TICKETS},
scoped AS (
    SELECT request_id, assessment_type, count(*) FILTER (student_id = from_student_id) AS moving,
        count(*) FILTER (student_id = to_student_id) AS target
    FROM (SELECT *, unnest([from_student_id, to_student_id]) AS student_id FROM usable)
    JOIN test_results USING (student_id, assessment_date)
    WHERE assessment_type IS NOT NULL AND list_contains(assessment_types, assessment_type) GROUP BY ALL
),
counts AS (
    SELECT request_id, coalesce(sum(moving), 0)::BIGINT AS moving_rows, coalesce(sum(target), 0)::BIGINT AS target_rows,
        coalesce(sum(moving) FILTER (target > 0), 0)::BIGINT AS clashing_rows
    FROM usable LEFT JOIN scoped USING (request_id) GROUP BY ALL
)
SELECT DISTINCT request_id, moving_rows IS NOT NULL AS usable, moving_rows, target_rows, clashing_rows,
    moving_rows + target_rows AS rows_after
FROM correction_requests LEFT JOIN counts USING (request_id) WHERE request_kind = 'reassign'
"""

# Each result matched by a ticket, joined to its earliest matching ticket.
FIRST_MOVES = f"""{VALID_TICKETS},
matches AS (
    SELECT result_id, request_id, to_student_id, requested_by, r.assessment_date, assessment_type
    FROM test_results r JOIN usable u ON from_student_id = student_id AND u.assessment_date = r.assessment_date
    WHERE assessment_type IS NOT NULL AND list_contains(assessment_types, assessment_type)
),
first_moves AS (SELECT * FROM matches QUALIFY request_id = min(request_id) OVER (PARTITION BY result_id))"""

BATCH_REASSIGNMENT = f"""
WITH {FIRST_MOVES}
SELECT result_id, coalesce(to_student_id, student_id) AS student_id, r.assessment_date, r.assessment_type,
    if(request_id IS NULL, last_changed_by, requested_by) AS last_changed_by, request_id
FROM test_results r LEFT JOIN first_moves USING (result_id)
"""

REASSIGNMENT_ROLLBACK = f"""
WITH {FIRST_MOVES},
clashing AS (
    SELECT DISTINCT request_id, true AS undone
    FROM first_moves JOIN test_results r USING (assessment_date, assessment_type) WHERE r.student_id = to_student_id
)
SELECT result_id, request_id, if(undone, 'rolled_back', 'committed') AS outcome,
    if(undone, student_id, to_student_id) AS student_id, if(undone, last_changed_by, requested_by) AS last_changed_by
FROM first_moves JOIN test_results USING (result_id) LEFT JOIN clashing USING (request_id)
"""

REASSIGNMENT_REPLAY = f"""
WITH RECURSIVE {FIRST_MOVES},
journeys AS (
    SELECT *, 1 AS move_count FROM first_moves
    UNION ALL
    SELECT result_id, u.request_id, u.to_student_id, u.requested_by, j.assessment_date, assessment_type, move_count + 1
    FROM journeys j JOIN usable u ON u.from_student_id = j.to_student_id AND u.assessment_date = j.assessment_date
    WHERE u.request_id > j.request_id AND list_contains(assessment_types, assessment_type)
    QUALIFY u.request_id = min(u.request_id) OVER (PARTITION BY result_id)
)
SELECT result_id, r.student_id AS original_student_id, to_student_id AS student_id, requested_by AS last_changed_by,
    move_count, request_id AS last_request_id
FROM journeys JOIN test_results r USING (result_id)
QUALIFY move_count = max(move_count) OVER (PARTITION BY result_id)
"""

ACCOMMODATION_PURGE = """
SELECT * FROM accommodations a
WHERE NOT EXISTS (
    SELECT 1 FROM student_master m WHERE m.student_id = a.student_id AND student_active = 0
        AND accommodation_code = 1 AND last_changed::DATE = DATE '2022-02-15')
"""

PURGE_PREVIEW = """
SELECT student_id, district, a.* EXCLUDE (student_id) FROM accommodations a JOIN student_master USING (student_id)
WHERE student_active = 0 AND accommodation_code = 1 AND last_changed::DATE = DATE '2022-02-15'
"""

# Every accommodation, with the earliest purge ticket that deletes it, if any.
TICKETED_ACCOMMODATIONS = """ticketed AS (
    SELECT *, (
        SELECT min(request_id) FROM correction_requests t JOIN student_master m USING (district)
        WHERE request_kind = 'purge' AND student_active = 0 AND m.student_id = a.student_id
            AND t.accommodation_code = a.accommodation_code AND changed_on = a.last_changed::DATE
    ) AS request_id
    FROM accommodations a
)"""

BATCH_PURGE = f"""
WITH {TICKETED_ACCOMMODATIONS}
SELECT request_id, district, count(student_id) AS deleted_rows, count(DISTINCT student_id) AS student_count
FROM (SELECT DISTINCT request_id, district FROM correction_requests WHERE request_kind = 'purge')
LEFT JOIN ticketed USING (request_id) GROUP BY ALL
"""

PURGE_ROLLBACK = f"""
WITH {TICKETED_ACCOMMODATIONS}
SELECT * EXCLUDE (request_id) FROM ticketed
WHERE request_id IS NULL OR student_id IN (SELECT student_id FROM student_master WHERE student_active = 1)
"""

BULK_EDIT_DETECTION = """
SELECT last_changed_by, last_changed::DATE AS edit_day, accommodation_code, count(*) AS record_count,
    count(DISTINCT student_id) AS student_count, count(DISTINCT student_id) FILTER (inactive) AS inactive_students,
    min(last_changed) AS first_edit, max(last_changed) AS last_edit
FROM (
    SELECT *, student_id IN (SELECT student_id FROM student_master WHERE student_active = 0) AS inactive
    FROM accommodations
    WHERE last_changed_by IS NOT NULL AND last_changed IS NOT NULL AND accommodation_code IS NOT NULL
) GROUP BY ALL HAVING student_count >= 25
"""

_DEDUPLICATE_RESULTS_CLAUSE = """
WINDOW duplicates AS (
    PARTITION BY student_id, assessment_date, assessment_type,
        if(student_id IS NULL OR assessment_date IS NULL OR assessment_type IS NULL, result_id, 0))
QUALIFY row_number() OVER (duplicates ORDER BY last_changed DESC NULLS LAST, result_id DESC) = 1
"""

DUPLICATE_RESULT_REMOVAL = f"""
SELECT result_id, student_id, assessment_date, assessment_type, scale_score,
    count(*) OVER duplicates - 1 AS removed_rows
FROM test_results {_DEDUPLICATE_RESULTS_CLAUSE}
"""

MERGED_TEST_HISTORY = f"""
WITH RECURSIVE {RESOLVED_CHAINS}
SELECT result_id, student_id, original_student_id, assessment_date, assessment_type, scale_score,
    count(*) OVER duplicates - 1 AS removed_rows
FROM (
    SELECT r.* REPLACE (coalesce(survivor_id, r.student_id) AS student_id), r.student_id AS original_student_id
    FROM test_results r LEFT JOIN resolved ON resolved.student_id = r.student_id
) {_DEDUPLICATE_RESULTS_CLAUSE}
"""

STUDENT_MASTER_UPSERT = f"""
WITH {CLEAN_STUDENTS},
source AS (
    SELECT *, (student_status = 'A')::INT AS active FROM students WHERE local_student_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY district, local_student_id)
)
SELECT student_id, district, local_student_id, state_student_id, coalesce(first_name, m.given_name) AS given_name,
    coalesce(last_name, m.family_name) AS family_name, birth_date, coalesce(active, m.student_active) AS student_active,
    if(coalesce(first_name, m.given_name) IS DISTINCT FROM m.given_name
        OR coalesce(last_name, m.family_name) IS DISTINCT FROM m.family_name
        OR coalesce(active, m.student_active) IS DISTINCT FROM m.student_active, 'updated', 'unchanged') AS change_kind
FROM student_master m LEFT JOIN source USING (district, local_student_id)
UNION ALL
SELECT (SELECT coalesce(max(student_id), 0) FROM student_master) + row_number() OVER (ORDER BY row_id),
    district, local_student_id, NULL, first_name, last_name, NULL, active, 'inserted'
FROM source ANTI JOIN student_master USING (district, local_student_id)
"""

ASSESSMENT_RESULT_UPSERT = f"""
WITH {DATED_ASSESSMENTS},
winners AS (
    SELECT row_id, student_id, tested_at AS assessment_date, 90 AS assessment_type,
        TRY_CAST(oral_scaled_score AS INT) AS score
    FROM unprocessed
    JOIN (SELECT district, local_student_id, min(student_id) AS student_id FROM student_master GROUP BY ALL)
        USING (district, local_student_id)
    WHERE tested_at IS NOT NULL AND regexp_full_match(oral_scaled_score, '[0-9]{{1,4}}')
    QUALIFY row_number() OVER (PARTITION BY student_id, tested_at ORDER BY modified_at DESC, row_id DESC) = 1
),
stored AS (
    SELECT *, score IS NOT NULL AND score IS DISTINCT FROM scale_score AS changes
    FROM test_results LEFT JOIN winners USING (student_id, assessment_date, assessment_type)
)
SELECT result_id, student_id, assessment_date, assessment_type, if(changes, score, scale_score) AS scale_score,
    if(changes, 'import', last_changed_by) AS last_changed_by, if(changes, 'updated', 'unchanged') AS change_kind
FROM stored
UNION ALL
SELECT (SELECT coalesce(max(result_id), 0) FROM test_results) + row_number() OVER (ORDER BY row_id),
    student_id, assessment_date, assessment_type, score, 'import', 'inserted'
FROM winners ANTI JOIN test_results USING (student_id, assessment_date, assessment_type)
"""


def _preferred_value_sql(value: str) -> str:
    return f"first({value} ORDER BY student_id <> owner, student_id, {value}) FILTER ({value} IS NOT NULL)"


STUDENT_RECORD_MERGE = f"""
WITH RECURSIVE {RESOLVED_CHAINS},
students AS (
    SELECT *, coalesce(survivor_id, student_id) AS owner FROM student_master LEFT JOIN resolved USING (student_id)
),
homes AS (SELECT owner, {_preferred_value_sql("district")} AS home FROM students GROUP BY owner),
results AS (SELECT student_id AS owner, count(*) AS results FROM ({MERGED_TEST_HISTORY}) GROUP BY ALL),
supports AS (
    SELECT coalesce(survivor_id, student_id) AS owner, count(*) AS supports
    FROM accommodations LEFT JOIN resolved USING (student_id) GROUP BY ALL
)
SELECT owner AS student_id, home AS district,
    {_preferred_value_sql("if(district = home, nullif(local_student_id, ''), NULL)")} AS local_student_id,
    {_preferred_value_sql("nullif(state_student_id, '')")} AS state_student_id,
    {_preferred_value_sql("nullif(given_name, '')")} AS given_name, {_preferred_value_sql("nullif(family_name, '')")} AS family_name,
    {_preferred_value_sql("birth_date")} AS birth_date, max(student_active) AS student_active,
    count(DISTINCT student_id) AS merged_ids, coalesce(max(results.results), 0) AS result_count,
    coalesce(max(supports.supports), 0) AS accommodation_count
FROM students JOIN homes USING (owner) LEFT JOIN results USING (owner) LEFT JOIN supports USING (owner)
GROUP BY owner, home
"""
