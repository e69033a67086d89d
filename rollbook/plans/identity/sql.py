"""DuckDB reference queries for the expected output of the identity jobs."""

from rollbook.plans.consolidation.sql import (
    HISTORY_STUDENT_SUMMARY,
    ROSTER_CONSOLIDATION,
)

VALID_TICKETS = """usable AS (
    SELECT DISTINCT * FROM correction_requests WHERE request_kind = 'reassign' AND from_student_id <> to_student_id
)"""

RESOLVED_CHAINS = f"""{VALID_TICKETS},
successors AS (
    SELECT from_student_id AS student_id, arg_max(to_student_id, request_id) AS next_id FROM usable GROUP BY ALL
),
walks AS (
    SELECT student_id, next_id AS reached, [student_id] AS passed FROM successors
    UNION ALL
    SELECT w.student_id, s.next_id, list_append(passed, reached)
    FROM walks w JOIN successors s ON s.student_id = w.reached WHERE NOT list_contains(passed, reached)
),
resolved AS (
    SELECT student_id, next_id, reached AS survivor_id, len(passed)::INT AS hops, reached IS NULL AS circular
    FROM successors
    LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT student_id FROM successors)) USING (student_id)
)"""

MERGE_CHAIN_RESOLUTION = f"WITH RECURSIVE {RESOLVED_CHAINS} SELECT * FROM resolved"

STUDENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {VALID_TICKETS},
ticketed AS (
    SELECT from_student_id AS a, to_student_id AS b FROM usable
    WHERE a IN (SELECT student_id FROM student_master) AND b IN (SELECT student_id FROM student_master)
),
links AS (
    SELECT * FROM (
        SELECT x.student_id AS a, y.student_id AS b FROM student_master x JOIN student_master y USING (state_student_id)
        WHERE state_student_id <> ''
        UNION
        SELECT x.student_id, y.student_id FROM student_master x JOIN student_master y USING (district, local_student_id)
        WHERE local_student_id <> ''
        UNION SELECT a, b FROM ticketed
        UNION SELECT b, a FROM ticketed
    )
),
reach AS (
    SELECT student_id, student_id AS reached FROM student_master
    UNION
    SELECT student_id, b FROM reach JOIN links ON a = reached
)
SELECT student_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY ALL
"""

DOUBLE_ENROLMENTS = f"""
SELECT cluster_id, district, min(student_id) AS student_id, count(*) OVER (PARTITION BY cluster_id) AS district_count
FROM student_master JOIN ({STUDENT_IDENTITY_CLUSTERS}) USING (student_id) WHERE student_active = 1
GROUP BY cluster_id, district QUALIFY district_count > 1
"""

# DuckDB computes edit distance over bytes, so each pair's characters are first mapped to single-byte characters.
DUPLICATE_STUDENT_CANDIDATES = """
WITH people AS (
    SELECT DISTINCT student_id, district, birth_date, regexp_extract_all(
        nullif(lower(trim(given_name, ' ')), '') || ' ' || nullif(lower(trim(family_name, ' ')), ''), '(?s).'
    ) AS letters
    FROM student_master
),
pairs AS (
    SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, a.letters AS letters_a, b.letters AS letters_b,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (district, birth_date)
    WHERE a.student_id < b.student_id AND a.letters IS NOT NULL AND b.letters IS NOT NULL
)
SELECT student_id_a, student_id_b, min(levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
))::INT AS name_distance
FROM pairs GROUP BY ALL HAVING name_distance <= 2
"""

TRANSFER_HISTORY_LOOKUP = f"""
WITH linked AS (
    SELECT DISTINCT a.district, a.local_student_id AS sourced_id, h.district AS source_district,
        h.local_student_id AS source_local_id, first_start, last_start, exit_date
    FROM student_master a JOIN student_master b USING (state_student_id)
    JOIN ({HISTORY_STUDENT_SUMMARY}) h ON h.district = b.district AND h.local_student_id = b.local_student_id
    WHERE state_student_id <> '' AND a.district <> b.district AND first_start IS NOT NULL
)
SELECT district, sourced_id, eb_status, count(*) OVER student AS source_count, source_district, source_local_id,
    first_start, exit_date
FROM ({ROSTER_CONSOLIDATION}) JOIN linked USING (district, sourced_id)
WINDOW student AS (PARTITION BY district, sourced_id)
QUALIFY row_number() OVER (student ORDER BY last_start DESC, source_district, source_local_id) = 1
"""
