"""DuckDB reference SQL for the cleaned extracts.

Each job package has a `sql` module that defines the expected output of its entry points, written for clarity
rather than performance. The tests compare the Spark jobs against these queries. The queries expect one view
per table, named after the table.
"""

from rollbook.sources.layouts import (
    ASSESSMENTS,
    DEMOGRAPHICS,
    EPISODES,
    HISTORY,
    STUDENTS,
    SUPPLEMENT,
    USERS,
    Layout,
)

NOW = "TIMESTAMP '2022-03-01 12:00:00'"
TODAY = "DATE '2022-03-01'"


def parse_timestamp_sql(expr: str) -> str:
    """Build a SQL expression that parses a date string as a timestamp, or yields null if it is invalid."""
    time_pattern = "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    pattern = f"((19|20)[0-9][0-9]-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]?/[0-9][0-9]?/(19|20)[0-9][0-9]){time_pattern}"
    formats = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %H:%M:%S']"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, {formats}) END)"


def _clean_extract_sql(layout: Layout) -> str:
    null_tokens = ", ".join(f"'{token}'" for token in layout.null_tokens)
    field_exprs = [
        f"CASE WHEN {name} NOT IN ({null_tokens}) THEN {name} END AS {name}"
        for name in layout.fields
    ]
    return f"(SELECT {', '.join([*layout.loader_columns, *field_exprs])} FROM {layout.table})"


# One CTE per extract, with null tokens replaced by nulls.
CLEAN_DEMOGRAPHICS = f"demographics AS {_clean_extract_sql(DEMOGRAPHICS)}"
CLEAN_USERS = f"users AS {_clean_extract_sql(USERS)}"
CLEAN_SUPPLEMENT = f"supplement AS {_clean_extract_sql(SUPPLEMENT)}"
CLEAN_STUDENTS = f"students AS {_clean_extract_sql(STUDENTS)}"
CLEAN_HISTORY = f"history AS {_clean_extract_sql(HISTORY)}"
CLEAN_EPISODES = f"episodes AS {_clean_extract_sql(EPISODES)}"
CLEAN_ASSESSMENTS = f"assessments AS {_clean_extract_sql(ASSESSMENTS)}"

DATED_HISTORY = f"""{CLEAN_HISTORY},
dated_history AS (
    SELECT *, {parse_timestamp_sql("lep_start_date")} AS start_at, {parse_timestamp_sql("lep_end_date")} AS end_at,
        {parse_timestamp_sql("first_entry_dt")} AS entry_at, start_at::DATE AS start_day, end_at::DATE AS end_day
    FROM history
)"""

DATED_ASSESSMENTS = f"""{CLEAN_ASSESSMENTS},
tests AS (SELECT *, {parse_timestamp_sql("oral_test_date")} AS tested_at, tested_at::DATE AS test_day FROM assessments),
unprocessed AS (SELECT * FROM tests WHERE file_path LIKE '%.csv' AND NOT contains(file_path, '-processed'))"""

LATEST_EPISODES = f"""{CLEAN_EPISODES},
aged_episodes AS (
    SELECT *, dense_rank() OVER (PARTITION BY district ORDER BY modified_at DESC, file_name DESC) AS age
    FROM episodes WHERE file_name LIKE 'SKR%.csv'
),
newest AS (SELECT * EXCLUDE (age) FROM aged_episodes WHERE age = 1)"""
