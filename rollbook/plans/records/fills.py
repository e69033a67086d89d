"""Forward-fill missing values in episode files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_distinct_from, count_true
from rollbook.operators.ordered import forward_fill
from rollbook.plans.consolidation.episodes import DELIVERY_KEY
from rollbook.sources.layouts import EPISODES
from rollbook.sources.tables import read_extract

# Fields that districts leave blank when they haven't changed since the student's previous row.
FORWARD_FILL_FIELDS = (
    "race",
    "years_in_us_schools",
    "elp_designation",
    "parent_permission_code",
)


def forward_fill_race_with_lineage(episodes: DataFrame) -> DataFrame:
    """Forward-fill `race` within each delivery as the episode job does, tracking the source row and student."""
    source = F.when(
        F.col("race").isNotNull(), F.struct("race", "row_id", "local_student_id")
    )
    filled = forward_fill(episodes, DELIVERY_KEY, {"source": source})
    from_other_student = F.col("source").isNotNull() & is_distinct_from(
        F.col("source.local_student_id"), F.col("local_student_id")
    )
    return filled.select(
        "row_id",
        "source.race",
        F.col("source.row_id").alias("source_row_id"),
        from_other_student.alias("from_other_student"),
    )


def race_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode row's forward-filled race and whether it came from another student."""
    return forward_fill_race_with_lineage(read_extract(spark, data_dir, EPISODES))


def forward_fill_by_student(
    episodes: DataFrame, fields: Sequence[str] = FORWARD_FILL_FIELDS
) -> DataFrame:
    """Forward-fill `fields` per delivery and student, and count the filled values in `filled_fields`.

    Rows with a null student id are neither filled nor used to fill other rows.
    """
    has_student_id = F.col("local_student_id").isNotNull()
    fill_columns = {f"_{name}": F.when(has_student_id, F.col(name)) for name in fields}
    filled = forward_fill(episodes, [*DELIVERY_KEY, "local_student_id"], fill_columns)
    filled_count = count_true(
        F.col(name).isNull() & F.col(f"_{name}").isNotNull() for name in fields
    )
    coalesced_columns = {name: F.coalesce(name, f"_{name}") for name in fields}
    return filled.withColumns(
        {**coalesced_columns, "filled_fields": filled_count}
    ).drop(*fill_columns)


def episode_fill_within_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all episode rows, forward-filled per student so that values never leak between students."""
    return forward_fill_by_student(read_extract(spark, data_dir, EPISODES)).select(
        "row_id", *FORWARD_FILL_FIELDS, "filled_fields"
    )
