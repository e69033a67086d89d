"""Change detection and version history for a district's successive episode snapshots.

Window functions here run over deliveries, or over one row per student and delivery. Window partitions
therefore grow with the number of nightly deliveries from a district, not with file size.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF, EPISODE_FILE_MASK
from rollbook.functions.logic import is_distinct_from, first_match, is_true
from rollbook.operators.joins import broadcast_if_small, lookup, semi_join, anti_join
from rollbook.operators.reduce import keep_last, record
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.consolidation.episodes import (
    DELIVERY_KEY,
    classify_episodes,
    delivery_order,
    list_deliveries,
    aggregate_episodes,
)
from rollbook.sources.layouts import EPISODES, STUDENT_KEY
from rollbook.sources.storage import literal_path, materialize, new_temp_path, publish
from rollbook.sources.tables import read_extract

# Fields compared to detect changes in episodes and in student versions, respectively.
EPISODE_CONTENT_FIELDS = (
    "start_date",
    "end_date",
    "years_in_us_schools",
    "elp_designation",
    "parent_permission_code",
)
STATE_FIELDS = ("elp_designation", "parent_permission_code")


def _get_latest_two_deliveries(episodes: DataFrame, file_mask: str) -> DataFrame:
    """Return the rows of each district's latest delivery (`age` 1) and previous delivery (`age` 2)."""
    recency_rank = F.row_number().over(
        Window.partitionBy("district").orderBy(delivery_order().desc())
    )
    deliveries = materialize(
        list_deliveries(episodes, file_mask)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= 2)
    )
    return lookup(episodes, broadcast_if_small(deliveries), DELIVERY_KEY, "inner")


def diff_latest_deliveries(
    episodes: DataFrame, file_mask: str = EPISODE_FILE_MASK
) -> DataFrame:
    """Return students who were `added`, `removed` or `changed` between each district's two latest deliveries."""
    in_new, in_old = F.col("in_new"), F.col("in_old")
    change_kind = first_match(
        [(~F.bool_or(in_old), "added"), (~F.bool_or(in_new), "removed")],
        default="changed",
    )
    students = (
        drop_null_rows(
            _get_latest_two_deliveries(episodes, file_mask), "local_student_id"
        )
        .groupBy(*STUDENT_KEY, *EPISODE_CONTENT_FIELDS)
        .agg(
            F.bool_or(F.col("age") == 1).alias("in_new"),
            F.bool_or(F.col("age") == 2).alias("in_old"),
        )
        .groupBy(*STUDENT_KEY)
        .agg(
            change_kind.alias("change_kind"),
            F.count_if(~in_old).alias("episodes_added"),
            F.count_if(~in_new).alias("episodes_removed"),
        )
    )
    return students.filter(F.col("episodes_added") + F.col("episodes_removed") > 0)


def episode_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students that an incremental import needs to process."""
    return diff_latest_deliveries(read_extract(spark, data_dir, EPISODES))


def diff_statuses(
    episodes: DataFrame, as_of: datetime, file_mask: str = EPISODE_FILE_MASK
) -> DataFrame:
    """Return students in both of a district's two latest deliveries whose episode job status changed."""
    recent_episodes = drop_null_rows(
        _get_latest_two_deliveries(episodes, file_mask), "local_student_id"
    )

    def get_statuses(recency_rank: int, output_col: str) -> DataFrame:
        students = classify_episodes(
            aggregate_episodes(recent_episodes.filter(F.col("age") == recency_rank)),
            as_of,
        )
        return students.select(*STUDENT_KEY, F.col("learner_status").alias(output_col))

    joined = get_statuses(2, "old_status").join(
        get_statuses(1, "new_status"), list(STUDENT_KEY)
    )
    return joined.filter(is_distinct_from(F.col("old_status"), F.col("new_status")))


def episode_status_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the statuses that importing the latest episode files would overwrite, for the district to confirm."""
    return diff_statuses(read_extract(spark, data_dir, EPISODES), as_of)


@dataclass(frozen=True)
class VersionHistory:
    """SCD Type 2 history of each student's designation and permission code.

    `deliveries` numbers each district's deliveries in `delivery_no`. Each row of `versions` covers a maximal run
    of consecutive deliveries, from `first_delivery` to `last_delivery`, that contain the student in the same state.
    """

    deliveries: DataFrame
    versions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "VersionHistory":
        """Read the history that `build_version_history` or `update_version_history` wrote to `path`."""
        return cls(
            *(
                spark.read.parquet(literal_path(f"{path}/{table}"))
                for table in ("deliveries", "versions")
            )
        )


def build_version_history(
    episodes: DataFrame, output_path: str, file_mask: str = EPISODE_FILE_MASK
) -> VersionHistory:
    """Build the version history from all deliveries and write it to `output_path`."""
    deliveries = publish(
        _number(list_deliveries(episodes, file_mask)), f"{output_path}/deliveries"
    )
    return VersionHistory(
        deliveries,
        publish(
            _snapshots_to_versions(_student_snapshots(episodes), deliveries),
            f"{output_path}/versions",
        ),
    )


def update_version_history(
    existing: VersionHistory,
    episodes: DataFrame,
    output_path: str,
    file_mask: str = EPISODE_FILE_MASK,
) -> VersionHistory:
    """Incrementally merge the deliveries in `episodes` into `existing` and write the result to `output_path`.

    The result matches a full rebuild but doesn't need the older files. A delivery may arrive late or replace
    one that was already loaded. Versions in affected districts are expanded back into per-delivery snapshots
    and merged with the new ones; versions in other districts are copied unchanged.
    """
    new_deliveries = list_deliveries(episodes, file_mask)
    deliveries = publish(
        _number(
            existing.deliveries.select(*DELIVERY_KEY).union(new_deliveries).distinct()
        ),
        f"{output_path}/deliveries",
    )

    affected_versions = semi_join(existing.versions, new_deliveries, ["district"])
    exploded = affected_versions.withColumn(
        "delivery_no", F.explode(F.sequence("first_delivery", "last_delivery"))
    )
    retained_snapshots = lookup(
        exploded,
        anti_join(existing.deliveries, new_deliveries, DELIVERY_KEY),
        ["district", "delivery_no"],
        "inner",
    )
    new_snapshots = _student_snapshots(episodes)
    rebuilt_versions = _snapshots_to_versions(
        new_snapshots.unionByName(retained_snapshots.select(*new_snapshots.columns)),
        deliveries,
    )
    unaffected_versions = anti_join(existing.versions, new_deliveries, ["district"])
    return VersionHistory(
        deliveries,
        publish(
            rebuilt_versions.unionByName(unaffected_versions), f"{output_path}/versions"
        ),
    )


def _number(deliveries: DataFrame) -> DataFrame:
    district_window = Window.partitionBy("district").orderBy(delivery_order())
    return deliveries.withColumns(
        {
            "delivery_no": F.row_number().over(district_window),
            "replaced_at": F.lead("modified_at").over(district_window),
        }
    )


def _student_snapshots(episodes: DataFrame) -> DataFrame:
    df = drop_null_rows(episodes, "local_student_id").select(
        *DELIVERY_KEY, "local_student_id", *STATE_FIELDS, "row_id"
    )
    return keep_last(df, [*DELIVERY_KEY, "local_student_id"]).drop("row_id")


def _snapshots_to_versions(snapshots: DataFrame, deliveries: DataFrame) -> DataFrame:
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("delivery_no")
    is_consecutive = (
        F.lag("delivery_no").over(student_window) == F.col("delivery_no") - 1
    )
    is_unchanged = F.lag(record(STATE_FIELDS)).over(student_window) == record(
        STATE_FIELDS
    )
    return (
        lookup(snapshots, deliveries, DELIVERY_KEY, "inner")
        .withColumn("starts", ~is_true(is_consecutive & is_unchanged))
        .withColumn("version_no", F.count_if("starts").over(student_window).cast("int"))
        .groupBy(*STUDENT_KEY, "version_no", *STATE_FIELDS)
        .agg(
            F.min("modified_at").alias("valid_from"),
            F.max_by("replaced_at", "delivery_no").alias("valid_to"),
            F.min("delivery_no").alias("first_delivery"),
            F.max("delivery_no").alias("last_delivery"),
        )
    )


def episode_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each student's state, with its validity period."""
    history = build_version_history(
        read_extract(spark, data_dir, EPISODES),
        new_temp_path(spark, "episode-versions"),
    )
    return history.versions.drop("first_delivery", "last_delivery")
