"""Write the exports and read the files back to show what the importer receives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.defaults import AS_OF
from rollbook.plans.consolidation.episodes import export_episodes
from rollbook.plans.consolidation.roster import export_roster
from rollbook.sources.exports import read_export
from rollbook.sources.layouts import DEMOGRAPHICS, EPISODES, SUPPLEMENT, USERS
from rollbook.sources.storage import new_temp_path
from rollbook.sources.tables import table_path


def episode_export_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the episode export and read back all columns of its output files."""
    output_path = new_temp_path(spark, "episodes")
    students = export_episodes(
        spark, table_path(data_dir, EPISODES), as_of, output_path
    )
    # `district` is never null, so an empty field in the file represents an empty string.
    return read_export(spark, output_path, students.schema).fillna({"district": ""})


def roster_export_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the roster export and read back all columns, adding `run_date` from the partition directory name."""
    output_path = new_temp_path(spark, "roster")
    input_paths = [
        table_path(data_dir, layout) for layout in (DEMOGRAPHICS, SUPPLEMENT, USERS)
    ]
    roster = export_roster(spark, *input_paths, as_of, output_path)
    run_date = F.regexp_extract("_metadata.file_path", "/run_date=([0-9]+)/[^/]+$", 1)
    return read_export(spark, output_path, roster.schema).withColumn(
        "run_date", run_date
    )
