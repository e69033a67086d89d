"""Find likely duplicate students by exact birth date and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_name
from rollbook.operators.shaping import drop_null_rows
from rollbook.operators.similarity import find_similar_pairs
from rollbook.sources.layouts import STUDENT_MASTER
from rollbook.sources.storage import materialize
from rollbook.sources.tables import read_table

BLOCKING_KEY = ("district", "birth_date")


def find_duplicate_candidates(master: DataFrame) -> DataFrame:
    """Return id pairs with the same district and birth date whose full names have an edit distance of at most 2."""
    full_name = F.concat(
        normalize_name(F.col("given_name")),
        F.lit(" "),
        normalize_name(F.col("family_name")),
    )
    names_df = drop_null_rows(
        master.select("student_id", *BLOCKING_KEY, full_name.alias("name")),
        "birth_date",
        "name",
    )
    pairs_df = find_similar_pairs(
        materialize(names_df), BLOCKING_KEY, "name", owner="student_id"
    )
    return pairs_df.toDF("student_id_a", "student_id_b", "name_distance")


def duplicate_student_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of ids in the student master that likely refer to the same student."""
    return find_duplicate_candidates(read_table(spark, data_dir, STUDENT_MASTER))
