"""Tests for reading source files from directories and writing exports. The corrupt files are synthetic."""

import pytest

from rollbook.errors import MissingColumnsError
from rollbook.sources.layouts import EPISODES, STUDENT_MASTER, SUPPLEMENT, USERS
from rollbook.sources.tables import open_stored
from tests.builders import make_df, collect_sorted, write_test_table

parametrize_readers = pytest.mark.parametrize(
    "whole_bytes", [10**9, 0], ids=["whole", "in splits"]
)


def test_open_stored_accepts_name_or_path_and_validates_columns(spark, tmp_path):
    make_df(spark, STUDENT_MASTER, "student_id", [1]).createOrReplaceGlobalTempView(
        "pupils"
    )
    for source in (
        "global_temp.pupils",
        write_test_table(tmp_path, STUDENT_MASTER, [{"student_id": 1}]),
    ):
        assert collect_sorted(
            open_stored(spark, source, STUDENT_MASTER), "student_id"
        ) == [(1,)]
    with pytest.raises(MissingColumnsError, match="birth_date"):
        open_stored(
            spark, make_df(spark, STUDENT_MASTER).drop("birth_date"), STUDENT_MASTER
        )
