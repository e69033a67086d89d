"""Suggest column mappings from an unrecognized assessment file to the standard layout.

Matching combines two signals: the similarity between a column's header and a field's header, and the likelihood of
the column's values under the field's historical value distribution.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import first_match
from rollbook.functions.text import map_code_to_label, nullify_tokens
from rollbook.operators.joins import lookup
from rollbook.operators.shaping import unpivot_fields, drop_null_rows, union_all
from rollbook.plans.consolidation.assessments import ORAL_TEST_MAPPING, ColumnMapping
from rollbook.sources.inbox import decode_files, explode_headers, explode_cells
from rollbook.sources.layouts import ASSESSMENTS, INBOX
from rollbook.sources.storage import materialize
from rollbook.sources.tables import read_extract, read_table

FILE_COLUMN_KEY = ("file_id", "district", "file_name", "position", "header_name")

# Weight of the value score in the confidence; the header score gets the rest. Nothing below the minimum is suggested.
VALUE_WEIGHT = 0.6
MIN_CONFIDENCE = 0.3

# Value patterns below this share of a field's values are treated as unseen for that field.
_RARE_SHARE_THRESHOLD = 1e-4


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def value_pattern(value: Column) -> Column:
    """Generalize a value to a pattern: a bucket for numbers of up to 3 digits, otherwise digit-masked text."""
    number = F.when(value.rlike(r"\A[0-9]{1,3}\z"), value.try_cast("int"))
    # Grades keep their value, two-digit scores use buckets of width 3, and scaled scores use buckets of width 20.
    bucket = first_match(
        [(number <= 12, number), (number < 100, number - number % 3 + 1)],
        number - number % 20,
    )
    pattern = F.regexp_replace(
        F.regexp_replace(F.lower(F.trim(value)), "[0-9]", "9"), "9{5,}", "99999"
    )
    return F.coalesce(F.concat(F.lit("#"), bucket), pattern)


def header_similarity(header: Column, expected_header: Column) -> Column:
    """Return the Dice coefficient of two headers' character trigrams, ignoring case and punctuation."""

    def extract_trigrams(text: Column) -> Column:
        normalized = F.regexp_replace(F.lower(text), r"[^\p{L}0-9]", "")
        return F.array_distinct(F.regexp_extract_all(normalized, F.lit("(?=(...))")))

    trigrams = extract_trigrams(header)
    expected_trigrams = extract_trigrams(expected_header)
    return _safe_divide(
        2 * F.size(F.array_intersect(trigrams, expected_trigrams)),
        F.size(trigrams) + F.size(expected_trigrams),
    )


def build_field_profiles(reference_records: DataFrame, fields: list[str]) -> DataFrame:
    """For each value pattern (`kind`), build a `shares` map from field to the fraction of its values that match."""
    value_counts = (
        drop_null_rows(unpivot_fields(reference_records, fields), "value")
        .groupBy("field_name", "value")
        .count()
    )
    pattern_counts = value_counts.groupBy(
        "field_name", value_pattern(F.col("value")).alias("kind")
    ).agg(F.sum("count").alias("values"))
    totals = pattern_counts.groupBy("field_name").agg(F.sum("values").alias("total"))
    shares = lookup(pattern_counts, totals, ["field_name"]).withColumn(
        "share", F.col("values") / F.col("total")
    )
    common_patterns = shares.filter(F.col("share") >= _RARE_SHARE_THRESHOLD)
    return common_patterns.groupBy("kind").agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "share"))).alias(
            "shares"
        )
    )


def _score_candidates(
    pages: DataFrame, profiles: DataFrame, headers: dict[str, str]
) -> DataFrame:
    """Compute `header_score`, `value_score` and their weighted average, `confidence`, for each column-field pair.

    The value score is the share of the column's values whose pattern appears in the field's profile. It is reduced
    by up to half if the values are more likely under other fields.
    """
    cells = drop_null_rows(
        explode_cells(pages).withColumn(
            "value", nullify_tokens("value", ASSESSMENTS.null_tokens)
        ),
        "value",
    )
    pattern_counts = cells.groupBy(
        *FILE_COLUMN_KEY, value_pattern(F.col("value")).alias("kind")
    ).agg(F.count("*").alias("values"))
    # Add a zero-count row per header so that columns with no values are retained.
    header_rows = explode_headers(pages).select(
        *FILE_COLUMN_KEY, F.lit(0).alias("values")
    )

    share = F.try_element_at("shares", F.col("field"))
    value_count = F.col("values")
    likelihoods = (
        union_all([lookup(pattern_counts, profiles, ["kind"]), header_rows])
        .withColumn("field", F.explode(F.lit(list(headers))))
        .groupBy(*FILE_COLUMN_KEY, "field")
        .agg(
            F.sum(
                value_count * F.log(F.coalesce(share, F.lit(_RARE_SHARE_THRESHOLD)))
            ).alias("log_likelihood"),
            _safe_divide(
                F.sum(F.when(share.isNotNull(), value_count)), F.sum(value_count)
            ).alias("familiar"),
        )
    )
    column_window = Window.partitionBy("file_id", "position")
    with_odds = likelihoods.withColumn(
        "odds",
        F.exp(F.col("log_likelihood") - F.max("log_likelihood").over(column_window)),
    )
    expected_header = map_code_to_label(F.col("field"), headers)
    scores = {
        "header_score": header_similarity(F.col("header_name"), expected_header),
        "value_score": F.col("familiar")
        * (1 + F.col("odds") / F.sum("odds").over(column_window))
        / 2,
    }
    weighted_score = VALUE_WEIGHT * F.col("value_score") + (1 - VALUE_WEIGHT) * F.col(
        "header_score"
    )
    confidence = F.when(F.col("header_name") == expected_header, 1.0).otherwise(
        weighted_score
    )
    return with_odds.withColumns(scores).withColumn("confidence", confidence)


def _match_columns_to_fields(candidates: DataFrame) -> DataFrame:
    """Greedily match each file's columns to fields one-to-one, in descending order of confidence."""
    candidate = F.struct(
        "confidence",
        (-F.col("position")).alias("leftmost"),
        "position",
        "field",
        "header_score",
        "value_score",
    )
    ranked = (
        candidates.filter(F.col("confidence") >= MIN_CONFIDENCE)
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list(candidate), asc=False).alias("ranked"))
    )

    def append_if_unmatched(matches: Column, pair: Column) -> Column:
        has_conflict = F.exists(
            matches,
            lambda other: (other["position"] == pair["position"])
            | (other["field"] == pair["field"]),
        )
        return F.when(has_conflict, matches).otherwise(F.array_append(matches, pair))

    empty_matches = F.array().cast(ranked.schema["ranked"].dataType.simpleString())
    return ranked.select(
        "file_id", F.inline(F.aggregate("ranked", empty_matches, append_if_unmatched))
    )


def suggest_mappings(
    files: DataFrame,
    reference_records: DataFrame,
    mapping: ColumnMapping = ORAL_TEST_MAPPING,
) -> DataFrame:
    """Return one row per column of each readable file whose header differs from the expected one.

    `reference_records` holds records from files that are already mapped. `suggested_field` and its target
    `layout_column` are null for unmatched columns.
    """
    headers = dict(mapping.layout().headers)
    target_columns = {
        mapping.local_id: "student_local_id",
        mapping.state_id: "student_state_id",
    }
    target_columns |= {
        mapping.grade: "student_grade_level",
        mapping.test_date: "test_date",
    }
    target_columns |= {
        slot.source: f"score{number}_value"
        for number, slot in enumerate(mapping.slots, 1)
    }

    decoded = decode_files(files.filter(F.col("feed") == ASSESSMENTS.feed))
    pages = materialize(
        decoded.filter(F.col("header") != F.lit(list(headers.values())))
    )
    matches = _match_columns_to_fields(
        _score_candidates(
            pages, build_field_profiles(reference_records, list(headers)), headers
        )
    )
    return (
        explode_headers(pages)
        .join(matches, ["file_id", "position"], "left")
        .select(
            *FILE_COLUMN_KEY,
            F.col("field").alias("suggested_field"),
            map_code_to_label(
                F.col("field"), {field: target_columns[field] for field in headers}
            ).alias("layout_column"),
            *[
                F.round(score, 3).alias(score)
                for score in ("header_score", "value_score", "confidence")
            ],
        )
    )


def layout_mapping_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest column mappings for assessment files in the inbox that have unrecognized headers."""
    return suggest_mappings(
        read_table(spark, data_dir, INBOX), read_extract(spark, data_dir, ASSESSMENTS)
    )
