"""Detect and hold back deliveries that are well-formed but anomalous for their district.

Each file is profiled with a set of metrics: its record count, each field's null rate, and the share of each
monitored code. A metric's baseline is its median over the district's files for the feed, which is robust to a few
bad files. For districts with few files, the baseline is shrunk toward the feed-wide one, so every file gets a score.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.learners import (
    DENIAL_CODE,
    ENGLISH_LANGUAGE_CODE,
    ENGLISH_LANGUAGE_NAMES,
    PERMISSION_STATUSES,
    ROSTER_STATUSES,
)
from rollbook.operators.joins import broadcast_if_small, lookup
from rollbook.operators.shaping import replace_null_tokens, union_all
from rollbook.plans.consolidation.assessments import RANKED_LEVELS
from rollbook.plans.consolidation.history import ACTIVE_STATUS
from rollbook.plans.consolidation.roster import STUDENT_ROLE
from rollbook.sources.inbox import (
    decode_files,
    is_first_page,
    matches_layout,
    missing_headers,
    explode_records,
)
from rollbook.sources.layouts import FEED_MEMBERS, INBOX, LAYOUTS, Layout
from rollbook.sources.storage import materialize, new_temp_path, publish
from rollbook.sources.tables import read_table

# Codes that determine how many students are imported or classified as learners. Monitored in any feed with the field.
MONITORED_CODES = {
    "record_status": ("active",),
    "student_status": (ACTIVE_STATUS,),
    "user_role": (STUDENT_ROLE,),
    "lep_status": tuple(ROSTER_STATUSES),
    "elp_designation": ("Y", "N"),
    "parent_permission_code": (DENIAL_CODE,),
    "parent_permission_codes": tuple(PERMISSION_STATUSES),
    "refused_services": ("TRUE",),
    "home_language": ENGLISH_LANGUAGE_NAMES,
    "native_language": (ENGLISH_LANGUAGE_CODE,),
    "dyslexia_identified": ("Yes",),
    "oral_prof_level": tuple(RANKED_LEVELS),
}

FILE_COLUMNS = ("file_id", "district", "feed", "file_name")
SERIES_KEY = ("district", "feed", "measure")

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Variance floors: assume sizes vary by at least 10%, and clamp shares to 5%-95% when estimating sampling error.
_MIN_SIZE_SPREAD = 0.1
_MIN_SHARE = 0.05


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a metric. Both its z-score and its absolute difference must be large enough."""

    # Minimum number of standard deviations from the baseline.
    deviations: float = 5.0
    # Minimum absolute difference in a share or in the log of the record count.
    difference: float = 0.3
    # This many of a district's files are weighted with the feed's pooled spread, and the rest with the district's own.
    # In such a small sample, one bad file would widen the interquartile range enough to mask itself.
    borrowed_files: int = 4


DEFAULT_THRESHOLDS = AnomalyThresholds()


def _compute_file_metrics(pages: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per file of the layout and `measure`, with its `value`, `is_size` flag and `records` count."""
    layout_pages = pages.filter(matches_layout(layout))
    records = replace_null_tokens(
        explode_records(layout_pages, layout.headers), layout.fields, layout.null_tokens
    )
    conditions = {f"{name} blank": F.col(name).isNull() for name in layout.fields}
    conditions |= {
        f"{name} = {code}": F.col(name) == code
        for name in layout.fields
        for code in MONITORED_CODES.get(name, ())
    }
    shares = F.array(
        *[F.count_if(condition) / F.count("*") for condition in conditions.values()]
    )
    file_stats = records.groupBy(*FILE_COLUMNS).agg(
        F.count("*").alias("records"), shares.alias("shares")
    )
    empty_file_stats = layout_pages.filter(F.size("records") == 0).select(
        *FILE_COLUMNS, F.lit(0).alias("records"), F.array().alias("shares")
    )

    prefix = f"{layout.member}: " if layout.member else ""
    metric_names = F.lit([prefix + name for name in ("records", *conditions)])
    metric_values = F.posexplode(F.array_prepend("shares", F.log1p("records"))).alias(
        "place", "value"
    )
    metric_index = F.col("place")
    return (
        union_all([file_stats, empty_file_stats])
        .select(*FILE_COLUMNS, "records", metric_values)
        .select(
            *FILE_COLUMNS,
            "records",
            metric_names[metric_index].alias("measure"),
            "value",
            (metric_index == 0).alias("is_size"),
        )
    )


def _compute_well_formed_metrics(files: DataFrame) -> DataFrame:
    pages = materialize(decode_files(files.filter(F.col("feed").isin(*FEED_MEMBERS))))
    is_well_formed = F.bool_and(F.size(missing_headers()) == 0) & F.bool_or(
        F.size("records") > 0
    )
    file_checks = (
        pages.filter(is_first_page())
        .groupBy("file_id")
        .agg(is_well_formed.alias("well_formed"))
    )
    metrics = union_all(_compute_file_metrics(pages, layout) for layout in LAYOUTS)
    return materialize(
        metrics.join(file_checks.filter("well_formed"), "file_id", "semi")
    )


def _compute_baselines(metrics: DataFrame, tolerance: AnomalyThresholds) -> DataFrame:
    """Return the `baseline_files` count, expected value (`usual`) and `spread` per district, feed and metric.

    The model is hierarchical: districts vary around the feed median, and files around their district's median. The
    more files a district has, the more weight its own median gets and the lower its uncertainty. A district's first
    file is therefore compared with the whole feed, allowing for the full between-district variance.
    """
    file_count = F.col("baseline_files")
    feed_metric_key = ["feed", "measure"]
    # The lower and upper medians can differ when the number of files is even.
    quantiles = F.percentile_approx("value", [0.25, 0.5, 0.5 + 1e-9, 0.75])
    spread = (quantiles[3] - quantiles[0]) / _IQR_PER_STDDEV
    district_stats = metrics.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("baseline_files"),
        quantiles[1].alias("low"),
        quantiles[2].alias("high"),
        spread.alias("own"),
    )
    feed_stats = metrics.groupBy(*feed_metric_key).agg(
        quantiles[1].alias("level"), spread.alias("between")
    )
    median_spread = F.percentile_approx(F.when(file_count > 2, F.col("own")), 0.5)
    pooled_spreads = district_stats.groupBy(*feed_metric_key).agg(
        median_spread.alias("pooled")
    )
    feed_baselines = broadcast_if_small(
        materialize(feed_stats.join(pooled_spreads, feed_metric_key))
    )

    feed_median = F.col("level")
    between_std = F.hypot("between", _MIN_SIZE_SPREAD)
    spread_weight = F.greatest(1 - tolerance.borrowed_files / file_count, F.lit(0.0))
    within_std = spread_weight * F.col("own") + (1 - spread_weight) * F.coalesce(
        "pooled", "between"
    )
    district_weight = F.coalesce(
        F.try_divide(
            (file_count - 1) * between_std**2,
            (file_count - 1) * between_std**2 + within_std**2,
        ),
        F.lit(0.0),
    )
    district_median = F.least(F.greatest(feed_median, "low"), "high")
    return lookup(district_stats, feed_baselines, feed_metric_key).select(
        *SERIES_KEY,
        file_count,
        (feed_median + district_weight * (district_median - feed_median)).alias(
            "usual"
        ),
        F.sqrt(within_std**2 + (1 - district_weight) * between_std**2).alias("spread"),
    )


def score_delivery_anomalies(
    files: DataFrame, tolerance: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each file that is readable, has all its headers and contains at least one record.

    `deviation` is the file's largest absolute z-score, `held_back` is true if any metric is anomalous, and `reasons`
    lists the anomalous metrics. An empty archive member is anomalous regardless of how much sizes vary.
    """
    metrics = _compute_well_formed_metrics(files)
    value = F.col("value")
    baseline = F.col("usual")
    is_size = F.col("is_size")
    # Allow for sampling error, which makes the shares of small files noisy.
    clamped_share = F.least(
        F.greatest((value + baseline) / 2, F.lit(_MIN_SHARE)), F.lit(1 - _MIN_SHARE)
    )
    sampling_error = F.when(is_size, _MIN_SIZE_SPREAD).otherwise(
        F.sqrt(clamped_share * (1 - clamped_share) / F.col("records"))
    )
    z_score = F.abs(value - baseline) / F.hypot("spread", sampling_error)
    is_outlier = (z_score >= tolerance.deviations) | (F.col("records") == 0)
    is_anomalous = is_outlier & (F.abs(value - baseline) >= tolerance.difference)
    size_reason = F.format_string(
        "%s: %.0f, usually %.0f", "measure", F.expm1(value), F.expm1(baseline)
    )
    share_reason = F.format_string(
        "%s: %.0f%%, usually %.0f%%", "measure", value * 100, baseline * 100
    )
    reasons = F.collect_list(
        F.when(is_anomalous & is_size, size_reason).when(is_anomalous, share_reason)
    )
    return (
        lookup(metrics, _compute_baselines(metrics, tolerance), SERIES_KEY)
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.sum(F.when(is_size, F.col("records"))).alias("record_count"),
            F.max("baseline_files").alias("baseline_files"),
            F.round(F.max(z_score), 2).alias("deviation"),
            (F.count_if(is_anomalous) > 0).alias("held_back"),
            F.nullif(F.array_join(F.sort_array(reasons), "; "), F.lit("")).alias(
                "reasons"
            ),
        )
    )


def hold_back_deliveries(
    files: DataFrame, output: str, tolerance: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Write all scores to `ratings` under `output`, and anomalous files with their bytes and reasons to `held_back`."""
    scores = publish(score_delivery_anomalies(files, tolerance), f"{output}/ratings")
    anomalies = scores.filter("held_back").select("file_id", "reasons")
    publish(files.join(anomalies, "file_id"), f"{output}/held_back")
    return scores


def abnormal_delivery_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each well-formed file in the inbox against its district's baseline."""
    return hold_back_deliveries(
        read_table(spark, data_dir, INBOX), new_temp_path(spark, "abnormal-deliveries")
    )
