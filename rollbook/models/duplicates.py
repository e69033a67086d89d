"""Record linkage model that distinguishes duplicate student ids from twins, trained on district correction tickets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.text import bare_id, normalize_name
from rollbook.models.training import (
    build_feature_vector,
    fit_logistic_regression,
    compute_roc_report,
    save_and_reload_model,
    save_report,
    add_probability,
)
from rollbook.operators.graph import connected_components
from rollbook.operators.joins import lookup, salted_join
from rollbook.operators.shaping import drop_null_rows
from rollbook.plans.identity.look_alikes import BLOCKING_KEY
from rollbook.plans.identity.merges import ticket_edges
from rollbook.sources.layouts import STUDENT_MASTER, CORRECTION_REQUESTS
from rollbook.sources.storage import materialize, new_temp_path
from rollbook.sources.tables import read_table

# Pairs whose smaller id is divisible by this value are held out for evaluation.
HOLDOUT_MODULUS = 5

# Names with a larger edit distance are treated as different names rather than misspellings.
_MAX_EDIT_DISTANCE = 2


def _build_pair_features() -> dict[str, Column]:
    """Build the boolean features that compare records `a` and `b`."""
    a, b = F.col("a"), F.col("b")
    name_features = {}
    for field in ("given", "family"):
        name_features[f"same_{field}"] = a[field] == b[field]
        name_features[f"close_{field}"] = (
            F.levenshtein(a[field], b[field], _MAX_EDIT_DISTANCE) >= 0
        )
    return {
        **name_features,
        "given_within_other": a["given"].contains(b["given"])
        | b["given"].contains(a["given"]),
        "same_state_id": a["state_id"] == b["state_id"],
        "other_state_id": a["state_id"] != b["state_id"],
        "same_local_id": a["local_id"] == b["local_id"],
        "both_active": (a["active"] == 1) & (b["active"] == 1),
        "both_inactive": (a["active"] == 0) & (b["active"] == 0),
    }


def generate_candidate_pairs(master_df: DataFrame) -> DataFrame:
    """Return the id pairs that share district, birth date and given or family name, with their comparison features."""
    person = F.struct(
        normalize_name(F.col("given_name")).alias("given"),
        normalize_name(F.col("family_name")).alias("family"),
        F.nullif("state_student_id", F.lit("")).alias("state_id"),
        bare_id(F.col("local_student_id")).alias("local_id"),
        F.col("student_active").alias("active"),
    )
    join_keys = (*BLOCKING_KEY, "name_kind", "name")
    names_df = drop_null_rows(master_df, "birth_date").select(
        "student_id", *BLOCKING_KEY, person.alias("person")
    )
    names_df = names_df.select(
        "*",
        F.posexplode(F.array("person.given", "person.family")).alias(
            "name_kind", "name"
        ),
    )
    shared_keys_df = (
        names_df.groupBy(*join_keys)
        .agg((F.min("student_id") < F.max("student_id")).alias("several"))
        .filter("several")
    )
    candidates_df = materialize(
        lookup(names_df, shared_keys_df, join_keys, "semi").distinct()
    )

    left_df, right_df = (
        candidates_df.withColumnsRenamed(
            {"student_id": f"student_id_{side}", "person": side}
        )
        for side in "ab"
    )
    return (
        salted_join(left_df, right_df, join_keys, "student_id_b", "inner")
        .filter(F.col("student_id_a") < F.col("student_id_b"))
        .groupBy("student_id_a", "student_id_b")
        .agg(
            *[
                F.bool_or(feature).alias(name)
                for name, feature in _build_pair_features().items()
            ]
        )
    )


def score_pairs(
    master_df: DataFrame, tickets_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train and save the model, then score each candidate pair with a `match_probability`.

    A pair is `ticketed`, meaning a known match, if tickets connect its ids directly or transitively.
    """
    components_df = connected_components(ticket_edges(tickets_df))
    pairs_df = generate_candidate_pairs(master_df)
    for side in "ab":
        pairs_df = lookup(
            pairs_df,
            components_df.toDF(f"student_id_{side}", f"child_{side}"),
            [f"student_id_{side}"],
        )
    flag_cols = {
        "ticketed": is_true(F.col("child_a") == F.col("child_b")),
        "held_out": F.col("student_id_a") % HOLDOUT_MODULUS == 0,
    }
    pairs_df = materialize(pairs_df.withColumns(flag_cols))

    # There are only a few boolean features, so train on their distinct combinations, weighted by count.
    feature_names = list(_build_pair_features())
    train_df = (
        pairs_df.filter(~F.col("held_out"))
        .groupBy("ticketed", *feature_names)
        .agg(F.count("*").alias("weight"))
    )
    features = build_feature_vector([F.col(name) for name in feature_names])
    model = save_and_reload_model(
        master_df.sparkSession,
        fit_logistic_regression(train_df, features, "ticketed"),
        output_dir,
    )
    scored_df = add_probability(model, pairs_df, features, "match_probability")
    report = compute_roc_report(
        scored_df.filter("held_out"), "ticketed", "match_probability"
    )
    save_report(master_df.sparkSession, report, output_dir)
    return scored_df.select(
        "student_id_a", "student_id_b", *flag_cols, "match_probability"
    )


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each candidate pair in the student master refers to the same student."""
    master_df = read_table(spark, data_dir, STUDENT_MASTER)
    tickets_df = read_table(spark, data_dir, CORRECTION_REQUESTS)
    return score_pairs(master_df, tickets_df, new_temp_path(spark, "match-model"))
