"""Recalibrate the risk model's weights to a population's spend using ridge regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.lookups import create_literal_table
from claimloom.operators.sets import aggregate_cooccurrences

INTERCEPT = "intercept"
RIDGE_PENALTY = 10.0


def build_spend_examples(
    members: DataFrame, categories: DataFrame, member_paid: DataFrame
) -> DataFrame:
    """Return a sorted array of feature names and mean monthly spend for each continuing member."""
    targets = member_paid.groupBy("patient_id").agg(
        F.expr("CAST(sum(total_paid) AS DOUBLE) / count(*) AS target")
    )
    base_features = f"array('{INTERCEPT}', 'gender=' || gender, 'age=' || age_group, 'dual=' || dual_status)"
    hcc_features = "transform(coalesce(hcc_codes, array()), code -> 'hcc=' || code)"
    return (
        members.filter("enrollment_status = 'Continuing'")
        .dropna(subset=["gender", "age_group"])
        .join(targets, "patient_id")
        .join(categories, "patient_id", "left")
        .selectExpr(
            f"sort_array(concat({base_features}, {hcc_features})) AS features", "target"
        )
    )


def fit_weights(examples: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Solve exactly for the weights minimizing squared error plus `penalty` times squared weights.

    With binary features, the Gram matrix of the normal equations holds co-occurrence counts, which
    Spark computes in one pass. Its size depends on the number of features, not on the population.
    The intercept is not penalized.
    """
    cooccurrences = aggregate_cooccurrences(
        examples, "features", summed=["target"]
    ).collect()
    features = sorted({row.item_a for row in cooccurrences})
    feature_index = {name: index for index, name in enumerate(features)}
    gram_matrix = np.zeros((len(features), len(features)))
    target_sums = np.zeros(len(features))
    for row in cooccurrences:
        i = feature_index[row.item_a]
        j = feature_index[row.item_b]
        gram_matrix[i, j] = gram_matrix[j, i] = row.rows
        if i == j:
            target_sums[i] = row.target
    penalty_matrix = np.diag(
        [0.0 if name == INTERCEPT else penalty for name in features]
    )
    weights = np.linalg.solve(gram_matrix + penalty_matrix, target_sums)
    return create_literal_table(
        examples.sparkSession,
        "feature string, examples bigint, weight double",
        zip(features, gram_matrix.diagonal().astype(int).tolist(), weights.tolist()),
    )
