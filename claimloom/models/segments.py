"""Segment patients by their chronic conditions using k-means clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.sql import quoted
from claimloom.operators.lookups import create_literal_table
from claimloom.operators.sets import k_means


def segment_patients(
    condition_sets: DataFrame, condition_names: Sequence[str], num_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the patients' segment assignments, and each segment's size and centroid.

    A centroid is expressed as the share of the segment's patients who have each condition.
    `condition_sets` is read twice.
    """
    vocabulary = (
        f"CAST(array({', '.join(map(quoted, condition_names))}) AS ARRAY<STRING>)"
    )
    index_expr = f"CAST(array_position({vocabulary}, name) - 1 AS INT)"
    patients = condition_sets.selectExpr(
        "patient_id",
        "size(conditions) AS condition_count",
        f"transform(conditions, name -> {index_expr}) AS numbers",
    )
    model = k_means(patients, "numbers", len(condition_names), num_segments)
    centroids = create_literal_table(
        condition_sets.sparkSession,
        "segment int, patients bigint, condition_name string, share double",
        (
            (segment, int(model.sizes[segment]), name, share)
            for segment, centroid in enumerate(model.centres.tolist())
            for name, share in zip(condition_names, centroid)
        ),
    )
    return model.assign(patients, "numbers").drop("numbers"), centroids
