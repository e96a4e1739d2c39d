import numpy as np
import pytest

from claimloom import Run, TableStore
from claimloom.marts.core import jobs as core
from claimloom.marts.readmissions import jobs as readmissions
from claimloom.models import jobs
from claimloom.models.hospital_rates import compute_standardized_rates
from claimloom.models.readmission_risk import (
    ReadmissionModel,
    index_admissions,
    evaluate_by_split,
)
from claimloom.operators.lookups import create_literal_table
from tests.support import collect_sorted_rows


def roc_area(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return np.mean((differences > 0) + 0.5 * (differences == 0))


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    return Run.over(spark, sample_dir)


def test_model_round_trips_and_is_independent_of_partitioning(spark, run):
    admissions_df = run.stored(jobs.admissions)
    model = ReadmissionModel.fit(admissions_df)
    assert (
        ReadmissionModel.from_table(
            TableStore(spark).replace("m", model.to_table(spark))
        )
        == model
    )
    assert ReadmissionModel.fit(admissions_df.repartition(5)) == model


@pytest.mark.parametrize("training_rows", ["false", "label = 0", "label = 1"])
def test_model_fit_on_empty_or_single_class_data_scores_all_admissions(
    run, training_rows
):
    admissions_df = run.stored(jobs.admissions)
    scored_df = ReadmissionModel.fit(admissions_df.where(training_rows)).score(
        admissions_df
    )
    assert (
        scored_df.where("probability > 0 AND probability < 1").count()
        == admissions_df.count()
    )


def test_features_do_not_leak_future_admissions(run):
    summary_df = run.stored(readmissions.summary)
    cutoff_filter = "discharge_date < DATE'2022-06-01'"
    pre_cutoff_df = index_admissions(
        summary_df.where(cutoff_filter), core.stay_conditions(run), core.patients(run)
    )
    assert collect_sorted_rows(pre_cutoff_df) == collect_sorted_rows(
        run.stored(jobs.admissions).where(cutoff_filter)
    )


def test_standardized_rates_recover_simulated_hospital_rates(spark):
    rng = np.random.default_rng(6)
    ratios = rng.gamma(16, 1 / 16, 120)
    sizes = rng.choice([3, 20, 400], 120)
    admissions = []
    for facility_npi, (ratio, size) in enumerate(zip(ratios, sizes)):
        risks = rng.uniform(0.02, rng.choice([0.15, 0.4]), size)
        admissions += [
            (facility_npi, int(rng.random() < risk * ratio), risk) for risk in risks
        ]
    scored_df = create_literal_table(
        spark, "facility_npi int, label int, probability double", admissions
    )
    rates = compute_standardized_rates(scored_df).orderBy("facility_npi").toPandas()

    true_rates = ratios * rates.overall_rate
    assert (
        np.abs(rates.standardized_rate - true_rates).mean()
        < np.abs(rates.observed_rate - true_rates).mean() / 2
    )
    assert (
        np.abs(rates.standardized_rate - true_rates).mean()
        < np.abs(rates.overall_rate - true_rates).mean()
    )
    assert (
        (rates.rate_lower <= true_rates) & (true_rates <= rates.rate_upper)
    ).mean() >= 0.9
    assert (
        rates.reliability[sizes == 3].max()
        < 0.1
        < 0.5
        < rates.reliability[sizes == 400].min()
    )
    assert set(rates.performance[sizes == 3]) == {"no different"}
    assert ratios[rates.performance == "worse"].min() > 1


def test_roc_auc_distinguishes_nearly_equal_probabilities(scattered):
    """Of the six positive-negative pairs, three are concordant and one is tied."""
    rows = [
        (0.1, 0),
        (0.1 + 1e-12, 1),
        (0.1 + 2e-12, 0),
        (0.1 + 3e-12, 1),
        (0.1 + 3e-12, 0),
    ]
    scored_df = create_literal_table(scattered, "probability double, label int", rows)
    metrics_df = evaluate_by_split(scored_df.selectExpr("*", "'test' AS split"))
    assert metrics_df.first().roc_area == 3.5 / 6
