"""Empirical Bayes estimates of risk-standardized readmission rates.

A hospital's readmissions are modeled as Poisson, with a mean of its expected count times a
hospital-specific ratio. The ratios have a gamma prior with mean 1, whose variance is estimated from
all hospitals (Clayton and Kaldor, Biometrics, 1987). A small hospital's ratio therefore shrinks
toward 1, while a large hospital's stays near its observed-to-expected ratio.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.staging import stage

# The standard normal quantile for a 95% interval.
Z_95 = 1.959964

# Default floor on the standard deviation of hospital ratios, so intervals never have zero width.
MIN_SPREAD = 0.05


def compute_standardized_rates(
    predictions: DataFrame, min_spread: float = MIN_SPREAD
) -> DataFrame:
    """Compute rates per non-null facility from admissions with a label and predicted probability.

    standardized_rate is the rate that the hospital would have with the average case mix;
    rate_lower and rate_upper are its 95% credible interval. reliability is the weight given to the
    hospital's own data, and performance compares the interval with overall_rate.

    `min_spread` is a floor on the estimated standard deviation of the hospital ratios. When the
    floor applies, it affects every rate and interval, and spread_is_floor is true.
    """
    if min_spread <= 0:
        raise ValueError("min_spread must be positive")
    hospitals = stage(
        predictions.filter("facility_npi IS NOT NULL")
        .groupBy("facility_npi")
        .agg(
            F.count("*").alias("index_admissions"),
            F.sum("label").alias("readmissions"),
            F.sum("probability").alias("expected_readmissions"),
            F.expr("sum(probability * (1 - probability)) AS chance_variance"),
        )
    )
    excess_variance = (
        "sum(power(readmissions - expected_readmissions, 2) - chance_variance)"
    )
    prior_variance = (
        f"try_divide({excess_variance}, sum(power(expected_readmissions, 2)))"
    )
    overall = hospitals.selectExpr(
        "struct(sum(readmissions) / sum(index_admissions) AS rate,"
        f" 1 / greatest({prior_variance}, {min_spread**2}D) AS prior_weight,"
        f" ({prior_variance} >= {min_spread**2}D) IS NOT TRUE AS spread_is_floor)"
    )
    posterior = hospitals.withColumn("overall", overall.scalar()).selectExpr(
        "*",
        "readmissions + overall.prior_weight AS shape",
        "expected_readmissions + overall.prior_weight AS exposure",
    )

    def rate_quantile_expr(z: float) -> str:
        """Return SQL for the rate at a gamma quantile, using the Wilson-Hilferty approximation."""
        quantile_factor = (
            f"power(greatest(1 - 1 / (9 * shape) + {z}D / (3 * sqrt(shape)), 0), 3)"
        )
        return f"least(overall.rate * shape / exposure * {quantile_factor}, 1)"

    rates = posterior.selectExpr(
        "facility_npi",
        "index_admissions",
        "readmissions",
        "expected_readmissions",
        "readmissions / index_admissions AS observed_rate",
        "overall.rate AS overall_rate",
        "least(overall.rate * shape / exposure, 1) AS standardized_rate",
        f"{rate_quantile_expr(-Z_95)} AS rate_lower",
        f"{rate_quantile_expr(Z_95)} AS rate_upper",
        "expected_readmissions / exposure AS reliability",
        "overall.spread_is_floor",
    )
    return rates.selectExpr(
        "*",
        "CASE WHEN rate_upper < overall_rate THEN 'better' WHEN rate_lower > overall_rate"
        " THEN 'worse' ELSE 'no different' END AS performance",
    )
