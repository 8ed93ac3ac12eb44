"""Cohort statistics over patient and wine profiles.

Patients carry age, sex (0 male, 1 female), BMI and 0/1 health flags;
wines carry alcohol and residual sugar. A NULL attribute never meets a
condition. Every report is a single aggregation pass: all counts and
means of a report come from one ``agg`` over conditional expressions, so
the data is scanned once and combined map-side. Percentages are of all
patients (or wines) in the cohort and rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.money import decimal_avg, percent

SEXES = {"male": 0, "female": 1}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _mean(value: Column, cond: Column | None = None) -> Column:
    v = value if cond is None else F.when(cond, value)
    return decimal_avg(F.sum(v), F.count(v), 1, precision=10)


def patient_overview_frame(patients: DataFrame) -> DataFrame:
    everyone = F.count(F.lit(1))
    return patients.agg(
        everyone.alias("patients"),
        _mean(F.col("age")).alias("mean_age"),
        _mean(F.col("age"), F.col("sex") == 0).alias("mean_age_male"),
        _mean(F.col("age"), F.col("sex") == 1).alias("mean_age_female"),
        percent(_count_if(F.col("fruits") & F.col("veggies")), everyone).alias("pct_fruit_and_veg"),
        percent(_count_if(F.col("smoker")), everyone).alias("pct_smokers"),
        percent(_count_if(~F.col("active") & (F.col("bmi") > 26)), everyone).alias("pct_inactive_bmi_over_26"))


def bmi_threshold(patients: DataFrame, k: float = 2.0) -> Column:
    """Mean BMI plus ``k`` sample standard deviations, as a scalar subquery."""
    return patients.select(F.avg("bmi") + F.lit(k) * F.stddev_samp("bmi")).scalar()


def health_by_sex_frame(patients: DataFrame) -> DataFrame:
    """Six metrics as rows, male and female as columns."""
    threshold = bmi_threshold(patients)
    metrics = {
        "pct_diabetes": F.col("diabetes"),
        "pct_high_chol": F.col("high_chol"),
        "pct_bmi_outlier": F.col("bmi") > threshold,
        "pct_inactive": ~F.col("active"),
        "pct_high_bp": F.col("high_bp"),
    }
    cols = []
    for sex, code in SEXES.items():
        of_sex = F.col("sex") == code
        cols.append(_mean(F.col("age"), of_sex).alias(f"mean_age__{sex}"))
        for name, cond in metrics.items():
            cols.append(percent(_count_if(of_sex & cond), _count_if(of_sex)).alias(f"{name}__{sex}"))
    wide = patients.agg(*cols)
    names = ["mean_age", *metrics]
    stacked = ", ".join(f"'{m}', `{m}__male`, `{m}__female`" for m in names)
    return wide.selectExpr(f"stack({len(names)}, {stacked}) AS (metric, male, female)")


def bmi_outliers_frame(patients: DataFrame) -> DataFrame:
    threshold = bmi_threshold(patients)
    return (patients.filter(F.col("bmi") > threshold)
            .select("event_id", "user_id", "bmi", threshold.alias("threshold")))


def wine_profile_frame(wines: DataFrame) -> DataFrame:
    everyone = F.count(F.lit(1))
    return wines.agg(everyone.alias("wines"),
                     percent(_count_if(F.col("alcohol") > 11), everyone).alias("pct_alcohol_over_11"),
                     F.max("alcohol").alias("max_alcohol"))


def wine_scatter_frame(wines: DataFrame, id_col: str = "wine_id") -> DataFrame:
    """The (sugar, alcohol) points with both values known."""
    return wines.filter(F.col("sugar").isNotNull() & F.col("alcohol").isNotNull()).select(
        id_col, "sugar", "alcohol")
