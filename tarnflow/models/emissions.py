"""Estimate a vehicle's emissions from its other attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.models.splits import TRAIN, assign_split
from tarnflow.operators.joins import join_skewed
from tarnflow.operators.sizing import materialize_for_size_stats
from tarnflow.workspace import materialize

# Shrinkage strength: at this many training rows, the group and global fits have equal weight.
PRIOR_ROWS = 3.0
# Keeps both coefficients finite when engine size and year are collinear.
RIDGE_PENALTY = 1e-3


def estimate_emissions(records: DataFrame) -> DataFrame:
    """Return ``predicted_co2`` for every vehicle record, fitting on the ``train`` split only.

    Emissions are modelled by a linear regression on engine size and year per fuel type, plus an
    offset per make. The per-fuel least-squares fits come from one aggregation, so this scales to
    any number of fuel types and makes. Missing features are imputed with the mean, and rare or
    unseen fuel types are shrunk towards the global model.
    """
    vehicles = materialize(
        records.select(
            "registration",
            assign_split(F.col("co2_emissions"), F.col("response_id"), "missing").alias(
                "split"
            ),
            "co2_emissions",
            "fuel_type",
            "make",
            F.col("engine_capacity").cast("double").alias("engine"),
            F.col("year_of_manufacture").cast("double").alias("year"),
        )
    )
    is_train = F.col("split") == TRAIN
    train = vehicles.where(is_train)
    global_model = train.agg(_fit_linear_model()).first()[0]
    baseline = _predict_linear(
        F.struct(*(F.lit(v).alias(k) for k, v in global_model.asDict().items()))
    )

    fuel_models = materialize_for_size_stats(
        train.groupBy("fuel_type").agg(_fit_linear_model().alias("plane"))
    )
    fuel_model = F.col("plane")
    weight = fuel_model["rows"] / (fuel_model["rows"] + PRIOR_ROWS)
    fitted = materialize(
        join_skewed(vehicles, fuel_models, ["fuel_type"], "left")
        .withColumn(
            "expected",
            baseline + F.zeroifnull(weight * (_predict_linear(fuel_model) - baseline)),
        )
        .select("registration", "split", "co2_emissions", "make", "expected")
    )
    offset = F.sum(F.col("co2_emissions") - F.col("expected")) / (
        F.count("*") + PRIOR_ROWS
    )
    offsets = materialize_for_size_stats(
        fitted.where(is_train).groupBy("make").agg(offset.alias("offset"))
    )
    predicted = F.greatest(F.col("expected") + F.zeroifnull("offset"), F.lit(0.0))
    return join_skewed(fitted, offsets, ["make"], "left").select(
        "registration", "split", "co2_emissions", predicted.alias("predicted_co2")
    )


def _fit_linear_model() -> Column:
    """Build an aggregate of the means and ridge coefficients, using the normal equations."""

    def comoment(first: str, second: str) -> Column:
        return F.zeroifnull(F.regr_sxy(first, second))

    ss_engine, ss_year = (
        (1 + RIDGE_PENALTY) * comoment(name, name) + RIDGE_PENALTY
        for name in ("engine", "year")
    )
    limit = F.sqrt(ss_engine * ss_year) / (1 + RIDGE_PENALTY)
    cross_term = F.greatest(F.least(comoment("engine", "year"), limit), -limit)
    sxy_engine = comoment("co2_emissions", "engine")
    sxy_year = comoment("co2_emissions", "year")
    determinant = ss_engine * ss_year - cross_term * cross_term
    return F.struct(
        F.count("*").alias("rows"),
        *(
            F.zeroifnull(F.avg(name)).alias(name)
            for name in ("co2_emissions", "engine", "year")
        ),
        ((sxy_engine * ss_year - sxy_year * cross_term) / determinant).alias(
            "per_engine"
        ),
        ((sxy_year * ss_engine - sxy_engine * cross_term) / determinant).alias(
            "per_year"
        ),
    )


def _predict_linear(model: Column) -> Column:
    effects = (
        F.zeroifnull(model[f"per_{name}"] * (F.col(name) - model[name]))
        for name in ("engine", "year")
    )
    return sum(effects, model["co2_emissions"])
