"""Models that predict a trip's fare, duration and probability of a generous tip."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import share
from cabstand.learning.training import TripModel
from cabstand.reports.payments import TIP_ELIGIBLE_FILTER

_METERED_TRIP_FILTER = "trip_distance > 0 AND trip_distance <= 100 AND trip_duration_minutes BETWEEN 1 AND 180"

_LOCATION_TIME_FEATURES = {
    "service": "service_type",
    "hour": "hour(pickup_datetime)",
    "weekend_hour": "IF(weekday(pickup_datetime) >= 5, hour(pickup_datetime), -1)",
    "from_borough": "pickup_borough",
    "to_borough": "dropoff_borough",
    "boroughs": "concat(pickup_borough, ' to ', dropoff_borough)",
}
_PROBABILITY_BINS = 10_000


class _Regression(TripModel):
    def evaluate(
        self, scores: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        """Return the mean absolute error of the model and of a baseline that always predicts the training median."""
        median = train_df.agg(F.percentile_approx("truth", 0.5).cast("double")).first()[
            0
        ]
        truth = F.col("truth").cast("double")
        errors = scores.agg(
            F.avg(F.abs(truth - F.col("prediction"))).alias("mean_absolute_error"),
            F.avg(F.abs(truth - F.lit(median))).alias("baseline_error"),
        )
        return errors.first().asDict()


class FareModel(_Regression):
    """Linear fare model: a base fare plus per-mile and per-minute rates, with separate terms for special rate codes."""

    eligible = f"fare_amount > 0 AND fare_amount <= 500 AND {_METERED_TRIP_FILTER}"
    truth = "fare_amount"
    label = "fare_amount"
    numbers = {
        "miles": "trip_distance",
        "minutes": "trip_duration_minutes",
        "flat": "rate_code_id <=> 2",
        "flat_miles": "IF(rate_code_id = 2, trip_distance, 0)",
        "flat_minutes": "IF(rate_code_id = 2, trip_duration_minutes, 0)",
        "far_airport": "rate_code_id <=> 3",
        "out_of_town_miles": "IF(rate_code_id = 4, trip_distance, 0)",
        "negotiated_miles": "IF(rate_code_id = 5, trip_distance, 0)",
        "green": "service_type = 'Green'",
    }
    output = "predicted_fare"
    untrained = 0.0

    def estimate(self, train_df: DataFrame, size: int) -> Transformer:
        """Fit least squares, then refit with large residuals downweighted to limit the influence of mistyped fares."""
        regression = LinearRegression(
            solver="normal",
            weightCol="weight",
            regParam=0.01 / size,
            standardization=False,
        )
        initial_model = regression.fit(train_df.withColumn("weight", F.lit(1.0)))
        weight = F.expr("1 / greatest(abs(label - prediction), 1)")
        return regression.fit(
            initial_model.transform(train_df).select(
                "features", "label", weight.alias("weight")
            )
        )

    def prediction(self) -> Column:
        return F.greatest("prediction", F.lit(0.0))


class DurationModel(_Regression):
    """Log-log regression of duration on distance, with hour and borough effects. Uses features known at pickup."""

    eligible = _METERED_TRIP_FILTER
    truth = "trip_duration_minutes"
    label = "ln(trip_duration_minutes)"
    numbers = {
        "log_miles": "ln(trip_distance)",
        "log_miles_plus_one": "log1p(trip_distance)",
    }
    categories = _LOCATION_TIME_FEATURES
    output = "predicted_minutes"
    untrained = 1.0

    def estimate(self, train_df: DataFrame, size: int) -> Transformer:
        """Fit in one pass. The L2 penalty has the weight of a few trips, so it only shrinks rare-category effects."""
        return LinearRegression(regParam=2 / size, standardization=False).fit(train_df)

    def prediction(self) -> Column:
        return F.expr("least(greatest(exp(prediction), 1D), 180D)")


class TipModel(TripModel):
    """Logistic regression for the probability that a card payment includes a tip of at least 18% of the fare."""

    eligible = TIP_ELIGIBLE_FILTER
    truth = "tip_amount >= 0.18 * fare_amount AS generous"
    label = "tip_amount >= 0.18 * fare_amount"
    numbers = {
        "log_fare": "log1p(least(fare_amount, 500))",
        "log_miles": "log1p(least(greatest(trip_distance, 0), 100))",
        "log_minutes": "log1p(least(greatest(trip_duration_minutes, 0), 180))",
    }
    categories = {
        **_LOCATION_TIME_FEATURES,
        "from_zone": "pickup_location_id",
        "to_zone": "dropoff_location_id",
        "vendor": "vendor_id",
        "rate_code": "rate_code_id",
    }
    output = "probability"
    untrained = 0.5

    def estimate(self, train_df: DataFrame, size: int) -> Transformer:
        regression = LogisticRegression(
            family="binomial", regParam=4 / size, standardization=False, maxIter=25
        )
        return regression.fit(train_df)

    def prediction(self) -> Column:
        return vector_to_array("probability")[1]

    def evaluate(
        self, scores: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        """Approximate ROC AUC from counts in narrow probability bins to avoid sorting all trips."""
        bins = scores.groupBy(
            F.floor(F.col("prediction") * _PROBABILITY_BINS).alias("bin")
        ).agg(
            F.expr("double(count_if(truth)) AS generous"),
            F.expr("double(count_if(NOT truth)) AS others"),
        )
        negatives_below = (
            F.sum("others").over(Window.orderBy("bin")) - F.col("others") / 2
        )
        auc = share(
            F.expr("sum(generous * outranked)"), F.expr("sum(generous) * sum(others)")
        )
        return {
            "area_under_roc": bins.withColumn("outranked", negatives_below)
            .agg(auc)
            .first()[0]
        }
