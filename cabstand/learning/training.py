"""Shared lifecycle of the per-trip models: train, save, load, score and report metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import date
from itertools import zip_longest
from typing import ClassVar, NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import wall_clock
from cabstand.operators.ranking import top_n_per_group
from cabstand.sources.files import CommitLog
from cabstand.sources.tables import create_local_df, materialize, replace_table

log = logging.getLogger(__name__)

MAX_CATEGORY_VALUES = 500


class TrainingResult(NamedTuple):
    scores: DataFrame
    """The ``trip_id``, ground truth and prediction for each trip in the test set."""
    metrics: dict[str, float | None]
    model_path: str | None
    """Path of the saved model, or ``None`` if the training set was empty."""


class TripModel:
    """Base class for per-trip predictions from fact columns. Subclasses define the target, features and estimator."""

    eligible: ClassVar[str]
    """SQL predicate selecting the trips that the model applies to."""
    truth: ClassVar[str]
    """The ground truth, as a named SQL expression."""
    label: ClassVar[str]
    """SQL expression for the training label."""
    numbers: ClassVar[Mapping[str, str]]
    """Numeric features, which must not be null for an eligible trip."""
    categories: ClassVar[Mapping[str, str]] = {}
    """Categorical features. The most frequent values are one-hot encoded; null, unseen and rare ones share a bucket."""
    output: ClassVar[str]
    """Name of the prediction column."""
    untrained: ClassVar[float]
    """Fallback prediction when the training set is empty."""

    def estimate(self, train_df: DataFrame, size: int) -> Transformer:
        """Fit the estimator to ``size`` rows of ``features`` and ``label``."""
        raise NotImplementedError

    def prediction(self) -> Column:
        """Convert the estimator's output to a prediction in the target's units."""
        raise NotImplementedError

    def evaluate(
        self, scores: DataFrame, train_df: DataFrame
    ) -> dict[str, float | None]:
        """Compute metrics from ``truth`` and ``prediction`` in ``scores``. ``train_df`` has the training ``truth``."""
        raise NotImplementedError

    def train(self, trips: DataFrame, size: int) -> PipelineModel:
        """Fit a pipeline to ``size`` eligible trips. It includes the feature stages, so it accepts plain fact rows."""
        feature_model = Pipeline(stages=self._encoders(trips)).fit(trips)
        train_df = feature_model.transform(trips).selectExpr(
            "features", f"double({self.label}) AS label"
        )
        return PipelineModel([*feature_model.stages, self.estimate(train_df, size)])

    def score(self, trips: DataFrame, model_path: str) -> DataFrame:
        """Return the eligible trips with predictions from a saved model."""
        predictions = PipelineModel.load(model_path).transform(
            trips.where(self.eligible)
        )
        return predictions.select(*trips.columns, self.prediction().alias(self.output))

    def run_trial(self, trips: DataFrame, cutoff: date, folder: str) -> TrainingResult:
        """Train on the trips picked up before ``cutoff`` and score the others.

        Write the latest ``scores`` under ``folder``. Each trial also adds a model to ``models`` and a record with its
        path to ``metrics``. Models are never overwritten, so jobs scoring with an earlier model are unaffected.
        """
        trips = materialize(trips.where(self.eligible), "model-input")
        is_train = F.col("pickup_datetime") < wall_clock(cutoff)
        train_df = trips.where(is_train)
        test_df = trips.where(~is_train)
        size = train_df.count()
        model_path = f"{folder}/models/{uuid.uuid4().hex}" if size else None
        if model_path:
            self.train(train_df, size).save(model_path)
            scored = self.score(test_df, model_path)
        else:
            log.warning(
                "no trips before %s to learn from; predicting %s",
                cutoff,
                self.untrained,
            )
            scored = test_df.withColumn(self.output, F.lit(self.untrained))
        scores = replace_table(
            scored.selectExpr("trip_id", self.truth, self.output), f"{folder}/scores"
        )

        train_truth = train_df.selectExpr(self.truth).toDF("truth")
        metrics = {
            "training_trips": size,
            **self.evaluate(scores.toDF("trip_id", "truth", "prediction"), train_truth),
        }
        CommitLog(trips.sparkSession, f"{folder}/metrics").append(
            {"model": model_path, **metrics}
        )
        log.info("%s: %s", type(self).__name__, metrics)
        return TrainingResult(scores, metrics, model_path)

    def _category_texts(self) -> list[str]:
        """Build SQL that casts categorical features to strings, prefixed because the encoder rejects empty names."""
        return [
            f"concat('=', string({expr})) AS _{name}"
            for name, expr in self.categories.items()
        ]

    def _frequent_values(self, trips: DataFrame) -> list[list[str]]:
        """Return each categorical feature's most frequent values. The cap bounds model size at any cardinality."""
        values = trips.selectExpr(*self._category_texts())
        counts = (
            values.select(F.posexplode(F.array(*values.columns)))
            .dropna()
            .groupBy("pos", "col")
            .count()
        )
        top_values = top_n_per_group(
            counts, ["pos"], ["count DESC", "col"], MAX_CATEGORY_VALUES, "rank"
        ).collect()
        return [
            sorted(row.col for row in top_values if row.pos == index)
            for index in range(len(self.categories))
        ]

    def _encoders(self, trips: DataFrame) -> list:
        features = [
            f"double({expr}) AS _{name}" for name, expr in self.numbers.items()
        ] + self._category_texts()
        stages = [
            SQLTransformer(statement=f"SELECT *, {', '.join(features)} FROM __THIS__")
        ]
        inputs, indices, onehot = (
            [f"_{name}{suffix}" for name in self.categories]
            for suffix in ("", "_index", "_flags")
        )
        if self.categories:
            vocab_rows = zip_longest(*self._frequent_values(trips))
            indexer = StringIndexer(
                inputCols=inputs, outputCols=indices, handleInvalid="keep"
            )
            stages.append(
                indexer.fit(
                    create_local_df(
                        trips.sparkSession, vocab_rows, dict.fromkeys(inputs, "string")
                    )
                )
            )
            stages.append(
                OneHotEncoder(inputCols=indices, outputCols=onehot, dropLast=False)
            )
        return [
            *stages,
            VectorAssembler(
                inputCols=[f"_{name}" for name in self.numbers] + onehot,
                outputCol="features",
            ),
        ]
