"""Deterministic stratified sampling that is reproducible across environments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StratifiedSample:
    """Sample the ``ceil(n / one_in)`` items with the smallest ``key`` (a hex hash) from each stratum of ``n`` items.

    To avoid sorting a whole stratum, keys are counted per bucket. The counts identify the buckets fully within the
    quota and the boundary bucket. Only rows in those buckets are kept, and each bucket is ranked independently.
    """

    strata: Sequence[str]
    key: str
    one_in: int = 100
    bucket_digits: int = 4

    def quotas(self, items_df: DataFrame) -> DataFrame:
        """Return the buckets to sample with their remaining quota, given one row of strata and key per item."""
        stratum_window = Window.partitionBy(
            *(f"_bucket.{name}" for name in self.strata)
        )
        preceding_count = F.sum("count").over(
            stratum_window.orderBy("_bucket._digits")
        ) - F.col("count")
        return (
            items_df.groupBy(self._bucket())
            .count()
            .withColumns(
                {"size": F.sum("count").over(stratum_window), "before": preceding_count}
            )
            .withColumn(
                "quota", F.expr(f"(size + {self.one_in - 1}) DIV {self.one_in}")
            )
            .where("before < quota")
            .selectExpr("_bucket", "quota - before AS _room", "size / quota AS weight")
        )

    def candidates(self, df: DataFrame, quotas_df: DataFrame) -> DataFrame:
        """Return the rows in the selected buckets with their ``weight``. Items are not deduplicated at this stage."""
        return df.select("*", self._bucket()).join(quotas_df, "_bucket")

    def draw(self, candidates_df: DataFrame) -> DataFrame:
        """Draw the sample from candidates that have been deduplicated to one row per item."""
        row_number = F.row_number().over(
            Window.partitionBy("_bucket").orderBy(self.key)
        )
        return (
            candidates_df.withColumn("_place", row_number)
            .where("_place <= _room")
            .drop("_bucket", "_room", "_place")
        )

    def _bucket(self) -> Column:
        """Bucket rows by stratum and key prefix, with one overflow bucket for all high keys.

        Hashes are uniformly distributed, so only a small stratum's quota reaches the overflow bucket.
        """
        num_buckets = 16**self.bucket_digits
        max_prefix = f"{min(2 * num_buckets // self.one_in + 1, num_buckets - 1):0{self.bucket_digits}x}"
        prefix_expr = (
            f"least(left({self.key}, {self.bucket_digits}), '{max_prefix}') AS _digits"
        )
        return F.expr(f"struct({', '.join(self.strata)}, {prefix_expr}) AS _bucket")
