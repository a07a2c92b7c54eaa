"""Prefilter rows for key lookups by shuffling an 8-byte hash per row instead of the full key.

Fingerprints can collide, so the candidate rows must still be compared on their actual keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.layout import repartition_by_row_count
from cabstand.sources.tables import materialize

FINGERPRINT = "_fingerprint"
MAX_BROADCAST_FINGERPRINTS = 4_000_000


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


class FingerprintSet:
    """A materialized set of fingerprints, built from a single-column DataFrame."""

    def __init__(self, hashes_df: DataFrame):
        self._values = materialize(hashes_df.toDF(FINGERPRINT), "fingerprints")
        self.count = self._values.count()

    @classmethod
    def repeated_in(cls, df: DataFrame, key: Sequence[str]) -> FingerprintSet:
        """Return the fingerprints that occur more than once in ``df``. These cover all duplicate keys."""
        hashes_df = repartition_by_row_count(
            df.select(fingerprint(key).alias(FINGERPRINT)), df.count(), FINGERPRINT
        )
        return cls(
            hashes_df.groupBy(FINGERPRINT).count().where("count > 1").drop("count")
        )

    def pick(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Filter ``df`` to the rows whose key fingerprint is in this set."""
        if not self.count:
            return df.where(F.lit(False))
        hashes_df = (
            F.broadcast(self._values)
            if self.count <= MAX_BROADCAST_FINGERPRINTS
            else self._values
        )
        return df.join(hashes_df, fingerprint(key) == F.col(FINGERPRINT), "left_semi")
