"""The stored monthly revenue report, refreshed incrementally by month."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession

from cabstand.models.revenue import monthly_revenue, get_report_trips
from cabstand.plans.months import ServiceMonth, in_service_months, overwrite_months
from cabstand.sources.published import PublishedTable
from cabstand.sources.raw import Sources


class ReportStore(PublishedTable):
    """The report table at ``path``, partitioned by service and month."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["service_type", "revenue_month"])

    def rebuild(self, sources: Sources) -> None:
        self.replace(self.clustered(monthly_revenue(get_report_trips(sources))))

    def refresh(self, sources: Sources, months: Collection[ServiceMonth]) -> None:
        """Recompute the given months from all their raw rows, so that redelivered trips are deduplicated.

        Other months are neither read nor written.
        """
        trips_df = get_report_trips(sources).where(
            in_service_months("pickup_datetime", months)
        )
        overwrite_months(self, self.clustered(monthly_revenue(trips_df)), months)
