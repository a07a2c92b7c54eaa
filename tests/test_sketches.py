import bisect
import math
from collections import defaultdict

from cabstand.quality.profiles import MEASURES
from cabstand.sketches.queries import approx_distinct_trips_routes
from cabstand.sketches.sampling import StratifiedSample
from cabstand.sketches.summaries import (
    PERCENTILES,
    estimate_distinct_counts,
    distinct_sketches,
    estimate_quantiles,
)
from cabstand.sources.raw import Sources
from tests.support import get_data_folder, collect_sorted_rows


def test_distinct_count_estimates_are_within_tolerance(spark, tables):
    for location in (tables, get_data_folder("sf0.01")):
        groups = defaultdict(list)
        columns = (
            "service_type",
            "file_month",
            "vendorid",
            "pickup_datetime",
            "pulocationid",
            "dolocationid",
        )
        for service, month, *row in collect_sorted_rows(
            Sources(spark, location).records.where("vendorid IS NOT NULL"), *columns
        ):
            groups[service, month].append(row)
            groups[service, None].append(row)
        estimates = approx_distinct_trips_routes(spark, location).collect()
        assert len(estimates) == len(groups)
        for service, month, row_count, *estimated_counts in estimates:
            rows = groups[service, month]
            exact_counts = len({tuple(row[:3]) for row in rows}), len(
                {tuple(row[2:]) for row in rows if None not in row[2:]}
            )
            assert row_count == len(rows)
            assert all(
                abs(estimate - exact) <= max(3, 0.05 * exact)
                for estimate, exact in zip(estimated_counts, exact_counts)
            )


def test_distinct_count_estimates_ignore_duplicates_and_row_order(spark):
    records_df = Sources(spark, get_data_folder("sf0.01")).records
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimate_distinct_counts(distinct_sketches(df)).drop("row_count")
        )
        for df in (records_df, records_df.union(records_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_quantile_estimates_are_input_values_within_rank_error(spark, tables):
    records_df = Sources(spark, tables).records.union(
        Sources(spark, get_data_folder("sf0.01")).records
    )
    groups = defaultdict(list)
    for service, pickup, *values in records_df.select(
        "service_type", "pickup_datetime", *MEASURES
    ).collect():
        for measure, value in zip(MEASURES, values):
            if value is not None and not math.isnan(value):
                bisect.insort(
                    groups[service, pickup and pickup.date().replace(day=1), measure],
                    value,
                )
    estimates = estimate_quantiles(records_df).collect()
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for *group_key, percentile, count, estimate in estimates:
        values = groups[tuple(group_key)]
        ranks = range(
            bisect.bisect_left(values, estimate) + 1,
            bisect.bisect_right(values, estimate) + 1,
        )
        assert count == len(values)
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_stratified_sample_selects_smallest_keys_across_buckets(spark):
    df = spark.range(1001).selectExpr(
        "md5(string(id)) AS key", "IF(id = 0, 'lone', NULL) AS stratum"
    )
    null_stratum_keys = sorted(key for key, stratum in df.collect() if stratum is None)
    sampler = StratifiedSample(["stratum"], "key", one_in=3, bucket_digits=1)
    sample = collect_sorted_rows(
        sampler.draw(sampler.candidates(df, sampler.quotas(df))),
        "stratum",
        "key",
        "weight",
    )
    assert sample[:-1] == [(None, key, 1000 / 334) for key in null_stratum_keys[:334]]
    assert sample[-1][::2] == ("lone", 1)
