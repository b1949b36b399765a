"""Tests for the scans and shuffles that jobs run before returning a plan, using Spark's event log."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumeline import Sources, run
from plumeline.analytics.requests import (
    expand_expected_station_days,
    compute_kpis_per_request,
)
from plumeline.operators import joins
from plumeline.operators.dedup import drop_copies
from plumeline.plans.selection import select_typed_days
from tests.support import day, make_df, write_tables

REQUESTS_SCHEMA = "run_id long, run_date date, start_date string, end_date string, station_list string"
READINGS_SCHEMA = (
    "reading_id long, station_id string, date date, aqi double, co2_ppm double"
)


def test_run_shuffles_weather_once_and_counts_rows_without_extra_scans(
    spark, tmp_path, configure, stage_totals
):
    configure(joins.BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    weather = [
        {"weather_id": n, "station_id": str(n % 4900), "date": day(1)}
        for n in range(5000)
    ]
    readings = [
        {"reading_id": n, "station_id": str(n), "date": str(day(1))} for n in range(300)
    ]
    readings.append(readings[0] | {"reading_id": 300})
    data_dir = write_tables(tmp_path / "data", air_quality=readings, weather=weather)

    status = run(spark, Sources.in_folder(data_dir), f"{tmp_path}/out").status()

    assert status["rows_read"] == {
        "air_quality": 301,
        "weather": 5000,
        "renewable_shares": 0,
    }
    assert [
        count for count in stage_totals("shuffle.write.recordsWritten") if count > 1000
    ] == [4900]
    # Weather is scanned twice: once in full and once for the key columns only.
    large_reads = [count for count in stage_totals("input.recordsRead") if count > 300]
    assert sorted(large_reads) == [301, 5000, 5000]


def test_deduplication_shuffles_only_duplicate_rows(spark, stage_totals):
    ids_df = spark.range(2000, numPartitions=4).select((F.col("id") % 1990).alias("id"))
    payloads_df = ids_df.withColumn(
        "body",
        F.concat(*[F.sha2(F.concat("id", F.lit(f"/{n}")), 512) for n in range(8)]),
    )
    assert (
        drop_copies(payloads_df, "id").agg(F.sum(F.length("body"))).first()[0]
        == 1990 * 1024
    )
    assert sum(stage_totals("shuffle.write.bytesWritten")) < 100 * 1024


@pytest.mark.parametrize("as_stored", [lambda date: date, str])
def test_date_filter_pushdown_skips_unselected_row_groups(
    spark, tmp_path, stage_totals, as_stored
):
    dates_table = pa.table(
        {"date": [as_stored(day(n)) for n in range(90) for _ in range(10)]}
    )
    pq.write_table(dates_table, tmp_path / "days.parquet", row_group_size=10)
    assert (
        select_typed_days(
            spark.read.parquet(str(tmp_path)), [day(2), day(3), day(80)]
        ).count()
        == 30
    )
    assert stage_totals("input.recordsRead") == [30]


def test_requests_join_on_month_and_explode_date_range_once(
    spark, many_partitions, capsys
):
    requests = make_df(spark, REQUESTS_SCHEMA, [(1, day(5), None, None, "A")])
    readings = make_df(
        spark, READINGS_SCHEMA, [(n, "A", day(n), 1.0, 2.0) for n in range(-900, 900)]
    )
    kpis_df = compute_kpis_per_request(requests, readings)
    assert kpis_df.collect() == [(1, 14, 14, 1.0, 2.0)]
    kpis_df.explain()
    assert re.search(r"Join \[station_id#\d+, month#", capsys.readouterr().out)

    expand_expected_station_days(requests, readings).explain()
    plan = capsys.readouterr().out
    (explode_child,) = re.findall(
        r"Generate explode.*sequence\(window_start.*\n(.*)", plan
    )
    assert "Exchange hashpartitioning(run_id" in explode_child
