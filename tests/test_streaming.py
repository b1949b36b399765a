"""Tests that streaming jobs match batch results regardless of ordering, batching and restarts."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from plumeline.cli import STREAM_JOBS, main
from plumeline.definitions import build_query_sql
from plumeline.schemas import AIR_QUALITY
from plumeline.sources.tables import load_weather, read_table
from plumeline.streaming.job import StreamJob
from plumeline.streaming.kpis import CategoryCounts, CityKpiJob
from plumeline.streaming.monitoring import StationStatus
from plumeline.streaming.replay import replay
from tests.support import assert_matches_sql, collect_sorted

JOBS = {f"stream_{name}": job for name, job in STREAM_JOBS.items()}


def land_half_of_rows(job: StreamJob, data_dir: str, half: int) -> None:
    """Append half of each table to its landing directory, split by hash, not ID or time order."""
    for table in job.tables:
        source_df = read_table(job.spark, data_dir, table)
        subset_df = source_df.where(F.pmod(F.hash(table.id_column), F.lit(2)) == half)
        subset_df.write.mode("append").parquet(job.landing(table))


def run_with_a_crash(new_job, data_dir: str) -> StreamJob:
    """Crash the second micro-batch between write and commit, then restart so Spark replays it."""
    land_half_of_rows(new_job(), data_dir, half=0)
    new_job().catch_up()

    def process_then_crash(batch_df, batch_id):
        new_job().process(batch_df, batch_id)
        raise OSError("made-up crash")

    failing_job = new_job()
    failing_job.process = process_then_crash
    land_half_of_rows(failing_job, data_dir, half=1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.catch_up()

    restarted_job = new_job()
    restarted_job.catch_up()
    return restarted_job


@pytest.fixture(scope="module")
def recovered(spark, odd_dir, tmp_path_factory) -> dict[str, Future]:
    """Run each job through `run_with_a_crash` and return the futures keyed by job name."""

    def make_job_factory(name: str):
        base_dir = tmp_path_factory.mktemp(name)
        needs_weather = issubclass(JOBS[name], CityKpiJob)
        static_dfs = [load_weather(spark, odd_dir)] if needs_weather else []
        return lambda: JOBS[name](
            spark, f"{base_dir}/landing", f"{base_dir}/job", *static_dfs
        )

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_with_a_crash, make_job_factory(name), odd_dir)
            for name in JOBS
        }


def test_each_weather_row_is_routed_exactly_once(spark, recovered, odd_dir):
    path = recovered["stream_weather_validation"].result().path
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{path}/{n}") for n in ("accepted", "quarantine")
    )
    ids = collect_sorted(accepted_df, "weather_id") + collect_sorted(
        quarantine_df, "weather_id"
    )
    assert sorted(ids) == collect_sorted(load_weather(spark, odd_dir), "weather_id")
    assert set(collect_sorted(quarantine_df, "reason")) == {
        ("bad_key",),
        ("out_of_range",),
    }


def test_readings_with_null_keys_are_rejected_exactly_once(spark, recovered, odd_dir):
    path = recovered["stream_upsert_air_quality"].result().path
    null_keys_sql = f"""
        SELECT reading_id FROM ({build_query_sql("typed_readings")})
        WHERE station_id IS NULL OR date IS NULL
    """
    rejected_df = spark.read.parquet(f"{path}/rejected")
    assert_matches_sql(rejected_df.select("reading_id"), null_keys_sql, odd_dir)


def test_responses_without_records_are_quarantined_exactly_once(
    spark, recovered, odd_dir
):
    path = recovered["stream_api_weather"].result().path
    empty_responses_sql = f"""
        SELECT response_id FROM api_responses
        EXCEPT SELECT response_id FROM ({build_query_sql("ingest_api_weather")})
    """
    unusable_df = spark.read.parquet(f"{path}/unusable")
    assert_matches_sql(unusable_df.select("response_id"), empty_responses_sql, odd_dir)


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, odd_dir, tmp_path
):
    (tmp_path / AIR_QUALITY.name).mkdir()
    job = StationStatus(spark, str(tmp_path), f"{tmp_path}/job")
    assert job.result().isEmpty()
    query = job.start(every="100 milliseconds", max_files=1)
    try:
        for half in (0, 1):
            land_half_of_rows(job, odd_dir, half)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), build_query_sql("stream_station_status"), odd_dir)


def test_status_stream_emits_only_updated_stations(spark, odd_dir, tmp_path):
    job = StationStatus(spark, str(tmp_path), f"{tmp_path}/job")
    emitted_batches = []
    job.process = lambda batch_df, _: emitted_batches.append(
        collect_sorted(batch_df, "station_id")
    )
    readings_df = read_table(spark, odd_dir, AIR_QUALITY)
    for station_ids in (["A", "S1", "S2"], ["S1"]):
        subset_df = readings_df.where(F.col("station_id").isin(station_ids))
        subset_df.write.mode("append").parquet(job.landing(AIR_QUALITY))
        job.catch_up()
    assert emitted_batches == [[("A",), ("S1",), ("S2",)], [("S1",)]]


def test_cli_processes_backlog_one_file_per_batch(spark, odd_dir, tmp_path, events):
    job = CategoryCounts(
        spark, str(tmp_path), f"{tmp_path}/job", load_weather(spark, odd_dir)
    )
    for half in (0, 1):
        land_half_of_rows(job, odd_dir, half)
    command = (
        f"stream aqi_categories --landing {tmp_path} --output {job.path} --max-files 1"
    )
    with pytest.raises(SystemExit, match="needs --weather"):
        main(command.split())

    main([*command.split(), "--weather", f"{odd_dir}/weather.parquet"])
    assert len(events("batch_processed")) == 2
    assert_matches_sql(job.result(), build_query_sql("aqi_categories"), odd_dir)


def test_backfill_rejects_existing_landing_directory(spark, odd_dir, tmp_path):
    job = StationStatus(spark, str(tmp_path), f"{tmp_path}/job")
    land_half_of_rows(job, odd_dir, half=0)
    with pytest.raises(AnalysisException, match="already exists"):
        replay(job, odd_dir)
