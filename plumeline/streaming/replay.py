"""Backfill a streaming job by replaying archived tables in their original arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.sources.tables import read_table
from plumeline.streaming.job import StreamJob

DELIVERIES = 3


def replay(job: StreamJob, data_dir: str, num_batches: int = DELIVERIES) -> DataFrame:
    """Replay all rows of a new job's input tables through it, and return its result.

    The rows land in `num_batches` batches of similar size. The job stops after each and resumes
    from its checkpoint for the next, as it would under a scheduler. Raises if a landing directory
    already exists, since its rows would be double-counted.
    """
    splits = [
        _split_by_arrival(read_table(job.spark, data_dir, t), num_batches)
        for t in job.tables
    ]
    for index, batch_dfs in enumerate(zip(*splits)):
        for table, df in zip(job.tables, batch_dfs):
            df.write.mode("append" if index else "errorifexists").parquet(
                job.landing(table)
            )
        job.catch_up()
    return job.result()


def _split_by_arrival(df: DataFrame, num_splits: int) -> list[DataFrame]:
    arrival_day = F.unix_date(
        F.to_date("fetched_at" if "fetched_at" in df.columns else "loaded_at")
    )
    quantiles = [i / num_splits for i in range(1, num_splits + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_day, quantiles, 100)).first()[0] or []
    )
    split_index = sum(
        ((arrival_day > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return [df.where(split_index == i) for i in range(num_splits)]
