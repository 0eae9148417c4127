"""Backfill a streaming job from static tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starcast.sources.scratch import new_scratch_path
from starcast.streaming.base import StreamJob


def replay(
    job: StreamJob, *sources: tuple[DataFrame, str], n_batches: int = 2
) -> DataFrame:
    """Stream all rows of ``sources`` through ``job`` and return its final result.

    Each source is a DataFrame and the column that defines its arrival order. Rows are written as
    files in ``n_batches`` batches of roughly equal size. The job stops after each batch and restarts
    from its checkpoint for the next, as it would when run on a schedule.
    """
    landing_dirs = [new_scratch_path(job.spark, "landing") for _ in sources]
    batch_exprs = [
        _batch_index_expr(df, order_col, n_batches) for df, order_col in sources
    ]
    for batch_index in range(n_batches):
        streams = []
        for (df, _), batch_expr, landing_dir in zip(sources, batch_exprs, landing_dirs):
            df.filter(batch_expr == batch_index).write.mode("append").parquet(
                landing_dir
            )
            streams.append(job.spark.readStream.schema(df.schema).parquet(landing_dir))
        queries = job.start(*streams)
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
    return job.read()


def _batch_index_expr(df: DataFrame, order_col: str, n_batches: int) -> Column:
    """Return each row's batch index, based on quantiles of ``order_col``. Nulls go to the first batch."""
    order_value = col(order_col).cast("double")
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        df.select(order_value.alias("place")).approxQuantile("place", quantiles, 0.01)
        if quantiles
        else []
    )
    return sum(
        (when(order_value > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )
