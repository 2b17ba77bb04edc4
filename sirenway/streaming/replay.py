"""Replay an archived feed through a streaming job to backfill its tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from sirenway.sources.schemas import InputSchema
from sirenway.storage.location import Location
from sirenway.storage.scratch import create_scratch_folder
from sirenway.streaming.batches import read_stream


def replay(archive: DataFrame, schema: InputSchema, num_batches: int = 3) -> DataFrame:
    """Stream all archived rows, unchanged, in roughly `num_batches` micro-batches ordered by arrival time."""
    spark = archive.sparkSession
    staging_dir = create_scratch_folder(spark, f"{schema.name}-replay")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = (
        archive.agg(
            percentile_approx(unix_micros("received_at"), quantiles, 100)
        ).first()[0]
        or []
    )
    remaining = archive
    for cutoff in cutoffs[:-1]:
        is_before_cutoff = col("received_at") < timestamp_micros(lit(cutoff))
        remaining.filter(is_before_cutoff).write.mode("append").parquet(staging_dir)
        remaining = remaining.filter(~is_before_cutoff | isnull("received_at"))
    remaining.write.mode("append").parquet(staging_dir)
    num_files = len(Location(spark, staging_dir).data_files())
    return read_stream(
        spark, staging_dir, schema, files_per_batch=math.ceil(num_files / num_batches)
    )
