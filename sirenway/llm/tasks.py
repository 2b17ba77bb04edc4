"""Helpers for running kernels in Spark tasks on size-bounded Arrow chunks."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sirenway.llm.kernels.arrays import CHUNK_BYTES, CHUNK_ROWS, pieces

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_column(
    column: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply a kernel to a column as an Arrow UDF. The kernel must return one value per row."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(kernel, pieces(batches, chunk_rows))

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_kernel, result_type)(column)


def map_rows(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply a kernel to a DataFrame with `mapInArrow`. The kernel may return any number of rows."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(kernel, pieces(batches, chunk_rows)), schema
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a kernel object together with its class definition. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Default 64 MB text batches use several times that in memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(3 * CHUNK_BYTES))


class _PickleByValue:
    """Serialises with cloudpickle. Broadcasts use plain pickle, which would require executors to import the class."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
