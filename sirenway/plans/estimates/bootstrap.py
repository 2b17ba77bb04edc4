"""Bootstrap confidence intervals for the 90th percentile response time by weather condition."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    lit,
    max_by,
    percentile,
    sequence,
    sqrt,
    xxhash64,
)

from sirenway.defaults import STATIONS
from sirenway.kernels.resampling import draw_ranks
from sirenway.operators.percentiles import percentile_of_ranked, rank_values
from sirenway.operators.weather import responses_by_label
from sirenway.storage.scratch import materialize

PERCENTILE_LEVEL = 0.9


def bootstrap_p90_by_weather(
    incidents: DataFrame,
    weather: DataFrame,
    resamples: int = 1000,
    seed: int = 0,
    stations: Sequence[str] = STATIONS,
) -> DataFrame:
    """Compute the exact 90th percentile and its 95% bootstrap confidence interval per weather label.

    Response times are ranked once. Each resample draws only the two ranks that determine its percentile, so the
    data is not replicated per resample.
    """
    metric = "response_time_sec"
    ranked = materialize(
        rank_values(
            responses_by_label(incidents, weather, stations), ["description"], metric
        )
    )
    label_stats = ranked.groupBy("description").agg(
        F.max("size").alias("incidents"),
        percentile_of_ranked(metric, PERCENTILE_LEVEL).alias("p90_sec"),
    )
    sampled_ranks = label_stats.select(
        "description", "incidents", xxhash64(lit(seed), "description")
    ).mapInPandas(
        partial(draw_ranks, level=PERCENTILE_LEVEL, resamples=resamples),
        "description string, resample long, rank long, share double, size long",
    )

    def to_bucket(rank: Column) -> Column:
        return floor(rank / ceil(sqrt("size")))

    first_rank = col("below")
    last_rank = col("below") + col("ties") - 1
    bucketed = ranked.withColumn(
        "page", explode(sequence(to_bucket(first_rank), to_bucket(last_rank)))
    ).drop("size")
    bounds = percentile("estimate", [0.025, 0.975])
    intervals = (
        sampled_ranks.withColumn("page", to_bucket(col("rank")))
        .join(bucketed, ["description", "page"])
        .where(col("rank").between(first_rank, last_rank))
        .groupBy("description", "resample")
        .agg(
            (
                F.min(metric)
                + (F.max(metric) - F.min(metric)) * max_by("share", metric)
            ).alias("estimate")
        )
        .groupBy("description")
        .agg(bounds[0].alias("ci_low"), bounds[1].alias("ci_high"))
    )
    return label_stats.join(intervals, "description")
