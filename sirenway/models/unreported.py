"""Detect incident-like slowdowns that have no logged call."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sirenway.defaults import LOCAL_ZONE, MAX_PLAUSIBLE_MPH, STATIONS
from sirenway.functions.numeric import clamp, floor_div
from sirenway.functions.temporal import (
    HOUR_SEC,
    clock_hour,
    is_weekend,
    local_hour,
    slot_start,
    time_slot,
)
from sirenway.models.linear import LinearModel, fit_logistic
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.operators.network import explode_endpoints, build_road_links
from sirenway.operators.roads import with_road_columns
from sirenway.operators.traffic import select_segment_readings
from sirenway.operators.weather import hourly_measures, join_hourly
from sirenway.storage.scratch import materialize
from sirenway.storage.versions import get_published_folder, publishing

SLOT_SEC = 300
_SLOTS_PER_HOUR = HOUR_SEC // SLOT_SEC

# Phases of an incident's traffic impact, as inclusive (start, end) slot offsets from the call.
_PHASES = {"lead_up": (-8, -2), "onset": (-1, 0), "trough": (1, 3), "recovery": (6, 10)}

# Slowdowns within this many slots of a call are attributed to it. Also the minimum spacing between flags.
_QUIET_SLOTS = 9

_FEATURES = (*_PHASES, "wetness", "major_road")

# Spark sizes tasks by shuffle bytes, and slots compress so well that each task would otherwise sort millions of rows.
READINGS_PER_TASK = 750_000


def build_slot_features(
    traffic: DataFrame,
    incidents: DataFrame,
    weather: DataFrame,
    roads: DataFrame,
    stations: Sequence[str] = STATIONS,
    max_speed: float = MAX_PLAUSIBLE_MPH,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build features and call labels for each segment and five-minute slot with current and trough-phase readings.

    Each phase feature is the mean relative deviation from the segment's usual speed at that time (0 if there are
    no readings), so recurring congestion cancels out. Speeds above `max_speed` are dropped as error codes; pass
    infinity to keep them. Triggers a count of `traffic` to scale the number of partitions with the input.
    """
    slot = time_slot("measurement_tstamp", SLOT_SEC).alias("slot")
    readings = (
        select_segment_readings(traffic)
        .filter(col("speed") <= max_speed)
        .select("xdsegid", slot, "speed")
    )
    slots = (
        readings.unionByName(
            _call_slots(incidents).withColumn("called", lit(True)),
            allowMissingColumns=True,
        )
        .transform(_aggregate_segment_slots, traffic.count())
        .withColumn("slot_start", slot_start("slot", SLOT_SEC))
        .transform(_with_usual_speed, zone)
        .withColumn("change", col("speed") / col("usual_speed") - 1)
    )
    segment_window = Window.partitionBy("xdsegid").orderBy("slot")
    call_slot = when(col("called"), col("slot"))
    latest_call_slot = F.max(call_slot).over(
        segment_window.rangeBetween(Window.unboundedPreceding, _QUIET_SLOTS)
    )
    features = slots.withColumns(
        {
            "near_call": (latest_call_slot >= col("slot") - _QUIET_SLOTS).eqNullSafe(
                True
            ),
            **{
                name: avg("change").over(segment_window.rangeBetween(*bounds))
                for name, bounds in _PHASES.items()
            },
            "slowed_speed": avg("speed").over(
                segment_window.rangeBetween(*_PHASES["trough"])
            ),
        }
    )
    enriched = with_road_columns(
        filter_not_null(features, "speed", "trough"), roads, "frc", split_hot_keys=False
    )
    return join_hourly(
        enriched,
        broadcast(hourly_measures(weather, stations)),
        "left",
        time="slot_start",
    ).select(
        "xdsegid",
        "slot",
        "called",
        "near_call",
        "usual_speed",
        "slowed_speed",
        *[zeroifnull(name).alias(name) for name in _PHASES],
        sqrt(zeroifnull(clamp("precip_mm", 0.0, 25.0))).alias("wetness"),
        (col("frc") <= 2).eqNullSafe(True).cast("double").alias("major_road"),
    )


def train_incident_pattern(slots: DataFrame, path: str, recall: float = 0.5) -> None:
    """Train and publish a logistic regression that separates slots with a call from slots with no call nearby.

    The decision threshold is chosen to achieve the target `recall` on logged calls. `slots` is scanned several
    times, so materialize it first.
    """
    training_df = slots.filter(col("called") | ~col("near_call"))
    with publishing(slots.sparkSession, path) as folder:
        model = fit_logistic(training_df, _FEATURES, col("called"), stored=True)
        threshold = (
            slots.filter("called")
            .agg(percentile_approx(model.probability(), 1 - recall))
            .first()[0]
        )
        model.save(slots.sparkSession, folder, threshold=threshold)


def flag_unreported(
    slots: DataFrame, incidents: DataFrame, roads: DataFrame, path: str
) -> DataFrame:
    """Return slowdowns that meet the model's threshold and have no call on the same or an adjacent road.

    Each slowdown is deduplicated to its highest-scoring slot.
    """
    model, settings = LinearModel.load(
        slots.sparkSession, get_published_folder(slots.sparkSession, path)
    )
    peak_window = (
        Window.partitionBy("xdsegid")
        .orderBy("slot")
        .rangeBetween(-_QUIET_SLOTS, _QUIET_SLOTS)
    )
    rank_key = struct("score", "slot")
    peaks = materialize(
        slots.withColumn("score", model.probability())
        .filter(col("score") >= lit(settings["threshold"]))
        .withColumn("is_peak", rank_key == F.max(rank_key).over(peak_window))
        .filter(col("is_peak") & ~col("near_call"))
    )
    return peaks.join(
        _find_peaks_near_calls(peaks, incidents, roads),
        ["xdsegid", "slot"],
        "left_anti",
    ).select(
        "xdsegid",
        slot_start("slot", SLOT_SEC).alias("slot_start"),
        "score",
        "usual_speed",
        "slowed_speed",
    )


def _aggregate_segment_slots(rows: DataFrame, readings: int) -> DataFrame:
    """Compute the mean speed and call flag per segment and slot, partitioned by segment.

    An input split may hold millions of slots, so it is repartitioned by segment before aggregating. The first
    stage also uses the split id as a salt, so the readings of a skewed segment do not all land in one task.
    """
    return (
        rows.withColumn("split", spark_partition_id())
        .transform(_repartition_by_keys, readings, "xdsegid", "split")
        .groupBy("xdsegid", "split", "slot")
        .agg(
            F.sum("speed").alias("total"),
            F.count("speed").alias("count"),
            F.max("called").alias("called"),
        )
        .transform(_repartition_by_keys, readings, "xdsegid")
        .groupBy("xdsegid", "slot")
        .agg(
            try_divide(F.sum("total"), F.sum("count")).alias("speed"),
            (F.count("called") > 0).alias("called"),
        )
    )


def _repartition_by_keys(rows: DataFrame, readings: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, setting an explicit partition count only if it exceeds the default parallelism."""
    num_partitions = readings // READINGS_PER_TASK + 1
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def _with_usual_speed(slots: DataFrame, zone: str) -> DataFrame:
    """Add `usual_speed`, the segment's mean speed at the same local time on other weekdays or other weekend days.

    This requires more than one day's worth of slots. Falls back to the hourly mean, then the segment's overall mean.
    """

    def speed_aggregates(prefix: str, *keys: str) -> dict[str, Column]:
        window = Window.partitionBy(*keys)
        return {
            f"{prefix}_total": F.sum("speed").over(window),
            f"{prefix}_count": F.count("speed").over(window),
        }

    def mean_on_other_days(slots_per_day: int, grain: str) -> Column:
        total, count = (
            col(f"every_{grain}_{stat}") - col(f"this_{grain}_{stat}")
            for stat in ("total", "count")
        )
        return when(count > slots_per_day, total / count)

    time_columns = {
        "weekend": is_weekend("slot_start", zone),
        "local_hour": local_hour("slot_start", zone),
        "slot_of_hour": pmod("slot", lit(_SLOTS_PER_HOUR)),
    }
    hour_keys = "xdsegid", "weekend", "local_hour"
    # Windows reuse a sort only if their partition keys are plain columns and the longest key list comes first.
    baseline_df = (
        slots.withColumns(time_columns)
        .withColumns(speed_aggregates("every_slot", *hour_keys, "slot_of_hour"))
        .withColumns(
            {
                "this_slot_total": col("speed"),
                "this_slot_count": isnotnull("speed").cast("long"),
            }
        )
        .withColumn("by_slot", mean_on_other_days(1, "slot"))
        .withColumns(speed_aggregates("every_hour", *hour_keys))
        .withColumn("overall", avg("speed").over(Window.partitionBy("xdsegid")))
        .withColumn("clock_hour", clock_hour("slot_start"))
        .withColumns(speed_aggregates("this_hour", *hour_keys, "clock_hour"))
        .withColumn(
            "usual_speed",
            coalesce("by_slot", mean_on_other_days(_SLOTS_PER_HOUR, "hour"), "overall"),
        )
    )
    return baseline_df.select(*slots.columns, "usual_speed")


def _find_peaks_near_calls(
    peaks: DataFrame, incidents: DataFrame, roads: DataFrame
) -> DataFrame:
    """Return the peaks within `_QUIET_SLOTS` of a call on a road that shares a junction.

    Calls are pre-aggregated to the first and last per junction and period. A period is shorter than the window
    around a peak, so if any of its calls falls in that window, the first or last one does too.
    """
    slot = col("slot")
    period = floor_div(slot, 2 * _QUIET_SLOTS)
    junctions = build_road_links(roads).select("xdsegid", explode_endpoints())
    calls = (
        lookup_join(_call_slots(incidents), junctions, ["xdsegid"])
        .groupBy("lon", "lat", period.alias("period"))
        .agg(F.min(slot).alias("first_call"), F.max(slot).alias("last_call"))
    )
    earliest = slot - _QUIET_SLOTS
    latest = slot + _QUIET_SLOTS
    periods = explode(
        array(*[floor_div(bound, 2 * _QUIET_SLOTS) for bound in (earliest, latest)])
    )
    candidates = lookup_join(
        peaks.select("xdsegid", slot), junctions, ["xdsegid"]
    ).withColumn("period", periods)
    overlap = (col("first_call") <= latest) & (col("last_call") >= earliest)
    return lookup_join(
        candidates, calls, ["lon", "lat", "period"], "left_semi", condition=overlap
    )


def _call_slots(incidents: DataFrame) -> DataFrame:
    valid_incidents = filter_not_null(incidents, "xdsegid", "time_utc")
    return valid_incidents.select(
        "xdsegid", time_slot("time_utc", SLOT_SEC).alias("slot")
    )
