"""Daily response averages after snapping unmatched incidents to roads and deduplicating calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, when

from sirenway.functions.numeric import nan_to_null
from sirenway.functions.temporal import event_date
from sirenway.operators.lookup import lookup_join, filter_not_null
from sirenway.plans.response.calls import duplicate_calls
from sirenway.plans.spatial.snapping import snap_incidents_to_roads
from sirenway.storage.scratch import materialize


def recover_segments(incidents: DataFrame, roads: DataFrame) -> DataFrame:
    """Snap incidents without a known segment to the nearest road and flag them as `recovered`.

    Incidents with a known segment are kept, and those that cannot be snapped are dropped.
    """
    segment_ids = roads.select("xdsegid")
    matched = lookup_join(incidents, segment_ids, ["xdsegid"], "left_semi").withColumn(
        "recovered", lit(False)
    )
    unmatched = lookup_join(incidents, segment_ids, ["xdsegid"], "left_anti")
    snapped = filter_not_null(
        snap_incidents_to_roads(unmatched, roads), "nearest_xdsegid"
    ).select(
        "incident_id",
        col("nearest_xdsegid").alias("xdsegid"),
        lit(True).alias("recovered"),
    )
    return matched.unionByName(unmatched.drop("xdsegid").join(snapped, "incident_id"))


def repaired_daily_response(incidents: DataFrame, roads: DataFrame) -> DataFrame:
    """Return distinct, recovered and duplicate call counts and the mean response time per segment and UTC date."""
    calls = duplicate_calls(
        materialize(recover_segments(filter_not_null(incidents, "time_utc"), roads))
    )
    is_first_call = ~col("is_repeat")
    return calls.groupBy("xdsegid", event_date("time_utc").alias("date")).agg(
        count_if(is_first_call).alias("calls"),
        count_if(is_first_call & col("recovered")).alias("recovered_calls"),
        count_if("is_repeat").alias("repeats"),
        avg(when(is_first_call, nan_to_null("response_time_sec"))).alias(
            "avg_response_time_sec"
        ),
    )
