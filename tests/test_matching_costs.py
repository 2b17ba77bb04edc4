"""Tests for the shuffle cost of joining incidents to traffic readings, using synthetic data."""

from datetime import timedelta

import pytest

from sirenway.operators.traffic import join_latest_reading, join_traffic_nearest
from sirenway.sources.schemas import INCIDENTS
from tests.support.feeds import START, WITHOUT_BROADCASTS, make_regular_traffic_feed
from tests.support.plans import rows_read, settings
from tests.support.tables import make_dataframe


@pytest.mark.parametrize("join", [join_latest_reading, join_traffic_nearest])
def test_readings_far_from_any_incident_are_not_shuffled(spark, join):
    reading_times = {
        segment_id: START + timedelta(hours=segment_id) for segment_id in range(10)
    }
    incidents_df = make_dataframe(
        spark,
        INCIDENTS,
        [
            (segment_id, segment_id, time + timedelta(minutes=1))
            for segment_id, time in reading_times.items()
        ],
    )
    with settings(spark, WITHOUT_BROADCASTS), rows_read(spark) as metrics:
        matched_rows = join(
            incidents_df, make_regular_traffic_feed(spark, segments=10, slots=1000)
        ).collect()
    actual = sorted(
        (row.xdsegid, row.measurement_tstamp.timestamp()) for row in matched_rows
    )
    assert actual == [
        (segment_id, time.timestamp()) for segment_id, time in reading_times.items()
    ]
    assert metrics.shuffled < 1000
