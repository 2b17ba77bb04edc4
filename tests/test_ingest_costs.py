"""Tests for the shuffle cost of deduplication during streaming ingestion, using synthetic readings."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, nullif

from sirenway.operators import lookup
from sirenway.sources.schemas import TRAFFIC
from sirenway.storage.table import StoredTable
from sirenway.streaming.batches import run_available_now, read_stream
from sirenway.streaming.traffic import ingest_traffic
from tests.support.feeds import START, WITHOUT_BROADCASTS
from tests.support.plans import rows_read, settings
from tests.support.tables import NAN, make_arrow_table, append_input_file


@pytest.mark.parametrize(("minutes_later", "bitmap_rows"), [(60, 0), (5, 3000)])
def test_ingest_shuffles_batch_twice_without_shuffling_history(
    spark, tmp_path, minutes_later, bitmap_rows
):
    """Readings in an already stored hour add a shuffle to build the bitmap that prefilters existing rows."""

    def ingest(rows):
        append_input_file(tmp_path / "feed", make_arrow_table(TRAFFIC, rows))
        with settings(spark, WITHOUT_BROADCASTS), rows_read(spark) as metrics:
            run_available_now(
                ingest_traffic(
                    read_stream(spark, str(tmp_path / "feed"), TRAFFIC),
                    str(tmp_path / "out"),
                )
            )
        return metrics.shuffled

    first_batch = [(segment_id, START, 50.0, 0.5) for segment_id in range(3000)]
    second_batch = [
        (segment_id, START + timedelta(minutes=minutes_later), 50.0, 0.5)
        for segment_id in range(3000)
    ]
    ingest([*first_batch, (1, START, None, 0.0), (2, START, -0.0, NAN)])
    shuffled_rows = ingest(
        [
            *second_batch,
            *second_batch[:5],
            *first_batch[:5],
            (1, START, NAN, -0.0),
            (2, START, 0.0, None),
        ]
    )
    assert StoredTable(spark, str(tmp_path / "out" / "readings")).read().count() == 6002
    assert shuffled_rows < 2.1 * 3000 + bitmap_rows


@pytest.mark.parametrize(
    ("words", "most_rows"), [(lookup.BITMAP_WORDS, 510), (1, 5000)]
)
def test_prefilter_has_no_false_negatives_even_with_saturated_bitmap(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(lookup, "BITMAP_WORDS", words)
    key = nullif("id", lit(0))
    input_df = spark.range(5000).select(key.alias("key"), "id")
    keys_df = spark.range(0, 5000, 10).select(key.cast("int").alias("key"))
    candidate_ids = [
        row.id for row in lookup.prefilter_by_keys(input_df, keys_df, ["key"]).collect()
    ]
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(set(candidate_ids)) == len(candidate_ids) <= most_rows
    )
