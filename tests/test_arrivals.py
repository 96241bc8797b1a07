"""Test edge cases in late-data detection and the cost of processing arrivals. All records are synthetic."""

from unittest.mock import patch

from peakcast import schemas
from peakcast.operators.arrivals import (
    CHECKED_READING_SCHEMA,
    check_lateness,
    features_at_each_fetch,
    arrivals_from_records,
)
from peakcast.operators.features import features_at_end
from peakcast.streaming.feed_state import start_feed_stream
from peakcast.streaming.inbox import StreamSource
from tests.support import (
    assert_same_rows,
    with_row_counter,
    feed_rows,
    create_df,
    minute,
    time_tag,
    collect_sorted,
)


class StubInbox(StreamSource):
    """Stream source stub that returns the batch handler instead of starting a stream."""

    def follow(self, spark, schema, batch_handler):
        return batch_handler


def test_batch_scans_records_and_state_at_most_twice(spark, tmp_path):
    state_counters, published = [], []

    def count_state_rows(readings_df):
        state_df, state_counter = with_row_counter(readings_df)
        state_counters.append(state_counter)
        return state_df

    process_batch = start_feed_stream(
        spark,
        StubInbox(str(tmp_path), f"{tmp_path}/checkpoint"),
        count_state_rows,
        published.append,
    )
    process_batch(
        create_df(
            spark,
            feed_rows([(1, 10, dict.fromkeys(range(10), 1.0))]),
            schemas.FEED_SCHEMA,
        ),
        0,
    )
    records_df, record_counter = with_row_counter(
        create_df(
            spark,
            feed_rows([(1, 20, dict.fromkeys(range(5, 20), 1.0))]),
            schemas.FEED_SCHEMA,
        )
    )
    process_batch(records_df, 1)
    assert collect_sorted(published[-1].updated.select("time")) == [
        (minute(n),) for n in range(20)
    ]
    assert record_counter.value <= 2 * 15 and state_counters[-1].value <= 2 * 10
    process_batch(create_df(spark, [], schemas.FEED_SCHEMA), 2)
    assert published[-1].buckets == set() and published[-1].readings.isEmpty()


def test_lateness_check_handles_duplicates_and_null_sensor_fetch_time_or_id(spark):
    def create_arrivals_df(*records):
        rows = [
            (
                record_id,
                0,
                sensor_id,
                fetch_minute and minute(fetch_minute),
                time_tag(event_minute),
                0.0,
                "0.1-0.8nm",
            )
            for record_id, sensor_id, fetch_minute, event_minute in records
        ]
        return arrivals_from_records(create_df(spark, rows, schemas.FEED_SCHEMA))

    state_df = check_lateness(create_arrivals_df((1, 1, 5, 2000)))
    unordered = [(None, 1, None, 2000), (None, 1, None, 2100), (2, 1, None, 0)]
    duplicates = [(3, 1, 9, 600), (4, 1, 9, 700)] * 2
    checked_df = check_lateness(
        create_arrivals_df(
            *unordered, *duplicates, (5, None, 9, 1500), (6, None, 9, 0)
        ),
        state_df,
    )
    assert collect_sorted(
        checked_df.select(
            "sensor_id", "time", "fetched_at", "newest_before", "minutes_late"
        )
    ) == [
        (None, minute(0), minute(9), None, 1500),
        (None, minute(1500), minute(9), None, None),
        (1, minute(0), None, minute(2100), None),
        (1, minute(600), minute(9), minute(2100), 1500),
        (1, minute(700), minute(9), minute(2100), None),
        (1, minute(2000), minute(5), minute(2100), None),
        (1, minute(2100), None, minute(2100), None),
    ]


def get_timely_readings(spark, readings):
    """Build an initial batch of on-time readings from ``(sensor ID, minute, flux, fetch time)`` tuples."""
    rows = [
        (sensor_id, minute(offset), *rest, None, None, minute(0), None, None)
        for sensor_id, offset, *rest in readings
    ]
    return create_df(spark, rows, CHECKED_READING_SCHEMA)


def test_fetch_joins_only_minutes_required_by_features(spark):
    with patch(
        "peakcast.operators.arrivals.features_at_end", wraps=features_at_end
    ) as features_spy:
        features_at_each_fetch(
            get_timely_readings(
                spark, [(1, -age, 1.0, minute(1)) for age in range(2000)]
            )
        )
    joined_times = [
        time for (time,) in features_spy.call_args.args[0].select("time").collect()
    ]
    assert sorted(joined_times, reverse=True) == [
        minute(-age) for age in (*range(731), *range(1440, 1451))
    ]


def test_features_at_fetch_match_features_from_full_history(spark):
    # Each sensor has one reading at or next to a lookback range boundary, followed by 600 contiguous minutes.
    boundaries = (719, 720, 729, 730, 731, 1439, 1440, 1450, 1451)
    history = [
        (boundary, -age, 2.0 - age % 3, minute(1))
        for boundary in boundaries
        for age in range(600)
    ]
    history += [
        (boundary, -boundary, flux, minute(1))
        for boundary in boundaries
        for flux in (None, 0.5, 3.0, 3.0)
    ]
    # This sensor has just enough non-null crossing flags; the first depends on the oldest reading in the lookback range.
    history += [(1, -age, 2.0, minute(1)) for age in (*range(576), 730)]
    actual_df = features_at_each_fetch(
        get_timely_readings(
            spark, [*history, (None, 0, 9.0, minute(1)), (1440, -1440, 9.0, None)]
        )
    )
    expected_df = features_at_end(get_timely_readings(spark, history))
    assert_same_rows(actual_df.drop("fetched_at"), expected_df, tolerance=0)
    assert expected_df.filter("sensor_id = 1").first().roll_c_class_cross_720 == 0
    assert features_at_each_fetch(get_timely_readings(spark, [])).isEmpty()
