"""Tests for archive, feed and request ingestion. All malformed inputs are synthetic."""

import json
import math
from datetime import datetime

import pytest

from peakcast import schemas
from peakcast.operators import archive, feed
from peakcast.operators.requests import validate_requests
from peakcast.sources import raw
from peakcast.spec import FEATURES
from tests.support import assert_same_rows, feed_rows, create_df, minute, collect_sorted

LONG_CHANNEL = "0.1-0.8nm"


def test_masks_flux_by_flag_bits(spark):
    valid_flags = [
        (0, 0),
        (4, 2),
        (None, 8),
        (math.nan, None),
        (0.9, 0),
        (2.0**31 + 256, math.inf),
    ]
    invalid_flags = [
        (1, 0),
        (2, None),
        (3, 0),
        (5, math.nan),
        (2.9, 0),
        (None, 1),
        (0, 16),
        (math.nan, 17),
    ]
    rows = [
        (record_id, 1, minute(0), 0.5, *flags)
        for record_id, flags in enumerate(valid_flags + invalid_flags)
    ]
    flux = [
        row[3]
        for row in collect_sorted(
            archive.mask_flagged(create_df(spark, rows, schemas.ARCHIVE_SCHEMA))
        )
    ]
    assert flux == [500_000.0] * len(valid_flags) + [None] * len(invalid_flags)


def test_casts_flux_to_double_before_scaling(spark):
    values = [1e-6, 0.0, -0.25, math.nan, math.inf, None]
    rows = [
        (record_id, 1, minute(0), value, 0, 0) for record_id, value in enumerate(values)
    ]
    flux = [
        row[3]
        for row in collect_sorted(
            archive.mask_flagged(create_df(spark, rows, schemas.ARCHIVE_SCHEMA))
        )
    ]
    assert 0.99999 < flux[0] < 1 and flux[1:] == [0.0, -250_000.0, None, None, None]


@pytest.mark.parametrize("file_format", raw.FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    rows = [
        (1, 1, datetime(2024, 3, 10, 2, 30, 0, 123456), 1e-6, math.nan, None),
        (2, 1, datetime(1969, 12, 31, 23, 59, 59, 999999), math.inf, 2.9, -math.inf),
        (3, 2, minute(0), 1e-45, 3e38, 16.0),
    ]
    archive_df = create_df(spark, rows, schemas.ARCHIVE_SCHEMA)
    raw.export(archive_df, f"{tmp_path}/export", file_format)
    loaded_df = raw.read_archive(spark, f"{tmp_path}/export", file_format)
    assert_same_rows(
        archive.cast_records(loaded_df), archive.cast_records(archive_df), tolerance=0
    )


def test_reads_raw_single_sensor_download(spark, tmp_path):
    records = [
        {"time_tag": "2024-01-01T00:00:00Z", "satellite": 18, "flux": 2, "energy": e}
        for e in feed.CHANNELS
    ]
    (tmp_path / "week.json").write_text(json.dumps(records, indent=2))
    readings_df = feed.channel_readings(
        raw.read_feed(spark, str(tmp_path), raw.DOWNLOADS)
    )
    assert collect_sorted(readings_df.select("sensor_id", "time", "xrsb_flux")) == [
        (0, minute(0), 2e6)
    ]


def test_read_feed_fails_on_malformed_file(spark, tmp_path):
    (tmp_path / "feed.json").write_text(
        '{"sensor_id": 1, "flux": 1e-6}\n{"sensor_id": 1, "fl'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        raw.read_feed(spark, str(tmp_path)).collect()


def test_download_url_uses_first_listed_archive(spark):
    old, new = (
        f"sci_xrsf-l2-avg1m_g18_s20220617_e{day}_v2-2-0.nc"
        for day in (20240101, 20250101)
    )
    pages = [
        f'<a href="{old}">{old}</a> {new}',
        old.upper() + old.replace("2024", "٢٠٢٤"),
        "",
        None,
    ]
    listings_df = create_df(
        spark,
        [(n, 1, minute(0), "mirror/", page) for n, page in enumerate(pages)],
        schemas.LISTING_SCHEMA,
    )
    rows = (
        archive.discover_files(listings_df)
        .orderBy("listing_id")
        .select("file_names", "download_url")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ([old, old, new], f"mirror/{old}"),
        *[([], None)] * 3,
    ]


def test_accepts_only_valid_timestamps_in_exact_format(spark, tmp_path):
    valid = ["2024-02-29T23:59:59Z", "2024-03-10T02:30:00Z"]
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-13-01T00:00:00Z",
        "",
        None,
    ]
    invalid += [f"{valid[0]}\n", f" {valid[0]}", valid[0].lower(), valid[0][:-1]]
    invalid += ["٢٠٢٤-01-01T00:00:00Z", "0000-01-01T00:00:00Z"]
    fields = [(tag, LONG_CHANNEL) for tag in valid + invalid] + [
        (valid[0], energy) for energy in ("0.05-0.4nm", "0.1–0.8nm", None)
    ]
    feed_df = create_df(
        spark,
        [(n, 1, 1, minute(0), tag, None, e) for n, (tag, e) in enumerate(fields)],
        schemas.FEED_SCHEMA,
    )
    times = collect_sorted(feed.channel_readings(feed_df).select("time"))
    assert times == [
        (datetime(2024, 2, 29, 23, 59, 59),),
        (datetime(2024, 3, 10, 2, 30),),
    ]

    rejected_df = raw.route_feed(feed_df, f"{tmp_path}/routed")
    assert (
        collect_sorted(rejected_df.select("bad_energy", "bad_time"))
        == [(False, True)] * len(invalid) + [(True, False)] * 2
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/routed/outcome=accepted")
    assert_same_rows(accepted_df.union(rejected_df).select(feed_df.columns), feed_df)


# Each case is (payload, expected audit status, expected output record count).
PAYLOADS = [
    (
        '[{"time_tag": "2024-01-01T00:00:00Z", "flux": 2, "energy": "0.1-0.8nm", "x": {"a": 1, "a": 2}}]',
        "ok",
        1,
    ),
    (
        ' [\n{}, {"flux": null, "energy": "0.1-0.8nm", "FLUX": "high"}, {"time_tag": null}]\n',
        "ok",
        3,
    ),
    ('[{"time_tag": "noon", "energy": "0.05-0.4nm"}]', "ok", 1),
    ('[{"time_tag": 5, "energy": "0.05-0.4nm"}]', "ok", 0),
    ('[{"time_tag": "noon", "energy": "0.1-0.8nm"}]', "bad_time", 1),
    ('[{"time_tag": 5, "energy": "0.1-0.8nm"}]', "bad_time", 0),
    ('[{}, {"energy": "0.1-0.8NM"}]', "bad_energy", 0),
    ('[{"energy": ["0.1-0.8nm"]}]', "bad_energy", 0),
    ('[{"energy": 1}, {"flux": "1.5"}]', "bad_flux", 0),
    ('[{"flux": true}]', "bad_flux", 0),
    ('[{"flux": {"a": 1, "a": 2}}]', "bad_flux", 0),
    ('[{"flux": 1, "energy": {"a": 1, "a": 2}}]', "bad_energy", 0),
    (
        '[{"flux": 1, "energy": "0.1-0.8nm", "time_tag": [{"a": 1, "a": 2}]}]',
        "bad_time",
        0,
    ),
    ("[]", "empty", 0),
    *(
        (text, "malformed", 0)
        for text in (
            '[{}]],"x":[1',
            '[{}]],"closed":true} <html>',
            '[]],"documents":[[],[{}]',
        )
    ),
    *(
        (text, "malformed", 0)
        for text in ('[{"flux": {"a": 1, "a": 2}}, null]', "[{}],[{}]]}")
    ),
    *(
        (text, "malformed", 0)
        for text in (
            None,
            "",
            "null",
            "{}",
            "[1]",
            "[null]",
            "[[]]",
            "[{}",
            "[{}] x",
            "[{}],[]",
        )
    ),
    *(
        (text, "malformed", 0)
        for text in (
            "[{'flux': 1}]",
            '[{"flux": NaN}]',
            "[{},]",
            "[{}]]",
            "<html>503</html>",
        )
    ),
]


def test_payload_validation_is_all_or_nothing(spark):
    payloads_df = create_df(
        spark,
        [(n, 1, minute(0), text) for n, (text, *_) in enumerate(PAYLOADS)],
        schemas.PAYLOAD_SCHEMA,
    )
    audit_rows = feed.audit_payloads(payloads_df).orderBy("payload_id").collect()
    assert [row.status for row in audit_rows] == [status for _, status, _ in PAYLOADS]
    assert all(
        (row.record_count is None) == (row.status == "malformed") for row in audit_rows
    )

    records = (
        feed.explode_payload_records(feed.validate_payloads(payloads_df))
        .orderBy("payload_id", "record_no")
        .collect()
    )
    expected = [
        (payload_id, position)
        for payload_id, (*_, count) in enumerate(PAYLOADS)
        for position in range(count)
    ]
    assert [(row.payload_id, row.record_no) for row in records] == expected
    fields = [(row.time_tag, row.flux, row.energy) for row in records[:2]]
    assert fields == [("2024-01-01T00:00:00Z", 2.0, LONG_CHANNEL), (None, None, None)]


def test_request_validation_reports_invalid_fields(spark):
    count_col = FEATURES[-1]
    valid_features = dict.fromkeys(FEATURES, 1e-6) | {count_col: 3}

    def make_body(**overrides):
        return json.dumps(valid_features | overrides)

    valid_bodies = [
        make_body(remark={"lag_15": "none"}),
        make_body(lag_15="-1.5e-7", **{count_col: "3"}),
        make_body(**{count_col: 1e30}),
    ]
    invalid_numbers = [None, "high", "", " 1", "1,5", "1d", "NaN", "1e999", [1], True]
    malformed_bodies = [
        None,
        "",
        make_body()[:-1],
        f"[{make_body()}]",
        make_body() * 2,
        make_body(lag_15=math.nan),
    ]
    malformed_bodies += [
        make_body() + suffix for suffix in ('],"x":[', '],"closed":true} junk', ",{}]}")
    ]
    cases = [
        *((text, []) for text in valid_bodies),
        *((make_body(lag_60=value), ["lag_60"]) for value in invalid_numbers),
        (make_body(xrsb_flux={}, **{count_col: 3.5}), ["xrsb_flux", count_col]),
        (make_body().replace("lag_15", "LAG_15"), ["lag_15"]),
        *((text, list(FEATURES)) for text in malformed_bodies),
    ]
    requests_df = create_df(
        spark,
        [(n, None, minute(0), text) for n, (text, _) in enumerate(cases)],
        schemas.REQUEST_SCHEMA,
    )
    results = validate_requests(requests_df).orderBy("request_id").collect()
    assert [(row.is_valid, row.bad_fields) for row in results] == [
        (not bad_fields, bad_fields) for _, bad_fields in cases
    ]
    assert (results[0].xrsb_flux, results[0][count_col]) == (1.0, 3)


def test_json_feed_export_is_compressed(spark, tmp_path):
    feed_df = create_df(
        spark,
        feed_rows([(1, 3000, dict.fromkeys(range(3000), 2.0))]),
        schemas.FEED_SCHEMA,
    )
    raw.export(feed_df, f"{tmp_path}/feed", "json")
    assert sum(file.stat().st_size for file in tmp_path.glob("feed/part-*")) < 3000 * 20
    assert collect_sorted(raw.read_feed(spark, f"{tmp_path}/feed")) == collect_sorted(
        feed_df
    )
