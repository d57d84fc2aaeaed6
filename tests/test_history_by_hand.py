"""Test jobs that track changes over time against hand-computed results."""

from support import (
    HEADER,
    timestamp_at,
    date_at,
    make_csv_record,
    make_report,
    make_series,
    make_temperature_series,
)

from skyledger.plans.ingest import queries as ingest
from skyledger.plans.models import queries as models
from skyledger.plans.store import queries as store
from skyledger.streaming import queries as streaming


def make_batch_lines(batch_id, *records, header=HEADER):
    lines = enumerate([header, *records], start=1)
    return [(batch_id, "a.csv", line_no, line.encode()) for line_no, line in lines]


def test_reverting_station_name_creates_new_version(answer):
    names = {
        0: "HOLM (2000)",
        5: " holm (2000)",
        6: None,
        7: "NESS (2000)",
        9: "HOLM (2000)",
    }
    assert answer(store.station_history, make_series("site_name", names)) == [
        (2000, 1, "Holm", 10.0, 10.0, "Westrow", timestamp_at(0), timestamp_at(7), 2),
        (2000, 2, "Ness", 10.0, 10.0, "Westrow", timestamp_at(7), timestamp_at(9), 1),
        (2000, 3, "Holm", 10.0, 10.0, "Westrow", timestamp_at(9), None, 1),
    ]


def test_diff_against_last_accepted_batch_shows_correction_as_removed_and_added(answer):
    lines = make_batch_lines(
        1, make_csv_record(), make_csv_record(hour=1), make_csv_record(2001)
    ) + make_batch_lines(2, make_csv_record(pressure=1))
    lines += make_batch_lines(
        3, make_csv_record(wind_speed="10"), make_csv_record(hour=1, pressure=999)
    )
    assert answer(ingest.reissue_differences, csv_lines=lines) == [
        (
            3,
            1,
            "added",
            2000,
            timestamp_at(1),
            "Test Site",
            4,
            10,
            None,
            20000,
            8.0,
            999,
            7,
        ),
        (
            3,
            1,
            "removed",
            2000,
            timestamp_at(1),
            "Test Site",
            4,
            10,
            None,
            20000,
            8.0,
            1010,
            7,
        ),
    ]


def test_batch_validation_counts_each_invalid_cell_once(answer):
    lines = make_batch_lines(
        1, make_csv_record(site_name="A" * 50, screen_temperature=-50, wind_speed="8.0")
    )
    lines += make_batch_lines(
        2,
        make_csv_record(),
        make_csv_record(site_name="A" * 51, wind_speed="x"),
        "2000,1",
    )
    lines += make_batch_lines(3, make_csv_record(), header=HEADER.lower())
    expected = [(1, 1, 0, 0, True), (2, 3, 2, 7, False)]
    assert answer(ingest.validate_batches, csv_lines=lines) == expected


def test_one_degree_shift_is_flagged_as_suspect(answer):
    def make_daily_series(code, means):
        return make_temperature_series(
            {24 * day: mean for day, mean in enumerate(means)}, code
        )

    reports = (
        make_daily_series(2000, [5] * 4 + [6] * 6)
        + make_daily_series(2001, [5] * 10)
        + make_daily_series(2002, [5] * 10)
    )
    assert answer(models.temperature_break_points, reports) == [
        (2000, 10, date_at(4), 1.0, True),
        (2001, 10, date_at(4), -0.5, False),
        (2002, 10, date_at(4), -0.5, False),
    ]


def test_analogue_days_break_ties_by_most_recent_date(answer):
    reports = make_temperature_series(
        [4] * 24 + [8] * 24 + [6] * 23 + [None] + [6] * 24
    )
    assert answer(models.analogue_days, reports) == [
        (2000, date_at(1), date_at(0), 4.0, 8.0),
        (2000, date_at(3), date_at(1), 2.0, 6.0),
    ]


def test_correction_lowers_streaming_daily_maximum(answer):
    reports = make_temperature_series([20, 4, 9]) + make_temperature_series(
        {0: None, 2: 6}, delay_minutes=3000
    )
    assert answer(streaming.stream_daily_means, reports) == [
        (2000, date_at(0), 3, 2, 5.0, 6.0)
    ]


def test_late_report_updates_last_gust_but_not_current_conditions(answer):
    reports = [
        make_report(
            hour=5, report_id=1, screen_temperature=None, significant_weather_code=None
        ),
        make_report(hour=2, delay_minutes=3000, wind_gust=44.0),
    ]
    expected = (
        2000,
        1,
        timestamp_at(5),
        None,
        10,
        "E",
        "Not available",
        44,
        timestamp_at(2),
    )
    assert answer(streaming.stream_latest_conditions, reports) == [expected]


def test_revision_feed_emits_only_temperature_changes(answer):
    values = enumerate([8.0, 8.0, None, None, 9.0])
    reports = [
        make_report(delay_minutes=n * 99, report_id=n, screen_temperature=t)
        for n, t in values
    ]
    assert answer(streaming.stream_revision_feed, reports * 2) == [
        (2, 1, 2000, timestamp_at(0), 8.0, None),
        (4, 3, 2000, timestamp_at(0), None, 9.0),
    ]
