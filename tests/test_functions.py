"""Test column function edge cases with ANSI mode on and off. Invalid inputs are synthetic."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from waybill.functions import geo, numbers, text, times
from waybill.functions.snapshots import SnapshotCalendar
from waybill.operators.rows import create_small_table
from waybill.session import session_setting

TEN_AM = datetime(2024, 1, 1, 10)


@pytest.fixture(params=["true", "false"])
def check(request, spark):
    """Yield a helper that checks a column function against {input value or tuple: expected} cases."""

    def check_cases(func, cases: dict, schema: str = "a string"):
        df = create_small_table(
            spark, (k if isinstance(k, tuple) else (k,) for k in cases), schema
        )
        results = df.select(func(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield check_cases


def test_orders_and_events_use_separate_status_mappings(check):
    order_cases = {
        " Complete ": "delivered",
        "In Progress": "pending",
        "CANCELED": "cancelled",
    }
    check(
        text.order_status,
        order_cases | dict.fromkeys(["completed", "in_progress"], "unknown"),
    )
    event_cases = {
        "Completed": "delivered",
        "SHIPPED": "in_transit",
        "collected ": "picked_up",
    }
    unknown = ["complete", "test", "\tshipped", "shipped\xa0", None]
    check(text.event_status, event_cases | dict.fromkeys(unknown, "unknown"))


def test_is_real_order_rejects_test_and_null_statuses(check):
    check(
        text.is_real_order,
        {" TEST ": False, None: False, "testing": True, "\ttest": True},
    )


def test_title_case_splits_words_on_spaces_only(check):
    cases = {" mIxed-case o'neil 2ND a_b": "Mixed-case O'neil 2nd A_b"}
    check(text.title_case, cases | {"ÜBER\tgut é": "Über\tgut É", "  ": "", None: None})


def test_order_value_rounds_price_to_cents_before_multiplying(check):
    valid = {
        (3, "19.995"): Decimal("60.00"),
        (-1, "1.005"): Decimal("-1.01"),
        (2**31 - 1, "99999999.99"): (2**31 - 1) * Decimal("99999999.99"),
    }
    invalid = dict.fromkeys(
        [(1, "99999999.995"), (None, "5"), (1, "1,5"), (1, "NaN"), (1, "")]
    )
    check(numbers.order_value, valid | invalid, "quantity int, price string")


def test_missing_stock_defaults_to_zero_and_only_zero_triggers_alert(check):
    unparseable = dict.fromkeys([None, "", "5.5", "many", " 5", "2147483648"], 0)
    check(numbers.stock_on_hand, {"5": 5, "5.0": 5, "+5.00": 5, "-1": -1} | unparseable)
    check(numbers.stock_alert, {None: True, "0": True, "-1": False, "5": False})


def test_strict_time_requires_whole_seconds_and_timezone(check):
    local_time = "2024-01-01T10:00:00"
    valid = {
        "Z": TEN_AM,
        "+05": TEN_AM.replace(hour=5),
        "-0330": TEN_AM.replace(hour=13, minute=30),
    }
    suffixes = valid | dict.fromkeys(["", "+05:30", ".000Z", "Z ", "Z\n", "z", "+25"])
    invalid = [
        "2024-02-30T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "0000-01-01T00:00:00Z",
        None,
    ]
    cases = {
        local_time + suffix: time for suffix, time in suffixes.items()
    } | dict.fromkeys(invalid)
    check(times.strict_time, cases)


def test_lenient_time_accepts_iso_format_variants(check):
    valid = {
        "2024-01-01": TEN_AM.replace(hour=0),
        "2024-01-01 10:00": TEN_AM,
        "2024-01-01T11:00+01": TEN_AM,
        "2024-01-01T15:30:00.123+05:30": TEN_AM.replace(microsecond=123000),
    }
    invalid = [
        "2024",
        "1739783877",
        "now",
        "10:00:00",
        "0000-00-00 00:00:00",
        "2024-02-30",
        None,
    ]
    check(times.lenient_time, valid | dict.fromkeys(invalid))


def test_update_times_are_parsed_day_first(check):
    invalid = [
        "5-3-2024 9:07",
        "31-02-2024 09:07",
        "05-03-2024 09:07:01",
        "2024-03-05T09:07:00",
        None,
    ]
    valid = {" 05-03-2024 09:07 ": "2024-03-05T09:07:00"}
    check(times.day_first_to_iso, valid | dict.fromkeys(invalid))


def test_file_time_parses_only_first_timestamp_in_filename(check):
    invalid = ["k.csv", "k_20241399_000000_20240101_100000.csv"]
    check(
        times.file_time,
        {"k_20240101_100000_20250101_000000.csv": TEN_AM} | dict.fromkeys(invalid),
    )


def test_timestamps_are_formatted_in_utc(check):
    check(times.stamp, {TEN_AM: "20240101_100000"}, "a timestamp")
    check(times.wire_time, {TEN_AM: "2024-01-01T10:00:00Z", None: None}, "a timestamp")


def test_coordinate_bounds_are_inclusive(check):
    valid = dict.fromkeys([(90, 180), (-90, -180), (0, 0)], True)
    invalid = dict.fromkeys(
        [(90.000001, 0), (0, -180.000001), (math.nan, 0), (0, math.inf)], False
    )
    check(
        geo.valid_position,
        valid | invalid | {(None, 0): None},
        "lat double, lon double",
    )


def test_distance_handles_antimeridian_and_antipodes(check):
    cases = {
        (1, 2, 1, 2): 0,
        (0, 179.5, 0, -179.5): pytest.approx(geo.METRES_PER_DEGREE),
        (8, 0, -8, 180): pytest.approx(180 * geo.METRES_PER_DEGREE),
        (None, 0, 0, 0): None,
    }
    check(geo.distance_m, cases, "a double, b double, c double, d double")


def test_cell_id_decodes_to_grid_row_and_column(check):
    cases = {
        (-0.001, 0.001): [-1, 0],
        (90, -180): [9000, -18000],
        (-90, 180): [-9000, 18000],
    }

    def round_trip(lat, lon):
        return F.array(*geo.cell_coordinates(geo.cell_id(lat, lon, 100)))

    check(round_trip, cases, "lat double, lon double")


@pytest.mark.parametrize("count", [0, 1, 7, 8])
def test_calendar_finds_latest_snapshot(check, count):
    snapshot_times = [10 * i for i in range(count)]
    calendar = SnapshotCalendar(snapshot_times)
    cases = {s: sum(ts <= s for ts in snapshot_times) for s in range(-5, 90, 5)} | {
        None: 0
    }
    check(
        lambda seconds: calendar.number_at(F.timestamp_seconds(seconds)),
        cases,
        "a long",
    )
