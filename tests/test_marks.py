"""High-water marks and validity marks."""

from __future__ import annotations

import datetime as dt

from assay.operators.aggregates import fiscal_high_water, high_water_text, previous_period, validity_marks


def test_previous_period_wraps_year():
    assert previous_period(202401) == 202312 and previous_period(202407) == 202406


def test_fiscal_roll_back_takes_period_before_stored(spark):
    ledger = spark.createDataFrame([
        (2023, 12, dt.datetime(2024, 1, 3, 23, 0, tzinfo=dt.timezone.utc)),
        (2024, 1, dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)),
        (2024, 2, dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)),
    ], "fiscal_yr int, accntng_prd int, dttm_stamp_sec timestamp")
    rolled = fiscal_high_water(ledger, stored_period=202401).first()
    assert (rolled.latest_period, rolled.high_water) == (202402, "2024-01-03")
    plain = fiscal_high_water(ledger).first()
    assert plain.high_water == "2024-03-09"


def test_high_water_text_types_and_empty(spark):
    df = spark.createDataFrame([(5, dt.date(2024, 1, 2))], "n bigint, d date")
    assert high_water_text(df, "n").first().high_water == "5"
    assert high_water_text(df, "d").first().high_water == "2024-01-02"
    assert high_water_text(df.limit(0), "n").first().high_water is None


def test_validity_marks_ignore_open_end(spark):
    dim = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 6, 30)),
                                 (dt.date(2024, 6, 30), dt.date(9999, 12, 31))],
                                "effective_date date, expiration_date date")
    row = validity_marks(dim).first()
    assert (row.latest_effective, row.latest_expiry) == (dt.date(2024, 6, 30), dt.date(2024, 6, 30))
