"""Feed health reports: candle gaps and arrival lag."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.plans import candles as candle_jobs
from oracle import assert_same


def test_gap_report_matches_reference_sql(spark, sf001):
    assert_same(candle_jobs.candle_gap_report(spark, sf001), sf001, candle_jobs.CANDLE_GAP_REPORT_SQL)
