"""The daily cash book against a plain loop over the sales log."""

import datetime as dt
from collections import defaultdict

import pytest

from serial_models import load, once_by
from tindahan import schemas
from tindahan.operators.insights import cash_book
from tindahan.plans import reporting

MANILA = dt.timezone(dt.timedelta(hours=8))


@pytest.mark.parametrize("session_tz", ["UTC", "America/New_York"])
def test_cash_book(spark, sf001, session_tz):
    moves = defaultdict(lambda: [0, 0])
    sales = once_by(load(sf001, "sales_log"), "sale_id")
    for s in sales:
        moves[s["sold_at"].astimezone(MANILA).date()][0] += s["total_revenue"]
        if s["refunded"]:
            moves[(s["refunded_at"] or s["sold_at"]).astimezone(MANILA).date()][1] += s["total_revenue"]
    want, balance, day = [], 0, min(moves)
    while day <= max(moves):
        taken, returned = moves.get(day, (0, 0))
        balance += taken - returned
        want.append((day, taken, returned, taken - returned, balance))
        day += dt.timedelta(days=1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        got = sorted(tuple(r) for r in reporting.cash_book_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
    assert balance == sum(s["total_revenue"] for s in sales if not s["refunded"])


def test_empty_log_has_no_days(spark):
    assert cash_book(spark.createDataFrame([], schemas.SALES_LOG)).collect() == []
