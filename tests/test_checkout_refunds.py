"""Checkout and refund jobs against serial one-request-at-a-time models."""

import pyarrow.parquet as pq
import pytest

from serial_models import serial_checkout


@pytest.fixture(scope="module")
def serial_sf001(sf001):
    return serial_checkout(sf001)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_profile_updates_equal_serial_loop(spark, scale):
    import os

    from serial_models import serial_profile_updates
    from tindahan.operators import accounts
    from tindahan.sources.tables import read_table

    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    want, want_buyers = serial_profile_updates(tables)
    outcomes, updated = accounts.buyer_profiles_update(read_table(spark, tables, "account_requests"), read_table(spark, tables, "buyers"))
    got = {r.request_id: (r.status, r.reason) for r in outcomes.collect()}
    assert got == want
    names = {r.id: r.username for r in updated.collect()}
    assert names == {k: v["username"] for k, v in want_buyers.items()}


def test_account_log_equals_serial_loop(spark, sf001):
    from serial_models import serial_account_log
    from tindahan.operators import accounts
    from tindahan.sources.tables import read_table

    tables = [read_table(spark, sf001, n) for n in ("account_requests", "shop_users", "admins", "buyers")]
    outcomes, *_ = accounts.account_requests_apply(*tables)
    got = {r.request_id: (r.status, r.reason) for r in outcomes.collect()}
    want = serial_account_log(sf001)
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, diff
