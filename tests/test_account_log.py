"""The mixed account log, on made-up accounts."""

import datetime as dt

from tindahan import schemas
from tindahan.operators import accounts

AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_many_requests_for_one_name_take_few_rounds(spark):
    """Forty sign-ups want a name that its holder gives up halfway; the main admin is demoted in vain ten times."""
    signups = [(f"s{i:02}", i, AT, None, "signup", None, f"new{i}@example.test", "Rosa", "0917000000", None) for i in range(1, 42) if i != 21]
    rename = ("rename", 21, AT, "holder", "update_profile", "holder", None, "lily", "0917000001", None)
    demotions = [(f"d{i}", 50 + i, AT, "main", "demote", "main", None, None, None, None) for i in range(10)]
    requests = spark.createDataFrame([*signups, rename, *demotions], schemas.TABLES["account_requests"])
    users = spark.createDataFrame([(u, f"{u}@example.test", None, AT, {}) for u in ("main", "holder")], schemas.TABLES["shop_users"])
    admins = spark.createDataFrame([("main", "super_admin", AT)], schemas.TABLES["admins"])
    buyers = spark.createDataFrame([("holder", "rosa", "0917000001", "holder@example.test", AT)], schemas.TABLES["buyers"])
    outcomes, _, _, names = accounts.account_requests_apply(requests, users, admins, buyers, max_rounds=3)
    got = {r.request_id: (r.status, r.reason) for r in outcomes.collect()}
    want = {s[0]: ("rejected", "username_taken") for s in signups} | {d[0]: ("noop", None) for d in demotions}
    assert got == want | {"rename": ("applied", None), "s22": ("applied", None)}
    assert {r.id: r.username for r in names.collect()} == {"holder": "lily", "signup:s22": "Rosa"}
