"""Account jobs over a folder of shop tables.

Jobs that change a table write the new version under a fresh folder and
return the per-request outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.operators import accounts
from tindahan.session import new_work_dir
from tindahan.sources.tables import read_table


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def authorize_requests_job(spark, tables_dir) -> DataFrame:
    return accounts.authorize_requests(*_t(spark, tables_dir, "shop_requests", "account_requests", "admins"))


def visible_profiles_job(spark, tables_dir) -> DataFrame:
    return accounts.visible_profiles(*_t(spark, tables_dir, "account_requests", "buyers", "admins"))


def admin_roster_job(spark, tables_dir) -> DataFrame:
    return accounts.admin_roster(*_t(spark, tables_dir, "admins", "shop_users"))


def user_directory_job(spark, tables_dir, as_of) -> DataFrame:
    return accounts.user_directory(*_t(spark, tables_dir, "shop_users", "admins", "buyers"), as_of)


def user_search_job(spark, tables_dir, as_of, term="", user_type="all", status="all") -> DataFrame:
    directory = user_directory_job(spark, tables_dir, as_of)
    return accounts.user_search(directory, term, user_type, status)


def username_taken_job(spark, tables_dir) -> DataFrame:
    return accounts.username_taken(*_t(spark, tables_dir, "account_requests", "buyers"))


def signup_validate_job(spark, tables_dir) -> DataFrame:
    return accounts.signup_validate(*_t(spark, tables_dir, "account_requests", "buyers", "shop_users"))


def buyer_profiles_derive_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Derive missing buyer profiles; writes the buyers table with them added."""
    out = out_dir or new_work_dir(spark, "buyer-profiles")
    users, buyers = _t(spark, tables_dir, "shop_users", "buyers")
    accounts.buyer_profiles_derive(users, buyers).write.parquet(f"{out}/outcomes")
    derived = spark.read.parquet(f"{out}/outcomes")
    created = users.select("id", "created_at")
    added = derived.filter(F.col("status") == "applied").join(created, "id", "inner").select(
        "id", "username", "contact_number", "email", "created_at"
    )
    buyers.unionByName(added).write.parquet(f"{out}/buyers")
    return derived


def admins_promote_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "admins-promote")
    reqs, admins, users = _t(spark, tables_dir, "account_requests", "admins", "shop_users")
    outcomes, new_admins = accounts.admins_promote(reqs, admins, users)
    outcomes.write.parquet(f"{out}/outcomes")
    new_admins.write.parquet(f"{out}/admins")
    return spark.read.parquet(f"{out}/outcomes")


def admins_demote_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "admins-demote")
    reqs, admins = _t(spark, tables_dir, "account_requests", "admins")
    outcomes, remaining = accounts.admins_demote(reqs, admins)
    outcomes.write.parquet(f"{out}/outcomes")
    remaining.write.parquet(f"{out}/admins")
    return spark.read.parquet(f"{out}/outcomes")


def users_set_banned_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "users-banned")
    reqs, admins, users = _t(spark, tables_dir, "account_requests", "admins", "shop_users")
    outcomes, new_users = accounts.users_set_banned(reqs, admins, users)
    outcomes.write.parquet(f"{out}/outcomes")
    new_users.write.parquet(f"{out}/shop_users")
    return spark.read.parquet(f"{out}/outcomes")


def users_delete_cascade_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_work_dir(spark, "users-delete")
    reqs, admins, users, buyers = _t(spark, tables_dir, "account_requests", "admins", "shop_users", "buyers")
    outcomes, u, a, b = accounts.users_delete_cascade(reqs, admins, users, buyers)
    outcomes.write.parquet(f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    u.write.parquet(f"{out}/shop_users")
    a.write.parquet(f"{out}/admins")
    b.write.parquet(f"{out}/buyers")
    return written


def buyer_profiles_update_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Apply own profile edits in request order; writes the updated buyers table."""
    out = out_dir or new_work_dir(spark, "profile-updates")
    reqs, buyers = _t(spark, tables_dir, "account_requests", "buyers")
    outcomes, updated = accounts.buyer_profiles_update(reqs, buyers)
    outcomes.write.parquet(f"{out}/outcomes")
    updated.write.parquet(f"{out}/buyers")
    return spark.read.parquet(f"{out}/outcomes")


def account_requests_apply_job(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Apply the whole mixed account log in request order; writes the three account tables."""
    out = out_dir or new_work_dir(spark, "account-log")
    reqs, users, admins, buyers = _t(spark, tables_dir, "account_requests", "shop_users", "admins", "buyers")
    outcomes, u, a, b = accounts.account_requests_apply(reqs, users, admins, buyers)
    outcomes.write.parquet(f"{out}/outcomes")
    u.write.parquet(f"{out}/shop_users")
    a.write.parquet(f"{out}/admins")
    b.write.parquet(f"{out}/buyers")
    return spark.read.parquet(f"{out}/outcomes")
