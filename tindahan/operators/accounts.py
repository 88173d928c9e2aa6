"""Account tables: roles, directory and search, sign-up checks, buyer
profiles, and the main admin's promotions, demotions, bans and deletions.

Requests apply in ``seq`` order. Where a request's outcome can depend on
earlier requests (a name or an email can be held once), the job either has a
closed form (the earliest request per key wins) or uses the round-based
allocator shared with checkout. These jobs transform account data; they are
not a security boundary.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tindahan.functions.dates import as_instant
from tindahan.functions.ordering import serial_number
from tindahan.functions.text import ascii_digit_count, blank_to_null, strip_ws, utf16_length
from tindahan.operators.checkout import allocate_lines, taken_before
from tindahan.session import RoundStore

# A ban has no end date; it is stored as this instant.
BANNED_FOREVER = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)

SUPER = "super_admin"
ADMIN = "admin"

ANYONE = ("checkout", "signup")
ADMIN_ONLY = ("refund", "cancel")
MAIN_ADMIN_ONLY = ("promote", "demote", "set_banned", "delete")


def roles(admins: DataFrame) -> DataFrame:
    """``(role_id, is_admin, is_super_admin)`` per admin id."""
    return admins.groupBy(F.col("id").alias("role_id")).agg(
        F.lit(True).alias("is_admin"), F.bool_or(F.col("role") == SUPER).alias("is_super_admin")
    )


def main_admins(admins: DataFrame) -> DataFrame:
    return admins.filter(F.col("role") == SUPER).select(F.col("id").alias("main_id")).distinct()


def _with_roles(df: DataFrame, admins: DataFrame, actor: str = "actor_id") -> DataFrame:
    r = roles(admins)
    joined = df.join(r, df[actor] == r["role_id"], "left").drop("role_id")
    return joined.withColumn("is_admin", F.coalesce("is_admin", F.lit(False))).withColumn(
        "is_super_admin", F.coalesce("is_super_admin", F.lit(False))
    )


def authorize_requests(shop_requests: DataFrame, account_requests: DataFrame, admins: DataFrame) -> DataFrame:
    """Every request tagged with the actor's roles and whether the action is allowed."""
    shop = shop_requests.dropDuplicates(["request_id"]).select(
        F.lit("shop_requests").alias("source"), "request_id", "action", "actor_id", F.lit(None).cast("string").alias("user_id")
    )
    acct = account_requests.dropDuplicates(["request_id"]).select(
        F.lit("account_requests").alias("source"), "request_id", "action", "actor_id", "user_id"
    )
    tagged = _with_roles(shop.unionByName(acct), admins)
    action = F.col("action")
    allowed = (
        F.when(action.isin(*ANYONE), F.lit(True))
        .when(action.isin(*ADMIN_ONLY), F.col("is_admin"))
        .when(action == "update_profile", F.coalesce(F.col("actor_id") == F.col("user_id"), F.lit(False)))
        .when(action.isin(*MAIN_ADMIN_ONLY), F.col("is_super_admin"))
        .otherwise(F.lit(False))
    )
    return tagged.select("source", "request_id", "action", "is_admin", "is_super_admin", allowed.alias("allowed"))


def visible_profiles(account_requests: DataFrame, buyers: DataFrame, admins: DataFrame) -> DataFrame:
    """Each signed-in viewer's own buyer and admin rows, never another user's."""
    viewers = account_requests.select(F.col("actor_id").alias("viewer_id")).filter(F.col("viewer_id").isNotNull()).distinct()
    b = buyers.select(F.col("id").alias("b_id"), "username", "contact_number", "email")
    a = admins.select(F.col("id").alias("a_id"), "role")
    out = viewers.join(b, viewers["viewer_id"] == b["b_id"], "left").join(a, F.col("viewer_id") == F.col("a_id"), "left")
    return out.select("viewer_id", "username", "contact_number", "email", "role")


def admin_roster(admins: DataFrame, users: DataFrame) -> DataFrame:
    """Admins that are users, main admin first, then oldest first."""
    u = users.select(F.col("id").alias("u_id"), "email")
    joined = admins.join(u, admins["id"] == u["u_id"], "inner")
    ranked = joined.select("id", "email", "role", "created_at", F.when(F.col("role") == SUPER, 0).otherwise(1).alias("rank"))
    return serial_number(ranked, ["rank", "created_at", "id"], "roster_pos").select(
        F.col("roster_pos").cast("int").alias("roster_pos"), "id", "email", "role", "created_at",
        F.when(F.col("role") == SUPER, "Main Admin").otherwise("Co-Admin").alias("label"),
    )


def user_directory(users: DataFrame, admins: DataFrame, buyers: DataFrame, as_of) -> DataFrame:
    """All users with role, username, ban state and display labels, oldest first."""
    a = admins.select(F.col("id").alias("a_id"), F.col("role").alias("admin_role"))
    b = buyers.select(F.col("id").alias("b_id"), "username")
    joined = users.join(a, users["id"] == a["a_id"], "left").join(b, F.col("id") == F.col("b_id"), "left")
    banned = F.coalesce(F.col("banned_until") > F.lit(as_instant(as_of)), F.lit(False))
    user_type = F.when(F.col("admin_role") == SUPER, "Main Admin").when(F.col("admin_role") == ADMIN, "Co-Admin").otherwise("Buyer")
    display = F.coalesce(
        F.when(user_type == "Buyer", blank_to_null(F.col("username"))), blank_to_null(F.col("email")), F.lit("Account")
    )
    return joined.select(
        "id", "email", "admin_role", "username", banned.alias("banned"), "created_at", user_type.alias("user_type"),
        F.when(banned, "Disabled").otherwise("Active").alias("status"), display.alias("display_name"),
    ).orderBy("created_at", "id")


def user_search(directory: DataFrame, term: str | None = "", user_type: str = "all", status: str = "all") -> DataFrame:
    """Directory rows matching a case-blind literal substring and the filters."""
    needle = F.lower(strip_ws(F.coalesce(F.lit(term), F.lit(""))))
    hay = F.lower(F.concat(F.coalesce("email", F.lit("")), F.lit(" "), F.coalesce("username", F.lit(""))))
    cond = (needle == "") | (F.instr(hay, needle) > 0)
    is_admin = F.coalesce(F.col("admin_role").isin(ADMIN, SUPER), F.lit(False))
    if user_type == "admin":
        cond = cond & is_admin
    elif user_type == "buyer":
        cond = cond & ~is_admin
    if status == "active":
        cond = cond & ~F.col("banned")
    elif status == "disabled":
        cond = cond & F.col("banned")
    return directory.filter(cond)


def _name_key(col: Column) -> Column:
    return F.lower(col)


def username_taken(account_requests: DataFrame, buyers: DataFrame) -> DataFrame:
    """Candidate usernames checked at once against buyer names, ignoring case."""
    cands = (
        account_requests.filter(F.col("action").isin("signup", "update_profile") & F.col("username").isNotNull())
        .select("username")
        .distinct()
    )
    names = buyers.select(_name_key(F.col("username")).alias("taken_key")).filter(F.col("taken_key").isNotNull()).distinct()
    joined = cands.join(names, _name_key(cands["username"]) == names["taken_key"], "left")
    return joined.select("username", F.col("taken_key").isNotNull().alias("taken"))


def _trimmed(col: str) -> Column:
    return strip_ws(F.col(col))


def signup_validate(account_requests: DataFrame, buyers: DataFrame, users: DataFrame) -> DataFrame:
    """Sign-ups decided in ``seq`` order; a name or email can be taken once.

    Field rules are checked per row. Names and emails already held reject a
    sign-up outright; competition among the batch is resolved by the
    round-based allocator with one unit of each name and each email.
    """
    reqs = account_requests.filter(F.col("action") == "signup").select(
        "request_id", "seq", _trimmed("email").alias("email"), _trimmed("username").alias("username"),
        _trimmed("contact_number").alias("contact"),
    )
    missing = F.col("email").isNull() | F.col("username").isNull() | F.col("contact").isNull() | (F.col("email") == "") | (
        F.col("username") == ""
    ) | (F.col("contact") == "")
    field_error = (
        F.when(missing, "missing_field")
        .when(utf16_length(F.col("username")) < 3, "short_username")
        .when(ascii_digit_count(F.col("contact")) < 7, "invalid_contact")
    )
    names = buyers.select(F.lower("username").alias("held_name")).filter(F.col("held_name").isNotNull()).distinct()
    emails = users.select(F.lower("email").alias("held_email")).filter(F.col("held_email").isNotNull()).distinct()
    staged = (
        reqs.withColumn("field_error", field_error)
        .withColumn("name_key", F.lower("username"))
        .withColumn("email_key", F.lower("email"))
        .join(names, F.col("name_key") == F.col("held_name"), "left")
        .join(emails, F.col("email_key") == F.col("held_email"), "left")
    )
    static = (
        F.when(F.col("field_error").isNotNull(), F.col("field_error"))
        .when(F.col("held_name").isNotNull(), "username_taken")
        .when(F.col("held_email").isNotNull(), "email_taken")
    )
    staged = staged.withColumn("static", static)
    open_ = staged.filter(F.col("static").isNull())
    lines = open_.select(
        "request_id", "seq", F.concat(F.lit("u:"), F.col("name_key")).alias("product_id"),
        F.lit(1).alias("quantity"), F.lit(1).alias("available"),
    ).unionByName(
        open_.select(
            "request_id", "seq", F.concat(F.lit("e:"), F.col("email_key")).alias("product_id"),
            F.lit(1).alias("quantity"), F.lit(1).alias("available"),
        )
    )
    final = taken_before(allocate_lines(lines))
    verdict = final.groupBy("request_id").agg(
        F.bool_and(F.col("status") == "accepted").alias("accepted"),
        F.max(F.when(F.col("product_id").startswith("u:"), F.col("taken"))).alias("name_taken"),
    )
    judged = staged.join(verdict, "request_id", "left")
    winners = judged.filter("accepted").select(F.col("name_key").alias("won_name"), F.col("seq").alias("won_at"))
    out = judged.join(winners, (F.col("name_key") == F.col("won_name")) & (F.col("won_at") < F.col("seq")), "left")
    reason = (
        F.when((F.col("static") == "email_taken") & F.col("won_name").isNotNull(), "username_taken")
        .when(F.col("static").isNotNull(), F.col("static"))
        .when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("name_taken") >= 1, "username_taken")
        .otherwise("email_taken")
    )
    return out.select(
        "request_id", F.when(reason.isNull(), "applied").otherwise("rejected").alias("status"), reason.alias("reason")
    )


def buyer_profiles_derive(users: DataFrame, buyers: DataFrame) -> DataFrame:
    """Profiles for users without one; the earliest new user per free name wins."""
    new_users = users.join(buyers.select(F.col("id").alias("b_id")), users["id"] == F.col("b_id"), "left_anti")
    meta_name = F.try_element_at("raw_user_meta_data", F.lit("username"))
    derived = new_users.select(
        "id", "email", "created_at",
        F.coalesce(meta_name, F.split_part(F.col("email"), F.lit("@"), F.lit(1))).alias("username"),
        F.try_element_at("raw_user_meta_data", F.lit("contact_number")).alias("contact_number"),
    ).withColumn("name_key", F.lower("username"))
    held = buyers.select(F.lower("username").alias("held")).filter(F.col("held").isNotNull()).distinct()
    free = derived.join(held, derived["name_key"] == held["held"], "left_anti")
    winners = free.groupBy("name_key").agg(F.min(F.struct("created_at", "id")).alias("w")).select(
        F.col("w.id").alias("win_id")
    )
    out = derived.join(winners, derived["id"] == winners["win_id"], "left")
    return out.select(
        "id", F.when(F.col("win_id").isNotNull(), "applied").otherwise("rejected").alias("status"), "username",
        "contact_number", "email",
    )


def _account_actions(account_requests: DataFrame, action: str, admins: DataFrame) -> DataFrame:
    reqs = account_requests.filter(F.col("action") == action).dropDuplicates(["request_id"])
    mains = main_admins(admins)
    return reqs.join(mains, reqs["actor_id"] == mains["main_id"], "left").withColumn(
        "authorized", F.col("main_id").isNotNull()
    ).drop("main_id")


def admins_promote(account_requests: DataFrame, admins: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Promotions by case-blind email: ``(outcomes, new admins rows)``."""
    reqs = _account_actions(account_requests, "promote", admins)
    by_email = users.groupBy(F.lower("email").alias("email_key")).agg(F.min("id").alias("found_id"))
    existing = admins.select(F.col("id").alias("admin_id")).distinct()
    staged = (
        reqs.withColumn("email_key", F.lower("email"))
        .join(by_email, "email_key", "left")
        .join(existing, F.col("found_id") == F.col("admin_id"), "left")
    )
    static = (
        F.when(~F.col("authorized"), "not_authorized")
        .when(F.col("found_id").isNull(), "user_not_found")
        .when(F.col("admin_id").isNotNull(), "already_admin")
    )
    staged = staged.withColumn("static", static)
    firsts = (
        staged.filter(F.col("static").isNull())
        .groupBy("found_id")
        .agg(F.min(F.struct("seq", "request_id")).alias("w"))
        .select(F.col("w.request_id").alias("win_id"))
    )
    out = staged.join(firsts, staged["request_id"] == firsts["win_id"], "left")
    reason = F.when(F.col("static").isNotNull(), F.col("static")).when(F.col("win_id").isNull(), "already_admin")
    outcomes = out.select(
        "request_id", F.when(reason.isNull(), "applied").otherwise("rejected").alias("status"), reason.alias("reason"),
        F.when(~F.col("authorized"), F.lit(None).cast("string")).otherwise(F.col("found_id")).alias("user_id"),
        "ts",
    )
    added = outcomes.filter(F.col("status") == "applied").select(
        F.col("user_id").alias("id"), F.lit(ADMIN).alias("role"), F.col("ts").alias("created_at")
    )
    return outcomes.drop("ts"), admins.unionByName(added)


def admins_demote(account_requests: DataFrame, admins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Co-admins removed by the main admin: ``(outcomes, remaining admins)``."""
    reqs = _account_actions(account_requests, "demote", admins)
    co = admins.filter(F.col("role") == ADMIN).select(F.col("id").alias("co_id")).distinct()
    staged = reqs.join(co, reqs["user_id"] == co["co_id"], "left")
    firsts = (
        staged.filter(F.col("authorized") & F.col("co_id").isNotNull())
        .groupBy("co_id")
        .agg(F.min(F.struct("seq", "request_id")).alias("w"))
        .select(F.col("w.request_id").alias("win_id"))
    )
    out = staged.join(firsts, staged["request_id"] == firsts["win_id"], "left")
    status = F.when(~F.col("authorized"), "rejected").when(F.col("win_id").isNotNull(), "applied").otherwise("noop")
    outcomes = out.select(
        "request_id", status.alias("status"), F.when(~F.col("authorized"), "not_authorized").alias("reason"), "user_id"
    )
    removed = outcomes.filter(F.col("status") == "applied").select(F.col("user_id").alias("gone"))
    remaining = admins.join(removed, (admins["id"] == removed["gone"]) & (admins["role"] == ADMIN), "left_anti")
    return outcomes.drop("user_id"), remaining


def _guarded(account_requests: DataFrame, action: str, admins: DataFrame, users: DataFrame) -> DataFrame:
    reqs = _account_actions(account_requests, action, admins)
    mains = main_admins(admins).withColumnRenamed("main_id", "target_main")
    u = users.select(F.col("id").alias("u_id"))
    staged = reqs.join(mains, reqs["user_id"] == mains["target_main"], "left").join(
        u, F.col("user_id") == F.col("u_id"), "left"
    )
    static = (
        F.when(~F.col("authorized"), "not_authorized")
        .when(F.coalesce(F.col("user_id") == F.col("actor_id"), F.lit(False)), "self")
        .when(F.col("target_main").isNotNull(), "main_admin")
    )
    return staged.withColumn("static", static).withColumn("known", F.col("u_id").isNotNull())


def users_set_banned(account_requests: DataFrame, admins: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bans and unbans: ``(outcomes, users with the final ban state)``."""
    staged = _guarded(account_requests, "set_banned", admins, users)
    status = F.when(F.col("static").isNotNull(), "rejected").when(F.col("known"), "applied").otherwise("noop")
    decided = staged.withColumn("status", status)
    outcomes = decided.select("request_id", "status", F.col("static").alias("reason"))
    last = (
        decided.filter(F.col("status") == "applied")
        .groupBy(F.col("user_id").alias("b_user"))
        .agg(F.max_by(F.coalesce(F.col("banned"), F.lit(False)), F.col("seq")).alias("ban"))
    )
    joined = users.join(last, users["id"] == last["b_user"], "left")
    banned_until = F.when(F.col("b_user").isNull(), F.col("banned_until")).when(F.col("ban"), F.lit(BANNED_FOREVER))
    new_users = joined.select("id", "email", banned_until.cast("timestamp").alias("banned_until"), "created_at", "raw_user_meta_data")
    return outcomes, new_users


def users_delete_cascade(
    account_requests: DataFrame, admins: DataFrame, users: DataFrame, buyers: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Deletions with their admin and buyer rows: ``(outcomes, users, admins, buyers)``."""
    staged = _guarded(account_requests, "delete", admins, users)
    firsts = (
        staged.filter(F.col("static").isNull() & F.col("known"))
        .groupBy("user_id")
        .agg(F.min(F.struct("seq", "request_id")).alias("w"))
        .select(F.col("w.request_id").alias("win_id"))
    )
    out = staged.join(firsts, staged["request_id"] == firsts["win_id"], "left")
    status = F.when(F.col("static").isNotNull(), "rejected").when(F.col("win_id").isNotNull(), "applied").otherwise("noop")
    decided = out.withColumn("status", status)
    outcomes = decided.select("request_id", "status", F.col("static").alias("reason"))
    gone = decided.filter(F.col("status") == "applied").select(F.col("user_id").alias("gone"))

    def keep(df: DataFrame) -> DataFrame:
        return df.join(gone, df["id"] == gone["gone"], "left_anti")

    return outcomes, keep(users), keep(admins), keep(buyers)


def _latest_names(pairs: DataFrame, applied: DataFrame, initial: DataFrame) -> DataFrame:
    """``(rid, who, cur_key)``: who's lower-cased name just before ``at``.

    ``pairs`` is ``(rid, who, at)``; ``applied`` holds decided renames
    ``(user, seq, key)``; ``initial`` holds ``(init_id, init_key)``.
    """
    earlier = pairs.join(applied, (pairs["who"] == applied["user"]) & (applied["seq"] < pairs["at"]), "left")
    last = earlier.groupBy("rid", "who").agg(F.max_by("key", "seq").alias("renamed_to"))
    named = last.join(initial, last["who"] == initial["init_id"], "left")
    return named.select("rid", "who", F.coalesce("renamed_to", "init_key").alias("cur_key"))


def buyer_profiles_update(account_requests: DataFrame, buyers: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Users' own profile edits in ``seq`` order: ``(outcomes, updated buyers)``.

    A rename frees the old name for later requests, so outcomes chain across
    users. Each round decides every request with no earlier undecided
    request by the same user, for the same (lower-cased) name, or by a user
    who could hold that name at the time (its first holders and the users
    who claimed it earlier). Such requests depend only on decided history,
    so they are decided together; the earliest undecided request is always
    among them.
    """
    reqs = account_requests.filter(F.col("action") == "update_profile").dropDuplicates(["request_id"])
    profile = buyers.select(F.col("id").alias("profile_id")).distinct()
    name = strip_ws(F.coalesce(F.col("username"), F.lit("")))
    contact = strip_ws(F.col("contact_number"))
    staged = reqs.join(profile, reqs["user_id"] == profile["profile_id"], "left").select(
        "request_id", "seq", F.col("user_id").alias("user"), name.alias("new_name"), contact.alias("new_contact"),
        F.when(F.col("actor_id").isNull() | (F.col("actor_id") != F.col("user_id")) | F.col("user_id").isNull(), "not_authorized")
        .when(F.col("profile_id").isNull(), "no_profile")
        .when(utf16_length(name) < 3, "short_username")
        .when(ascii_digit_count(contact) < 7, "invalid_contact")
        .alias("static"),
    ).withColumn("key", F.lower("new_name"))
    keep = RoundStore(reqs.sparkSession, "profile-updates").keep
    initial = keep(buyers.select(F.col("id").alias("init_id"), F.lower("username").alias("init_key")), "initial")
    state = keep(staged.withColumn(
        "status", F.when(F.col("static").isNotNull(), "rejected").otherwise("undecided")
    ).withColumn("reason", F.col("static")), "state")
    rounds = 0
    while state.filter(F.col("status") == "undecided").limit(1).count() > 0:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"profile updates undecided after {max_rounds} rounds")
        state = keep(_profile_round(state, initial), "state")
    outcomes = state.select(
        "request_id", "status", F.when(F.col("status") == "rejected", F.col("reason")).alias("reason")
    )
    last = state.filter(F.col("status") == "applied").groupBy("user").agg(
        F.max_by(F.struct("new_name", "new_contact"), "seq").alias("last")
    )
    updated = buyers.join(last, buyers["id"] == last["user"], "left").select(
        "id",
        F.coalesce(F.col("last.new_name"), F.col("username")).alias("username"),
        F.when(F.col("last").isNotNull(), F.col("last.new_contact")).otherwise(F.col("contact_number")).alias("contact_number"),
        "email", "created_at",
    )
    return outcomes, updated


def _profile_round(state: DataFrame, initial: DataFrame) -> DataFrame:
    undecided = state.filter(F.col("status") == "undecided")
    applied = state.filter(F.col("status") == "applied").select("user", "seq", "key")
    by_user = undecided.groupBy(F.col("user").alias("u_user")).agg(F.min("seq").alias("u_min"))
    by_key = undecided.groupBy(F.col("key").alias("k_key")).agg(F.min("seq").alias("k_min"))
    first = (
        undecided.join(by_user, undecided["user"] == by_user["u_user"], "inner")
        .join(by_key, undecided["key"] == by_key["k_key"], "inner")
        .filter((F.col("seq") == F.col("u_min")) & (F.col("seq") == F.col("k_min")))
        .select(F.col("request_id").alias("rid"), F.col("user").alias("r_user"), F.col("key").alias("r_key"),
                F.col("seq").alias("at"))
    )
    holders_initial = first.join(initial, first["r_key"] == initial["init_key"], "inner").select(
        "rid", "r_user", "at", F.col("init_id").alias("who")
    )
    claims = applied.select(F.col("user").alias("c_user"), F.col("seq").alias("c_seq"), F.col("key").alias("c_key"))
    holders_claimed = first.join(
        claims, (first["r_key"] == claims["c_key"]) & (claims["c_seq"] < first["at"]), "inner"
    ).select("rid", "r_user", "at", F.col("c_user").alias("who"))
    holders = holders_initial.unionByName(holders_claimed).filter(F.col("who") != F.col("r_user")).distinct()
    waiting = holders.join(by_user, holders["who"] == by_user["u_user"], "inner").filter(F.col("u_min") < F.col("at"))
    ready = first.join(waiting.select("rid").distinct(), "rid", "left_anti")
    own = _latest_names(ready.select("rid", F.col("r_user").alias("who"), "at"), applied, initial)
    others = _latest_names(holders.join(ready.select("rid"), "rid", "left_semi").select("rid", "who", "at"), applied, initial)
    held = others.join(ready.select("rid", "r_key"), "rid", "inner").filter(F.col("cur_key") == F.col("r_key")).select("rid").distinct()
    verdict = (
        ready.join(own.select("rid", F.col("cur_key").alias("own_key")), "rid", "left")
        .join(held.withColumn("held", F.lit(True)), "rid", "left")
        .select(
            "rid",
            (F.coalesce(F.col("own_key") != F.col("r_key"), F.lit(True)) & F.coalesce(F.col("held"), F.lit(False))).alias(
                "taken"
            ),
        )
    )
    out = state.join(verdict, state["request_id"] == verdict["rid"], "left")
    decided = F.col("rid").isNotNull()
    return out.select(
        *[c for c in state.columns if c not in ("status", "reason")],
        F.when(decided & F.col("taken"), "rejected").when(decided, "applied").otherwise(F.col("status")).alias("status"),
        F.when(decided & F.col("taken"), "username_taken").otherwise(F.col("reason")).alias("reason"),
    )


ACCOUNT_ACTIONS = ("signup", "update_profile", "promote", "demote", "set_banned", "delete")


def _staged_account_requests(account_requests: DataFrame, admins: DataFrame) -> DataFrame:
    """Requests with trimmed fields and the rejections that never depend on state."""
    reqs = account_requests.dropDuplicates(["request_id"])
    mains = main_admins(admins)
    r = reqs.join(mains, reqs["actor_id"] == mains["main_id"], "left").withColumn("is_main", F.col("main_id").isNotNull())
    target_main = mains.select(F.col("main_id").alias("target_main"))
    r = r.join(target_main, r["user_id"] == target_main["target_main"], "left")
    name = strip_ws(F.col("username"))
    contact = strip_ws(F.col("contact_number"))
    email = strip_ws(F.col("email"))
    action = F.col("action")
    guarded = action.isin("set_banned", "delete")
    signup_missing = email.isNull() | name.isNull() | contact.isNull() | (email == "") | (name == "") | (contact == "")
    static = (
        F.when(~action.isin(*ACCOUNT_ACTIONS), "unknown_action")
        .when((action == "signup") & signup_missing, "missing_field")
        .when((action == "signup") & (utf16_length(name) < 3), "short_username")
        .when((action == "signup") & (ascii_digit_count(contact) < 7), "invalid_contact")
        .when(
            (action == "update_profile")
            & (F.col("actor_id").isNull() | F.col("user_id").isNull() | (F.col("actor_id") != F.col("user_id"))),
            "not_authorized",
        )
        .when(action.isin(*MAIN_ADMIN_ONLY) & ~F.col("is_main"), "not_authorized")
        .when(guarded & F.coalesce(F.col("user_id") == F.col("actor_id"), F.lit(False)), "self")
        .when(guarded & F.col("target_main").isNotNull(), "main_admin")
    )
    profile_rule = (
        F.when(utf16_length(F.coalesce(name, F.lit(""))) < 3, "short_username")
        .when(ascii_digit_count(contact) < 7, "invalid_contact")
    )
    return r.select(
        "request_id", "seq", "ts", "actor_id", "action", "user_id", "banned",
        email.alias("email_t"), F.lower(email).alias("email_key"),
        F.coalesce(name, F.lit("")).alias("name_t"), F.lower(F.coalesce(name, F.lit(""))).alias("name_key"),
        contact.alias("contact_t"), static.alias("static"),
        F.when(action == "update_profile", profile_rule).alias("profile_rule"),
        F.col("target_main").isNotNull().alias("target_main"),
    )


def _with_lost_names(pending: DataFrame, buyers: DataFrame) -> DataFrame:
    """Pending requests with ``name_lost``: the name asked for is sure to be another user's at that time.

    It is when its holder has no earlier pending rename or deletion. Such
    requests are rejected whatever else is pending, and so nobody waits for them.
    """
    a = F.col("action")
    frees = ((a == "update_profile") & F.col("profile_rule").isNull()) | (a == "delete")
    freed = pending.filter(frees).groupBy(F.col("user_id").alias("f_user")).agg(F.min("seq").alias("freed_at"))
    names = buyers.select(F.col("id").alias("nh_id"), F.lower("username").alias("nh_key"))
    kept = names.join(freed, F.col("nh_id") == F.col("f_user"), "left").groupBy(F.col("nh_key").alias("kept_key")).agg(
        F.bool_or(F.col("freed_at").isNull()).alias("kept_for_good"), F.max("freed_at").alias("kept_until")
    )
    own = names.select(F.col("nh_id").alias("own_id"), F.col("nh_key").alias("own_key")).distinct()
    asks = (a == "signup") | ((a == "update_profile") & F.col("profile_rule").isNull())
    lost = asks & F.col("own_id").isNull() & (F.col("kept_for_good") | (F.col("kept_until") > F.col("seq")))
    return (
        pending.join(kept, F.col("name_key") == F.col("kept_key"), "left")
        .join(own, (F.col("user_id") == F.col("own_id")) & (F.col("name_key") == F.col("own_key")) & (a == "update_profile"), "left")
        .select(*pending.columns, F.coalesce(lost, F.lit(False)).alias("name_lost"))
    )


def _entities(pending: DataFrame, users: DataFrame, buyers: DataFrame) -> DataFrame:
    """``(request_id, seq, entity)`` for every pending request (a conservative superset).

    Names that a user might give up are listed with the first pending rename
    or deletion of that user alone: the later ones wait for it anyway. A request
    for a lost name touches its own user only, and a demotion of a main admin,
    which never has an effect, touches nothing.
    """
    pending = _with_lost_names(pending, buyers)
    name_now = buyers.select(F.col("id").alias("nb_id"), F.lower("username").alias("cur_key"))
    email_now = users.select(F.col("id").alias("eu_id"), F.lower("email").alias("cur_email"))
    holder = users.groupBy(F.lower("email").alias("h_email")).agg(F.min("id").alias("holder_id"))
    a = F.col("action")
    renames = (a == "update_profile") & F.col("profile_rule").isNull() & ~F.col("name_lost")
    signs_up = (a == "signup") & ~F.col("name_lost")
    pending_names = pending.filter(renames).select(F.col("user_id").alias("pn_user"), F.col("name_key").alias("pn_key"))
    possible = name_now.select(F.col("nb_id").alias("pk_user"), F.col("cur_key").alias("pk_key")).unionByName(
        pending_names.select(F.col("pn_user").alias("pk_user"), F.col("pn_key").alias("pk_key"))
    ).distinct()
    base = pending.select(
        "request_id", "seq", "action", "user_id", "email_key", "name_key", "profile_rule", "name_lost", "target_main",
    ).join(holder, F.col("email_key") == F.col("h_email"), "left").join(
        email_now, F.col("user_id") == F.col("eu_id"), "left"
    )
    direct = base.select(
        "request_id", "seq",
        F.explode(F.array_compact(F.array(
            F.when(signs_up, F.concat(F.lit("e:"), F.col("email_key"))),
            F.when(signs_up | renames, F.concat(F.lit("n:"), F.col("name_key"))),
            F.when(
                a.isin("update_profile", "set_banned", "delete") | ((a == "demote") & ~F.col("target_main")),
                F.concat(F.lit("u:"), F.col("user_id")),
            ),
            F.when(a == "promote", F.concat(F.lit("e:"), F.col("email_key"))),
            F.when((a == "promote") & F.col("holder_id").isNotNull(), F.concat(F.lit("u:"), F.col("holder_id"))),
            F.when((a == "delete") & F.col("cur_email").isNotNull(), F.concat(F.lit("e:"), F.col("cur_email"))),
        ))).alias("entity"),
    )
    held = (
        base.filter(renames | (a == "delete"))
        .groupBy("user_id").agg(F.min_by("request_id", "seq").alias("request_id"), F.min("seq").alias("seq"))
        .join(possible, F.col("user_id") == F.col("pk_user"), "inner")
        .select("request_id", "seq", F.concat(F.lit("n:"), F.col("pk_key")).alias("entity"))
    )
    return direct.unionByName(held).distinct()


def _decide_ready(ready: DataFrame, users: DataFrame, admins: DataFrame, buyers: DataFrame) -> DataFrame:
    """Outcome of each ready request against the current tables."""
    names = buyers.select(F.col("id").alias("nb_id"), F.lower("username").alias("nb_key"))
    name_holders = names.groupBy(F.col("nb_key").alias("k")).agg(F.collect_set("nb_id").alias("holders"))
    own_key = names.select(F.col("nb_id").alias("own_id"), F.col("nb_key").alias("own_key"))
    email_users = users.groupBy(F.lower("email").alias("ek")).agg(F.min("id").alias("email_user"))
    user_ids = users.select(F.col("id").alias("known_id"))
    admin_ids = admins.select(F.col("id").alias("admin_id"), F.col("role").alias("admin_role"))
    promo_admin = admins.select(F.col("id").alias("pa_id"))
    j = (
        ready.join(name_holders, F.col("name_key") == F.col("k"), "left")
        .join(own_key, F.col("user_id") == F.col("own_id"), "left")
        .join(email_users, F.col("email_key") == F.col("ek"), "left")
        .join(user_ids, F.col("user_id") == F.col("known_id"), "left")
        .join(admin_ids, F.col("user_id") == F.col("admin_id"), "left")
        .join(promo_admin, F.col("email_user") == F.col("pa_id"), "left")
    )
    a = F.col("action")
    others_hold = F.coalesce(F.size(F.array_remove(F.col("holders"), F.coalesce(F.col("user_id"), F.lit("")))) > 0, F.lit(False))
    reason = (
        F.when(a == "signup", F.when(F.col("holders").isNotNull(), "username_taken").when(F.col("email_user").isNotNull(), "email_taken"))
        .when(
            a == "update_profile",
            F.when(F.col("own_id").isNull(), "no_profile")
            .when(F.col("profile_rule").isNotNull(), F.col("profile_rule"))
            .when((F.col("name_key") != F.col("own_key")) & others_hold, "username_taken"),
        )
        .when(a == "promote", F.when(F.col("email_user").isNull(), "user_not_found").when(F.col("pa_id").isNotNull(), "already_admin"))
    )
    noop = (
        ((a == "demote") & ~F.coalesce(F.col("admin_role") == ADMIN, F.lit(False)))
        | (a.isin("set_banned", "delete") & F.col("known_id").isNull())
    )
    status = F.when(reason.isNotNull(), "rejected").when(noop, "noop").otherwise("applied")
    return j.select(
        "request_id", "seq", "ts", "action", "user_id", "banned", "email_t", "name_t", "contact_t",
        F.when(a == "promote", F.col("email_user")).alias("promoted_id"), status.alias("status"), reason.alias("reason"),
    )


def _apply_effects(decided: DataFrame, users: DataFrame, admins: DataFrame, buyers: DataFrame):
    ok = decided.filter(F.col("status") == "applied")
    new_id = F.concat(F.lit("signup:"), F.col("request_id"))
    signups = ok.filter(F.col("action") == "signup")
    deletes = ok.filter(F.col("action") == "delete").select(F.col("user_id").alias("gone"))
    bans = ok.filter(F.col("action") == "set_banned").select(
        F.col("user_id").alias("ban_id"), F.coalesce("banned", F.lit(False)).alias("ban")
    )
    users2 = (
        users.join(deletes, users["id"] == deletes["gone"], "left_anti")
        .join(bans, F.col("id") == F.col("ban_id"), "left")
        .select(
            "id", "email",
            F.when(F.col("ban_id").isNull(), F.col("banned_until")).when(F.col("ban"), F.lit(BANNED_FOREVER)).cast("timestamp").alias("banned_until"),
            "created_at", "raw_user_meta_data",
        )
        .unionByName(
            signups.select(
                new_id.alias("id"), F.col("email_t").alias("email"), F.lit(None).cast("timestamp").alias("banned_until"),
                F.col("ts").alias("created_at"),
                F.create_map(F.lit("username"), F.col("name_t"), F.lit("contact_number"), F.col("contact_t")).alias("raw_user_meta_data"),
            )
        )
    )
    demoted = ok.filter(F.col("action") == "demote").select(F.col("user_id").alias("d_id"))
    admins2 = (
        admins.join(deletes, admins["id"] == deletes["gone"], "left_anti")
        .join(demoted, (F.col("id") == F.col("d_id")) & (F.col("role") == ADMIN), "left_anti")
        .unionByName(ok.filter(F.col("action") == "promote").select(
            F.col("promoted_id").alias("id"), F.lit(ADMIN).alias("role"), F.col("ts").alias("created_at")))
    )
    renames = ok.filter(F.col("action") == "update_profile").select(
        F.col("user_id").alias("r_id"), F.col("name_t").alias("r_name"), F.col("contact_t").alias("r_contact")
    )
    buyers2 = (
        buyers.join(deletes, buyers["id"] == deletes["gone"], "left_anti")
        .join(renames, F.col("id") == F.col("r_id"), "left")
        .select(
            "id", F.coalesce("r_name", "username").alias("username"),
            F.when(F.col("r_id").isNotNull(), F.col("r_contact")).otherwise(F.col("contact_number")).alias("contact_number"),
            "email", "created_at",
        )
        .unionByName(signups.select(new_id.alias("id"), F.col("name_t").alias("username"),
                                    F.col("contact_t").alias("contact_number"), F.col("email_t").alias("email"),
                                    F.col("ts").alias("created_at")))
    )
    return users2, admins2, buyers2


def _named_accounts(pending: DataFrame, users: DataFrame, buyers: DataFrame) -> DataFrame:
    """``named_id`` of every account that the requests name by id, email or username."""
    by_email = users.join(pending.select("email_key"), F.lower("email") == F.col("email_key"), "left_semi").select("id")
    by_name = buyers.join(pending.select("name_key"), F.lower("username") == F.col("name_key"), "left_semi").select("id")
    return pending.select("user_id").union(by_email).union(by_name).distinct().toDF("named_id")


def account_requests_apply(
    account_requests: DataFrame, users: DataFrame, admins: DataFrame, buyers: DataFrame, max_rounds: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """A mixed account log applied in ``seq`` order: ``(outcomes, users, admins, buyers)``.

    Each request touches entities: a user id, a lower-cased username, a
    lower-cased email (a promotion also touches the user holding its email;
    a rename or deletion also touches every name its user might hold). A
    request is decided once no earlier undecided request shares an entity,
    so the requests of one round touch disjoint entities and are decided
    against the current tables together. Requests for a name that its holder is
    sure to keep until then are rejected at once, so many requests for one name
    take a few rounds, not one each. A sign-up creates the user
    ``signup:<request_id>`` with its buyer profile. Rounds work on the accounts
    that the log names; all others join the result at the end.
    """
    keep = RoundStore(account_requests.sparkSession, "account-log").keep
    staged = keep(_staged_account_requests(account_requests, admins), "staged")
    outcomes = [staged.filter(F.col("static").isNotNull()).select(
        "request_id", "action", F.lit("rejected").alias("status"), F.col("static").alias("reason")
    )]
    pending = staged.filter(F.col("static").isNull())
    named = keep(_named_accounts(pending, users, buyers), "named")
    others = [t.join(named, t["id"] == named["named_id"], "left_anti") for t in (users, admins, buyers)]
    users, admins, buyers = [
        keep(t.join(named, t["id"] == named["named_id"], "left_semi"), name)
        for t, name in ((users, "users"), (admins, "admins"), (buyers, "buyers"))
    ]
    rounds = 0
    while pending.limit(1).count() > 0:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"account requests undecided after {max_rounds} rounds")
        ents = _entities(pending, users, buyers)
        first = ents.groupBy("entity").agg(F.min("seq").alias("first_seq"))
        blocked = ents.join(first, "entity").filter(F.col("first_seq") < F.col("seq")).select("request_id").distinct()
        ready = pending.join(blocked, "request_id", "left_anti")
        decided = keep(_decide_ready(ready, users, admins, buyers), "decided")
        changed = {r.action for r in decided.filter(F.col("status") == "applied").select("action").distinct().collect()}
        new_users, new_admins, new_buyers = _apply_effects(decided, users, admins, buyers)
        if changed & {"signup", "set_banned", "delete"}:
            users = keep(new_users, "users")
        if changed & {"promote", "demote", "delete"}:
            admins = keep(new_admins, "admins")
        if changed & {"signup", "update_profile", "delete"}:
            buyers = keep(new_buyers, "buyers")
        outcomes.append(decided.select("request_id", "action", "status", "reason"))
        pending = keep(pending.join(decided.select("request_id"), "request_id", "left_anti"), "pending")
    outcomes = reduce(DataFrame.unionByName, outcomes)
    return outcomes, *[rest.unionByName(t) for rest, t in zip(others, (users, admins, buyers), strict=True)]
