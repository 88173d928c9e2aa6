"""Plain-Python serial models: apply requests one at a time, the obvious way.

They read the whole tables with pyarrow and serve as brute-force references
for the Spark jobs, which never loop over requests.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq

MONEY_MAX = Decimal("99999999.99")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def once_by(rows, key):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def available(tables_dir: str) -> tuple[dict, dict]:
    units: dict = {}
    for o in load(tables_dir, "shop_orders"):
        for it in o["items"] or []:
            if not it["refunded"]:
                units[it["id"]] = units.get(it["id"], 0) + (it["quantity"] or 0)
    products = {p["id"]: p for p in load(tables_dir, "products")}
    return {pid: max(0, p["stock"] - units.get(pid, 0)) for pid, p in products.items()}, products


def own_error(items, avail, products):
    if not items:
        return "empty_cart"
    total = Decimal(0)
    for it in items:
        q, pid = it["quantity"], it["id"]
        if q is None or q <= 0:
            return "invalid_quantity"
        if pid is None or pid not in avail:
            return "unknown_product"
        if q > avail[pid]:
            return "insufficient_stock"
        total += products[pid]["price"] * q
        if total > MONEY_MAX:
            return "total_overflow"
    ids = [it["id"] for it in items]
    if len(set(ids)) < len(ids):
        return "duplicate_product"
    return None


def serial_checkout(tables_dir: str) -> dict:
    avail, products = available(tables_dir)
    reqs = once_by([r for r in load(tables_dir, "shop_requests") if r["action"] == "checkout"], "request_id")
    left = dict(avail)
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        err = own_error(r["items"], avail, products)
        if err is None and any(it["quantity"] > left[it["id"]] for it in r["items"]):
            err = "insufficient_stock"
        if err is None:
            for it in r["items"]:
                left[it["id"]] -= it["quantity"]
        out[r["request_id"]] = ("applied" if err is None else "rejected", err)
    return out


def serial_refunds(tables_dir: str, actions=("refund", "cancel")) -> tuple[dict, dict, dict]:
    orders = {o["order_id"]: o for o in load(tables_dir, "shop_orders")}
    items = {k: [dict(it) for it in (o["items"] or [])] if o["items"] is not None else None for k, o in orders.items()}
    log = {r["sale_id"]: dict(r) for r in load(tables_dir, "sales_log")}
    admins = {a["id"] for a in load(tables_dir, "admins")}
    reqs = once_by([r for r in load(tables_dir, "shop_requests") if r["action"] in actions], "request_id")
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        oid = r["transaction_id"]
        if r["actor_id"] is None or r["actor_id"] not in admins:
            out[r["request_id"]] = ("rejected", "not_authorized")
            continue
        if oid not in items or items[oid] is None:
            out[r["request_id"]] = ("rejected", "order_not_found")
            continue
        its = items[oid]
        if r["action"] == "refund":
            if not its:
                out[r["request_id"]] = ("rejected", "empty_order")
                continue
            hit = [it for it in its if it["id"] == r["product_id"] and not it["refunded"]]
            if not hit:
                out[r["request_id"]] = ("noop", None)
                continue
            for it in hit:
                it["refunded"] = True
            for row in log.values():
                if row["transaction_id"] == oid and row["product_id"] == r["product_id"] and not row["refunded"]:
                    row["refunded"], row["refunded_at"] = True, r["ts"]
            out[r["request_id"]] = ("applied", None)
        else:
            hit = [it for it in its if not it["refunded"]]
            if not hit:
                out[r["request_id"]] = ("rejected", "already_cancelled")
                continue
            for it in hit:
                it["refunded"] = True
            for row in log.values():
                if row["transaction_id"] == oid and not row["refunded"]:
                    row["refunded"], row["refunded_at"] = True, r["ts"]
            out[r["request_id"]] = ("applied", None)
    return out, items, log


_EDGE = "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]+"


def js_trim(s):
    """Trim as a browser does: white space, Unicode spaces and BOM at both ends."""
    import re

    return re.sub(f"^{_EDGE}|{_EDGE}$", "", s)


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def digits(s) -> int:
    return sum(1 for ch in (s or "") if "0" <= ch <= "9")


def serial_profile_updates(tables_dir: str) -> tuple[dict, dict]:
    buyers = {b["id"]: dict(b) for b in load(tables_dir, "buyers")}
    reqs = [r for r in load(tables_dir, "account_requests") if r["action"] == "update_profile"]
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        uid = r["user_id"]
        name = js_trim(r["username"] or "")
        contact = js_trim(r["contact_number"]) if r["contact_number"] is not None else None
        if r["actor_id"] is None or uid is None or r["actor_id"] != uid:
            out[r["request_id"]] = ("rejected", "not_authorized")
        elif uid not in buyers:
            out[r["request_id"]] = ("rejected", "no_profile")
        elif utf16_len(name) < 3:
            out[r["request_id"]] = ("rejected", "short_username")
        elif digits(contact) < 7:
            out[r["request_id"]] = ("rejected", "invalid_contact")
        elif name.lower() != (buyers[uid]["username"] or "").lower() and any(
            b["id"] != uid and (b["username"] or "").lower() == name.lower() for b in buyers.values()
        ):
            out[r["request_id"]] = ("rejected", "username_taken")
        else:
            buyers[uid]["username"], buyers[uid]["contact_number"] = name, contact
            out[r["request_id"]] = ("applied", None)
    return out, buyers


def serial_account_log(tables_dir: str) -> dict:
    """Every account request applied one at a time in seq order."""
    from datetime import datetime, timezone

    forever = datetime(9999, 12, 31, tzinfo=timezone.utc)
    users = {u["id"]: dict(u) for u in load(tables_dir, "shop_users")}
    admins = {a["id"]: dict(a) for a in load(tables_dir, "admins")}
    buyers = {b["id"]: dict(b) for b in load(tables_dir, "buyers")}
    mains = {i for i, a in admins.items() if a["role"] == "super_admin"}
    reqs = sorted(once_by(load(tables_dir, "account_requests"), "request_id"), key=lambda r: r["seq"])
    out = {}

    def trim(v):
        return js_trim(v) if v is not None else None

    for r in reqs:
        a, uid, actor = r["action"], r["user_id"], r["actor_id"]
        name, contact, email = trim(r["username"]), trim(r["contact_number"]), trim(r["email"])
        res = ("applied", None)
        if a == "signup":
            if not email or not name or not contact:
                res = ("rejected", "missing_field")
            elif utf16_len(name) < 3:
                res = ("rejected", "short_username")
            elif digits(contact) < 7:
                res = ("rejected", "invalid_contact")
            elif any((b["username"] or "").lower() == name.lower() for b in buyers.values()):
                res = ("rejected", "username_taken")
            elif any((u["email"] or "").lower() == email.lower() for u in users.values()):
                res = ("rejected", "email_taken")
            else:
                nid = "signup:" + r["request_id"]
                users[nid] = {"id": nid, "email": email, "banned_until": None}
                buyers[nid] = {"id": nid, "username": name, "contact_number": contact, "email": email}
        elif a == "update_profile":
            name = name or ""
            if actor is None or uid is None or actor != uid:
                res = ("rejected", "not_authorized")
            elif uid not in buyers:
                res = ("rejected", "no_profile")
            elif utf16_len(name) < 3:
                res = ("rejected", "short_username")
            elif digits(contact) < 7:
                res = ("rejected", "invalid_contact")
            elif name.lower() != (buyers[uid]["username"] or "").lower() and any(
                b["id"] != uid and (b["username"] or "").lower() == name.lower() for b in buyers.values()
            ):
                res = ("rejected", "username_taken")
            else:
                buyers[uid]["username"], buyers[uid]["contact_number"] = name, contact
        elif a in ("promote", "demote", "set_banned", "delete"):
            if actor not in mains:
                res = ("rejected", "not_authorized")
            elif a == "promote":
                found = sorted(i for i, u in users.items() if (u["email"] or "").lower() == (email or "").lower()) if email else []
                if not found:
                    res = ("rejected", "user_not_found")
                elif found[0] in admins:
                    res = ("rejected", "already_admin")
                else:
                    admins[found[0]] = {"id": found[0], "role": "admin"}
            elif a == "demote":
                if uid in admins and admins[uid]["role"] == "admin":
                    del admins[uid]
                else:
                    res = ("noop", None)
            elif uid is not None and uid == actor:
                res = ("rejected", "self")
            elif uid in mains:
                res = ("rejected", "main_admin")
            elif uid not in users:
                res = ("noop", None)
            elif a == "set_banned":
                users[uid]["banned_until"] = forever if r["banned"] else None
            else:
                users.pop(uid)
                admins.pop(uid, None)
                buyers.pop(uid, None)
        else:
            res = ("rejected", "unknown_action")
        out[r["request_id"]] = res
    return out
