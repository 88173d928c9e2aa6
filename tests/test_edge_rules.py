"""Rules at their edges."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tindahan import schemas
from tindahan.operators import accounts, catalog
from tindahan.sources import export


def test_price_is_rounded_once(spark):
    texts = ["1.0049999999999999", "1.005", " 2.5", "0.004"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(catalog.parse_price(F.col("t"))).collect()
    assert [r[0] for r in got] == [decimal.Decimal("1.00"), decimal.Decimal("1.01"), decimal.Decimal("2.50"), None]


def test_signup_names_the_first_failing_rule(spark):
    """Made-up accounts: the name goes to the first sign-up, the second also has a registered email."""
    at = dt.datetime(2026, 6, 1)

    def table(schema, *rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    both = {"action": "signup", "ts": at, "username": "Ana", "contact_number": "09171234567"}
    requests = table(
        schemas.TABLES["account_requests"],
        both | {"request_id": "a", "seq": 1, "email": "new@x.ph"},
        both | {"request_id": "b", "seq": 2, "email": "old@x.ph"},
        both | {"request_id": "c", "seq": 3, "email": "old@x.ph", "username": "Ben"},
    )
    users = table(schemas.TABLES["shop_users"], {"id": "u", "email": "OLD@x.ph", "created_at": at})
    got = accounts.signup_validate(requests, table(schemas.TABLES["buyers"]), users).collect()
    assert {r.request_id: r.reason for r in got} == {"a": None, "b": "username_taken", "c": "email_taken"}


def test_sheets_keep_odd_text(spark, scratch):
    rows = [(i, t) for i, t in enumerate(["Moss\t", "  wide  ", 'say "hi"', "back\\slash\\", "two\nlines", "a,b", "", None, '\\"', "end\\"])]
    df = spark.createDataFrame(rows, "id int, title string")
    export.csv_writer(df).csv(f"{scratch}/sheet")
    assert sorted(map(tuple, export.read_sheet(spark, f"{scratch}/sheet", df.schema).collect())) == rows
