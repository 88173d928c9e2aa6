"""Spark jobs for a handmade-goods shop: stock, sales reports, carts, checkout,
refunds, catalog upkeep, data-quality audits, accounts and a change-feed stream.

Every job is a plain function from DataFrames to DataFrames; the runnable
entry points that read a folder of Parquet tables live in ``tindahan.plans``.
"""

__all__ = ["schemas", "session"]
