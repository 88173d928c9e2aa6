"""Category and date filters shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tindahan.functions.dates import in_day_range
from tindahan.functions.text import category_matches


def filter_category(df: DataFrame, category: str | None = "all", column: str = "category") -> DataFrame:
    """Rows whose category equals the choice, ignoring case and edge white space.

    A null category counts as ''. The choice 'all' keeps every row.
    """
    return df.filter(category_matches(F.col(column), category))


def filter_date_range(df: DataFrame, column: str, start=None, end=None, tz: str = "UTC") -> DataFrame:
    """Rows whose instant lies within the optional inclusive local days in ``tz``."""
    return df.filter(in_day_range(F.col(column), start, end, tz))
