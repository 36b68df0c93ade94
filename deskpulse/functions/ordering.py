"""The total order of change-log rows and related helpers.

Change rows of one ticket and field are ordered by ``updated``, then
``value``, then ``user_id``, nulls first. Exact repeats stay; since they are
equal in every ordering column, any order among them gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKET_KEY = ("source_relation", "ticket_id")
CHANGE_ORDER = ("updated", "value", "user_id")


def change_order_struct(updated: str = "updated", value: str = "value", user_id: str = "user_id") -> Column:
    """A struct that sorts like the change order.

    A null field sorts before any value inside a struct comparison, which
    gives "nulls first" on value and user id; ``updated`` is never null.
    """
    return F.struct(
        F.col(updated).alias("o_updated"),
        F.col(value).isNotNull().alias("o_has_value"),
        F.col(value).alias("o_value"),
        F.col(user_id).isNotNull().alias("o_has_user"),
        F.col(user_id).alias("o_user"),
    )


def is_true(col: str | Column) -> Column:
    """True only when the flag is true; null counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def is_not_true(col: str | Column) -> Column:
    return ~is_true(col)
