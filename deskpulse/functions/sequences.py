"""Look-ups along the ordered rows of a key: what was set last, what comes
next, running totals.

All look-ups of one call share one shuffle and, in each direction, one sort.
A key's rows normally fit one task. Automation can make one ticket hold a
large share of a log, though. ``busy_keys`` finds such keys by counting;
``with_looks`` then cuts their rows into slices (a minute of the log, say),
looks within each slice, and adds what the slices before it hold from one
summary row per slice. The result doesn't depend on which keys are cut.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SLICE = "_sq_slice"
_FIRST_SLICE = -(2**63)  # of rows without a time, which sort before all others


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _before(window: WindowSpec, include: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow if include else -1)


@dataclasses.dataclass(frozen=True)
class LastSet:
    """The value that is not null in the nearest row before this one, or after
    it with ``reverse``. ``include`` looks at the row itself first. Wrap a value
    in a struct to find nulls as well."""

    value: Column
    reverse: bool = False
    include: bool = False

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_before(window, self.include))

    def summary(self, order: Column) -> Column:
        pick = F.min_by if self.reverse else F.max_by
        return pick(self.value, F.when(self.value.isNotNull(), order))

    def across(self, summary: Column, window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(_before(window))

    def joined(self, within: Column, across: Column | None) -> Column:
        return within if across is None else F.coalesce(within, across)


@dataclasses.dataclass(frozen=True)
class TotalBefore:
    """The sum of ``value`` over the rows before this one; 0 if there are none."""

    value: Column
    include: bool = False
    reverse = False

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_before(window, self.include))

    def summary(self, order: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(_before(window))

    def joined(self, within: Column, across: Column | None) -> Column:
        own = F.coalesce(within, F.lit(0))
        return own if across is None else own + F.coalesce(across, F.lit(0))


@dataclasses.dataclass(frozen=True)
class HighestOfAll:
    """The highest ``value`` of all rows of the key."""

    value: Column
    reverse = False

    def within(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(_whole(window))

    def summary(self, order: Column) -> Column:
        return F.max(self.value)

    def across(self, summary: Column, window: WindowSpec) -> Column:
        return F.max(summary).over(_whole(window))

    def joined(self, within: Column, across: Column | None) -> Column:
        return within if across is None else F.greatest(within, across)


Look = LastSet | TotalBefore | HighestOfAll


def busy_keys(rows: DataFrame, keys: Sequence[str], most_rows: int) -> DataFrame:
    """The keys with more than ``most_rows`` rows."""
    return rows.groupBy(*keys).count().filter(F.col("count") > most_rows).select(*keys)


def minute_of(time: str | Column) -> Column:
    """Slice a log by the minute of ``time``."""
    return F.floor(F.unix_seconds(time) / 60)


def with_looks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    looks: Mapping[str, Look],
    busy: DataFrame | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a column per look-up over the rows that share ``keys``, sorted by the
    columns ``order`` (nulls first).

    ``busy`` has some or all of the columns ``keys`` and names those whose rows
    are to be cut by ``slice_by``, a whole number that never falls in ``order``.
    Without ``busy``, each key is one task's work.
    """
    parts = list(keys)
    if busy is not None:
        marked = rows.join(busy.withColumn("_sq_busy", F.lit(True)), busy.columns, "left")
        cut = F.when(F.col("_sq_busy"), F.coalesce(slice_by.cast("bigint"), F.lit(_FIRST_SLICE)))
        rows = marked.withColumn(_SLICE, cut).select(*rows.columns, _SLICE)
        parts.append(_SLICE)

    def window(by: Sequence[str], along: Sequence[str], reverse: bool) -> WindowSpec:
        return Window.partitionBy(*by).orderBy(*[F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in along])

    found = rows.select("*", *[look.within(window(parts, order, look.reverse)).alias(f"_sq_{name}") for name, look in looks.items()])
    if busy is None:
        return found.select(*rows.columns, *[look.joined(F.col(f"_sq_{name}"), None).alias(name) for name, look in looks.items()])
    position = F.struct(*order)
    slices = rows.filter(F.col(_SLICE).isNotNull()).groupBy(*parts).agg(*[look.summary(position).alias(name) for name, look in looks.items()])
    others = slices.select(*parts, *[look.across(F.col(name), window(keys, [_SLICE], look.reverse)).alias(f"_sq_other_{name}") for name, look in looks.items()])
    joined = [look.joined(F.col(f"_sq_{name}"), F.col(f"_sq_other_{name}")).alias(name) for name, look in looks.items()]
    return found.join(others, parts, "left").select(*[c for c in rows.columns if c != _SLICE], *joined)
