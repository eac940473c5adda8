"""Running totals and previous rows over sequences too long for one task.

A window sends each of its partitions to one task. Here the rows are first cut into slices of about
equal size along (group, order), so a large group simply covers several slices. Windows then run
within a slice, and what a slice needs from its neighbours is at most two rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from creditloom.functions.searching import count_below
from creditloom.session import get_shuffle_partitions
from creditloom.sources.scratch import checkpoint

_PARTITION_KEYS = ["_slice", "_group"]
_SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class OrderedRows:
    """Rows in slices. Make one with ``in_order``, chain the steps, and finish with ``rows()``."""

    sliced: DataFrame
    order: Sequence[str]
    slices: int
    border_groups: Column
    gathered: bool = False

    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(*_PARTITION_KEYS)

    def with_column(self, name: str, value: Column) -> "OrderedRows":
        """Add a column that is computed from the row alone."""
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def with_running_totals(self, *amounts: str) -> "OrderedRows":
        """For each non-null column ``x``, add ``running_x`` and ``total_x``.

        The first sums the group up to and including the row, the second sums the whole group.
        """
        slices = Window.partitionBy("_group")
        earlier = slices.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        # Only the groups at a slice's borders can reach into another: two rows per slice at most.
        at_borders = (get(self.border_groups, col("_slice") - back) for back in (0, 1))
        spanning = (
            self.sliced.filter(col("_group").isin(*at_borders))
            .groupBy(_PARTITION_KEYS)
            .agg(*(F.sum(name).alias(name) for name in amounts))
            .select(
                *_PARTITION_KEYS,
                struct(*(F.sum(x).over(earlier).alias(x) for x in amounts)).alias(
                    "_before"
                ),
                struct(*(F.sum(x).over(slices).alias(x) for x in amounts)).alias(
                    "_whole"
                ),
                count("*").over(slices).alias("_slices"),
            )
            .filter("_slices > 1")
        )
        so_far = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        whole = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {}
        for name in amounts:
            totals[f"running_{name}"] = F.sum(name).over(so_far) + zeroifnull(
                f"_before.{name}"
            )
            totals[f"total_{name}"] = coalesce(
                f"_whole.{name}", F.sum(name).over(whole)
            )
        return self._with_windows(totals, spanning)

    def with_previous(self, *columns: str) -> "OrderedRows":
        """Add the struct ``previous``: these columns of the group's row before, if any."""
        values = struct(*columns)
        last_row = F.max(struct("_group", *self.order, values.alias("values")))
        # One row per slice, addressed to the next slice that has rows.
        following = Window.orderBy("_slice")
        handed_on = (
            self.sliced.groupBy("_slice")
            .agg(last_row.alias("last"))
            .select(
                lead("_slice").over(following).alias("_slice"),
                "last._group",
                col("last.values").alias("_handed_on"),
            )
        )
        previous = coalesce(lag(values).over(self._window()), "_handed_on")
        return self._with_windows({"previous": previous}, handed_on)

    def _with_windows(
        self, columns: dict[str, Column], borders: DataFrame
    ) -> "OrderedRows":
        """Add window columns that may refer to ``borders``, which has up to two rows per slice."""
        # Placed by number, every slice gets a task of its own; hashed, some would share one.
        rows = (
            self.sliced
            if self.gathered
            else self.sliced.repartitionById(self.slices, "_slice")
        )
        extended = rows.join(broadcast(borders), _PARTITION_KEYS, "left").withColumns(
            columns
        )
        return replace(
            self, sliced=extended.select(*rows.columns, *columns), gathered=True
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(_PARTITION_KEYS).orderBy(*self.order)


def sample_range_boundaries(rows: DataFrame, key: Column, slices: int) -> Column:
    """A constant, sorted array of fewer than ``slices`` keys that cut ``rows`` into even slices.

    The keys come from a sample. Being a constant, they are the same for every task and retry.
    """
    keys = rows.select(key.alias("key"))
    share = min(1.0, _SAMPLES_PER_SLICE * slices / max(keys.count(), 1))
    sample = keys.sample(share, seed=0).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    step = floor(size("keys") / slices) + 1
    picked = array_distinct(F.filter("keys", lambda _, place: (place + 1) % step == 0))
    (as_json,) = sample.select(to_json(picked)).first()
    return sort_array(from_json(lit(as_json), sample.schema["keys"].dataType))


def order_rows(
    rows: DataFrame, order: Sequence[str], group: Sequence[str] = ()
) -> OrderedRows:
    """Arrange each group's rows by the ``order`` columns, ascending, which must not tie.

    Null is a group of its own, and without ``group`` all rows form one sequence. The rows are
    computed once, find their slice among constant borders, and are shuffled once.
    """
    rows = checkpoint(rows.withColumn("_group", struct(*group) if group else lit(0)))
    slices = get_shuffle_partitions(rows.sparkSession)
    key = struct("_group", *order)
    borders = sample_range_boundaries(rows, key, slices)
    sliced = rows.withColumn("_slice", count_below(borders, key, slices))
    return OrderedRows(sliced, order, slices, borders["_group"])
