"""Window computations that remain parallel when keys are skewed.

A standard window shuffles all rows for a key to one task. Here, each series is split into slices
and windows are evaluated per slice. Only a few rows per slice go through a per-key window to
propagate values across slice boundaries. The results match those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from quotemill.functions.clock import CYCLE, HOUR, to_micros
from quotemill.operators.joins import join_lookup
from quotemill.session import get_shuffle_partitions

# Output column -> (aggregate function, SQL expression to aggregate).
Aggregates = Mapping[str, tuple[Literal["sum", "min", "max"], str]]

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and ordered by `position`, a non-null BIGINT expression.

    A slice covers `slice_width` consecutive positions. Results retain the `position` and `slice`
    columns so that downstream per-slice aggregations need no extra shuffle.
    """

    keys: Sequence[str]
    position: str
    slice_width: int

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time_col: str, slice_span: timedelta = HOUR
    ) -> "Series":
        """Create a series ordered by the timestamp column `time_col`."""
        return cls(keys, f"unix_micros({time_col})", to_micros(slice_span))

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `position` and `slice` (the start position of the row's slice)."""
        start = f"({self.position}) - pmod({self.position}, {self.slice_width})"
        return df.withColumns(
            {"position": F.expr(self.position), "slice": F.expr(start)}
        )

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition the output of `sliced` by slice and key, before window inputs widen the rows.

        `position` is recomputed rather than shuffled. An explicit partition count prevents
        size-based coalescing, which would give each task more narrow rows to sort. Repartitioning
        is skipped for floating-point keys, as the window normalizes them and would shuffle again.
        """
        if any(
            dtype in ("float", "double") for _, dtype in df.select(*self.keys).dtypes
        ):
            return df
        shuffled_df = df.repartition(
            get_shuffle_partitions(df.sparkSession), "slice", *self.keys
        )
        return shuffled_df.withColumn("position", F.expr(self.position))

    def within_slice(self) -> WindowSpec:
        """Return the per-slice window for the output of `sliced`.

        The numeric `slice` column comes first because it is the fastest to sort.
        """
        return Window.partitionBy("slice", *self.keys).orderBy("position")

    def running(
        self, df: DataFrame, aggregates: Aggregates, strictly_before: bool = False
    ) -> DataFrame:
        """Add cumulative aggregates per key, excluding the current position if `strictly_before`.

        Each slice starts with a seed row that has a null position and aggregates all prior slices.
        `df` is read twice, so it should come from a shuffle or a table.
        """
        input_cols = {name: F.expr(expr) for name, (_, expr) in aggregates.items()}
        agg_cols = {
            name: F.expr(f"{agg_fn}({name})")
            for name, (agg_fn, _) in aggregates.items()
        }
        values_df = self.sliced(df).withColumns(input_cols)

        seed_window = Window.partitionBy(*self.keys).orderBy("slice")
        seed_window = seed_window.rowsBetween(Window.unboundedPreceding, -1)
        seeds_df = (
            values_df.groupBy(*self.keys, "slice")
            .agg(*(agg.alias(name) for name, agg in agg_cols.items()))
            .withColumns(
                {name: agg.over(seed_window) for name, agg in agg_cols.items()}
            )
        )
        frame_end = -1 if strictly_before else Window.currentRow
        running_window = self.within_slice().rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        return (
            values_df.unionByName(seeds_df, allowMissingColumns=True)
            .withColumns(
                {name: agg.over(running_window) for name, agg in agg_cols.items()}
            )
            .filter("position IS NOT NULL")
        )

    def neighbours(
        self,
        df: DataFrame,
        reach: int,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add window `columns` that read at most `reach` preceding and following rows.

        `then_by` must break any ties in position. Interior rows use a per-slice window. Rows near
        a slice boundary use a per-key window over only the boundary rows.
        """
        slice_window = self.within_slice().orderBy("position", *then_by)
        row_number = F.row_number().over(slice_window)
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = self.sliced(df).withColumn(
            "depth", least(row_number - 1, count("*").over(full_window) - row_number)
        )
        interior_df = ranked_df.withColumns(columns(slice_window)).filter(
            f"depth >= {reach}"
        )
        boundary_df = (
            ranked_df.filter(f"depth < {2 * reach}")
            .withColumns(
                columns(Window.partitionBy(*self.keys).orderBy("position", *then_by))
            )
            .filter(f"depth < {reach}")
        )
        return interior_df.unionByName(boundary_df).drop("depth")

    def trailing(self, df: DataFrame, aggregates: Aggregates) -> DataFrame:
        """Add rolling aggregates over the last `slice_width` positions, including the current one.

        Each frame consists of a prefix of the current slice and a suffix of the previous slice.
        Both are running aggregates, so the cost per row is constant, whereas a sliding frame
        would be fully re-aggregated for every row.
        """
        width = self.slice_width
        replicated_df = (
            self.sliced(df)
            .withColumn("carried", F.expr("explode(array(false, true))"))
            .withColumn("slice", F.expr(f"IF(carried, slice + {width}, slice)"))
            .transform(self.shuffled)
            .withColumn("phase", F.expr(f"pmod(position, {width})"))
        )
        phase_window = f"PARTITION BY {', '.join(['slice', *self.keys])} ORDER BY phase"
        tail_window = (
            f"{phase_window} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        # A carried-over row is needed only if the slice has an original row at a smaller offset.
        head_cols = {"needed": F.expr(f"max(NOT carried) OVER ({phase_window})")}
        tail_cols, combined_cols = {}, {}
        for name, (agg_fn, expr) in aggregates.items():
            head, tail = f"{name}_head", f"{name}_tail"
            head_cols[head] = F.expr(
                f"{agg_fn}(IF(carried, NULL, {expr})) OVER ({phase_window})"
            )
            tail_cols[tail] = F.expr(
                f"{agg_fn}(IF(carried, {expr}, NULL)) OVER ({tail_window})"
            )
            combined_cols[name] = F.expr(_COMBINE_TEMPLATES[agg_fn].format(head, tail))
        return (
            replicated_df.withColumns(head_cols)
            .filter("needed")
            .withColumns(tail_cols)
            .filter("NOT carried")
            .withColumns(combined_cols)
            .drop("carried", "phase", *head_cols, *tail_cols)
        )


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Aggregates,
    ahead: bool = False,
) -> DataFrame:
    """Add `aggregates` to each probe row over same-key events at or before its `time_col`.

    If `ahead` is true, aggregate events strictly after it instead. Probes and events are never
    joined pairwise, and both are first reduced to distinct timestamps per key so that duplicates
    cannot skew a slice. Probes with no matching events or a null key get nulls. `probes_df` is
    read twice.
    """
    input_exprs = (f"{expr} AS {name}" for name, (_, expr) in aggregates.items())
    agg_specs = {name: (agg_fn, name) for name, (agg_fn, _) in aggregates.items()}
    timeline_df = (
        events_df.selectExpr(*keys, time_col, "false AS probed", *input_exprs)
        .unionByName(
            probes_df.selectExpr(*keys, time_col, "true AS probed"),
            allowMissingColumns=True,
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in [*keys, time_col]))
        .groupBy(*keys, time_col, "probed")
        .agg(
            *(
                F.expr(f"{agg_fn}({name}) AS {name}")
                for agg_fn, name in agg_specs.values()
            )
        )
    )
    series = Series(
        keys, f"{'-' if ahead else ''}unix_micros({time_col})", to_micros(CYCLE)
    )
    lookup_df = series.running(timeline_df, agg_specs, strictly_before=ahead).filter(
        "probed"
    )
    return join_lookup(
        probes_df,
        lookup_df.select(*keys, time_col, *aggregates),
        [*keys, time_col],
        "left",
    )
