"""Douglas-Peucker simplification of price series of any length, with exact comparisons."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, expr, lit

from quotemill.operators.joins import join_lookup
from quotemill.operators.numbering import with_row_numbers
from quotemill.operators.polylines import (
    LOWER,
    UPPER,
    ExactPolyline,
    select_simplified_points,
)
from quotemill.sources.tables import create_local_dataframe
from quotemill.workspace import materialize, materialize_measured

# Row numbers of two retained points between which the series still needs simplifying.
Segment = tuple[int, int]


@dataclass(frozen=True)
class LineSimplifier:
    """Simplifies series, grouped by `keys`, whose points have a distinct `time` and a `price`.

    Between two retained points, the point with the largest vertical distance from their chord is
    retained if that distance exceeds `tolerance` times the series' first price. Ties go to the
    earliest point.

    A series of up to `max_points` is simplified in a single task. Longer series are divided into
    slices of half that size. For each segment of a long series, a task receives the two boundary
    slices and only the convex hull vertices of the interior slices, which include their farthest
    point. The task resolves all splits in the boundary slices and defers the two segments on either
    side of any other split to the next pass. If the hull vertices exceed both `max_points` and four
    per slice, each slice is reduced to its farthest point and the task makes one split among those.
    """

    keys: Sequence[str]
    tolerance: Fraction
    max_points: int = 1_000_000

    def simplify(self, points: DataFrame) -> DataFrame:
        """Return the points retained by the simplification."""
        points = points.select(*self.keys, "time", "price")
        points, n_points = materialize_measured(points, "points", count("*"))
        series_stats = points.groupBy(*self.keys).agg(
            expr(f"count(*) > {self.max_points} AS is_long"),
            expr("min_by(price, time) AS base"),
        )
        long_series = series_stats.filter("is_long").drop("is_long")
        if n_points <= self.max_points or long_series.isEmpty():
            return self._thin_whole(points)
        joined = join_lookup(points, long_series, self.keys, "left")
        simplified_long = self._thin_in_passes(
            joined.filter("base IS NOT NULL")
        ).select(*points.columns)
        return self._thin_whole(joined.filter("base IS NULL")).union(
            simplified_long.distinct()
        )

    @property
    def _slice_size(self) -> int:
        return max(1, self.max_points // 2)

    def _thin_whole(self, points: DataFrame) -> DataFrame:
        defaults = {"base": col("price"), "place": lit(0), "stops": lit(False)}
        return self._thin(points.withColumns(defaults), self.keys).select(
            *self.keys, "time", "price"
        )

    def _thin_in_passes(self, points: DataFrame) -> DataFrame:
        """Simplify long series iteratively, collecting only segment bounds (a few per slice)."""
        ordered = points.withColumn("all", lit(0)).orderBy(*self.keys, "time")
        numbered = with_row_numbers(ordered, {"place": "all"}).drop("all")
        sliced = numbered.withColumn("slice", expr(f"place DIV {self._slice_size}"))
        sliced = materialize(sliced, "slices")
        vertices = sliced.groupBy("slice", *self.keys).applyInArrow(
            _find_hull_vertices, sliced.schema
        )
        vertices = materialize(vertices, "hulls")
        bounds = vertices.groupBy(*self.keys).agg(F.min("place"), F.max("place"))
        roots = {tuple(row[-2:]) for row in bounds.collect()}

        children, passes, speculative = {}, [], set()
        while required := _find_reachable_segments(roots, children) - children.keys():
            segments = (
                required
                | _find_reachable_segments(speculative, children) - children.keys()
            )
            passes.append(
                materialize(self._one_pass(sliced, vertices, segments), "cuts")
            )
            children |= dict.fromkeys(segments, ()) | _find_unfinished_segments(
                passes[-1]
            )
            speculative.update(
                *(self._guesses(segment, children[segment]) for segment in required)
            )
        reachable = _create_segments_df(
            sliced, _find_reachable_segments(roots, children)
        )
        return reduce(DataFrame.union, passes).join(reachable, ["first", "last"])

    def _guesses(
        self, segment: Segment, children: Sequence[Segment]
    ) -> Iterator[Segment]:
        """Yield speculative subsegments when `segment` shrinks from one end, one slice at a time.

        A zigzag would otherwise take one pass per slice. From any starting point its splits soon
        converge to the true ones, so all slices are started in parallel. A speculative result is
        used only if its segment is reachable through true splits.
        """
        size = self._slice_size
        for first, last in children:
            starts = range((first // size + 1) * size, last - size, size)
            slices_trimmed = (
                first // size - segment[0] // size,
                segment[1] // size - last // size,
            )
            if slices_trimmed == (1, 0):
                yield from ((start, last) for start in starts)
            elif slices_trimmed == (0, 1):
                yield from ((first, start + size - 1) for start in starts)

    def _one_pass(
        self, sliced: DataFrame, vertices: DataFrame, pending: set[Segment]
    ) -> DataFrame:
        first_slice, last_slice = (
            f"{bound} DIV {self._slice_size}" for bound in ("first", "last")
        )
        segments = _create_segments_df(sliced, pending)
        segments = segments.withColumn(
            "slice", expr(f"explode(sequence({first_slice}, {last_slice}))")
        )
        segments = segments.withColumn(
            "stops", expr(f"slice NOT IN ({first_slice}, {last_slice})")
        )
        boundary = join_lookup(sliced, segments.filter("NOT stops"), ["slice"])
        interior = vertices.join(segments.filter("stops"), "slice")
        candidates = boundary.unionByName(interior).filter(
            "place BETWEEN first AND last"
        )
        if oversized := self._crowded(interior):
            candidates = _prune_oversized_segments(
                candidates, sliced, _create_segments_df(sliced, oversized)
            )
        return self._thin(candidates, ["first", "last", *self.keys])

    def _crowded(self, vertices: DataFrame) -> set[Segment]:
        """Return the segments with too many hull `vertices` for a single task."""
        max_vertices = (
            f"greatest({self.max_points}, 4 * (last - first) DIV {self._slice_size})"
        )
        vertex_counts = vertices.groupBy("first", "last").count()
        return {
            row[:2] for row in vertex_counts.filter(f"count > {max_vertices}").collect()
        }

    def _thin(self, points: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        series = points.groupBy(*group_keys).agg(
            expr("min_by(base, time) AS base"),
            expr(
                "sort_array(collect_list(struct(time, price, place, stops))) AS points"
            ),
        )
        template = points.selectExpr(
            *group_keys, "time", "price", "place", "nullif(place, 0) AS open_to"
        )
        return series.mapInArrow(
            partial(_simplify_batches, self.tolerance), template.schema
        )


def _create_segments_df(df: DataFrame, segments: set[Segment]) -> DataFrame:
    return create_local_dataframe(
        df.sparkSession, segments, "first BIGINT, last BIGINT"
    )


def _prune_oversized_segments(
    points: DataFrame, sliced: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Reduce `oversized` segments in `points` to their endpoints and each slice's farthest point."""
    segment_keys = ["first", "last"]
    endpoints = oversized.withColumn("place", explode(array(*segment_keys)))
    chord = expr("sort_array(collect_list(struct(time, price))) AS chord")
    chords = (
        sliced.join(broadcast(endpoints), "place").groupBy(*segment_keys).agg(chord)
    )
    joined = join_lookup(points, chords, segment_keys, "left")
    is_candidate = expr("chord IS NOT NULL AND place NOT IN (first, last)")
    passthrough = joined.filter(~is_candidate).drop("chord")
    by_slice = (
        joined.filter(is_candidate)
        .withColumn("stops", lit(True))
        .groupBy(*segment_keys, "slice")
    )
    return passthrough.unionByName(
        by_slice.applyInArrow(_find_farthest_point, passthrough.schema)
    )


def _find_farthest_point(points: pa.Table) -> pa.Table:
    points = points.sort_by("time")
    start, end = points["chord"][0].as_py()
    axes = (
        np.r_[start[name], points[name].to_numpy(), end[name]]
        for name in ("time", "price")
    )
    return points.drop_columns("chord").take([ExactPolyline(*axes).farthest() - 1])


def _find_unfinished_segments(retained: DataFrame) -> dict[Segment, list[Segment]]:
    children = defaultdict(list)
    unfinished = retained.filter("open_to IS NOT NULL")
    for row in unfinished.select("first", "last", "place", "open_to").collect():
        children[row[:2]].append(row[2:])
    return children


def _find_reachable_segments(
    roots: set[Segment], children: dict[Segment, Sequence[Segment]]
) -> set[Segment]:
    visited, frontier = set(), roots
    while frontier:
        visited |= frontier
        frontier = {
            child for segment in frontier for child in children.get(segment, ())
        } - visited
    return visited


def _find_hull_vertices(points: pa.Table) -> pa.Table:
    points = points.sort_by("time")
    line = ExactPolyline(points["time"].to_numpy(), points["price"].to_numpy())
    vertices = {
        idx for side in (UPPER, LOWER) for idx in line.corners(range(len(points)), side)
    }
    return points.take(sorted(vertices))


def _simplify_batches(
    tolerance: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield retained points; where one starts an unfinished segment, `open_to` is its end row."""
    for batch in batches:
        points = batch["points"].flatten()
        lengths = pc.list_value_length(batch["points"]).to_numpy()
        times, prices, positions, stops = (
            np.asarray(column) for column in points.flatten()
        )
        series_idx = np.repeat(np.arange(len(batch)), lengths)
        base_prices = batch["base"].to_numpy().astype(float)[series_idx]
        keep_mask = select_simplified_points(
            times, prices.astype(float), base_prices, stops, lengths, tolerance
        )

        series_idx = series_idx[keep_mask]
        positions = positions[keep_mask]
        stops = stops[keep_mask]
        next_positions = np.roll(positions, -1)
        is_unfinished = (stops | np.roll(stops, -1)) & (next_positions > positions + 1)
        key_batch = batch.drop_columns(["base", "points"]).take(series_idx)
        columns = [
            times[keep_mask],
            prices[keep_mask],
            positions,
            pa.array(next_positions, mask=~is_unfinished),
        ]
        names = [*key_batch.schema.names, "time", "price", "place", "open_to"]
        yield pa.record_batch([*key_batch.columns, *columns], names)
