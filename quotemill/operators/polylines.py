"""Douglas-Peucker polyline simplification for the points within a single task."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np

# Conservative bound on the relative rounding error of a float64 distance.
_ROUNDING_TOLERANCE = 1e-13
# Only polylines with highly unbalanced splits, such as zigzags, exceed this depth.
_MAX_FAST_PATH_LEVELS = 64
_MIN_HULL_SIZE = 16
_NO_CUT, _TOO_CLOSE = -1, -2
UPPER, LOWER = 1, -1


class ExactPolyline:
    """A polyline that uses exact integer arithmetic and caches convex hulls over aligned ranges.

    The farthest point from any straight line is a hull vertex, so it can be found in
    polylogarithmic time instead of by a linear scan.
    """

    def __init__(self, times: np.ndarray, prices: np.ndarray):
        ratios = [price.as_integer_ratio() for price in prices.tolist()]
        self._scale = max(denominator for _, denominator in ratios)
        self._x = times.tolist()
        self._y = [
            numerator * (self._scale // denominator)
            for numerator, denominator in ratios
        ]
        self._hulls = {}

    def cuts(self, max_error: Fraction, stop_mask: np.ndarray) -> Iterator[int]:
        """Yield the indices of interior points to keep.

        After a split at a point flagged in `stop_mask`, neither side is split further.
        """
        numerator, denominator = (max_error * self._scale).as_integer_ratio()
        stack = [(0, len(self._x) - 1)]
        while stack:
            first, last = stack.pop()
            candidates = self._contenders(first, last)
            split = max(
                candidates,
                key=lambda i: abs(self._height(first, last, i)),
                default=first,
            )
            duration = self._x[last] - self._x[first]
            if (
                abs(self._height(first, last, split)) * denominator
                > numerator * duration
            ):
                yield split
                if not stop_mask[split]:
                    stack += (first, split), (split, last)

    def farthest(self) -> int:
        """Return the index of the interior point farthest from the chord (earliest on ties)."""
        last = len(self._x) - 1
        return max(range(1, last), key=lambda i: abs(self._height(0, last, i)))

    def corners(self, points: Iterable[int], side: int) -> list[int]:
        """Return the upper or lower convex hull vertices of `points`, given in ascending order."""
        hull = []
        for point in points:
            while len(hull) > 1 and side * self._height(hull[-2], point, hull[-1]) <= 0:
                hull.pop()
            hull.append(point)
        return hull

    def _height(self, first: int, last: int, i: int) -> int:
        """Return the signed vertical distance from the chord to point `i`, scaled by duration."""
        x, y = self._x, self._y
        return (y[i] - y[first]) * (x[last] - x[first]) - (y[last] - y[first]) * (
            x[i] - x[first]
        )

    def _contenders(self, first: int, last: int) -> Iterator[int]:
        """Yield candidate split indices in order, always including the earliest farthest point."""
        start = first + 1
        while start < last:
            size = min(start & -start, 1 << (last - start).bit_length() - 1)
            if size < _MIN_HULL_SIZE:
                yield from range(start, start + size)
            else:
                hulls = (
                    (self._hull(start, size, side), side) for side in (UPPER, LOWER)
                )
                yield from sorted(
                    self._peak(first, last, *hull_args) for hull_args in hulls
                )
            start += size

    def _peak(self, first: int, last: int, hull: list[int], side: int) -> int:
        def is_non_increasing(i: int) -> bool:
            height, next_height = (
                self._height(first, last, point) for point in hull[i : i + 2]
            )
            return side * next_height <= side * height

        return hull[bisect_left(range(len(hull) - 1), True, key=is_non_increasing)]

    def _hull(self, start: int, size: int, side: int) -> list[int]:
        if size < _MIN_HULL_SIZE:
            return list(range(start, start + size))
        if (start, size, side) not in self._hulls:
            left, right = (
                self._hull(i, size // 2, side) for i in (start, start + size // 2)
            )
            self._hulls[start, size, side] = self.corners(left + right, side)
        return self._hulls[start, size, side]


def select_simplified_points(
    times: np.ndarray,
    prices: np.ndarray,
    bases: np.ndarray,
    stop_mask: np.ndarray,
    lengths: np.ndarray,
    tolerance: Fraction,
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated polylines of the given `lengths`.

    A point's maximum error is `tolerance` times its value in `bases`. All polylines are split
    level by level using vectorized floating-point arithmetic. Ties, numerically ambiguous splits
    and segments that exceed the depth limit fall back to `ExactPolyline`.
    """
    last = np.cumsum(lengths) - 1
    first = last - lengths + 1
    keep_mask = np.zeros(len(times), bool)
    ambiguous_segments = []
    keep_mask[first] = keep_mask[last] = True
    for _ in range(_MAX_FAST_PATH_LEVELS):
        can_split = (last - first > 1) & ~stop_mask[first] & ~stop_mask[last]
        first, last = first[can_split], last[can_split]
        if not len(first):
            break
        split = _find_split_points(
            times, prices, bases[first] * float(tolerance), first, last
        )
        ambiguous_segments += zip(first[split == _TOO_CLOSE], last[split == _TOO_CLOSE])
        first, split, last = first[split >= 0], split[split >= 0], last[split >= 0]
        keep_mask[split] = True
        first = np.append(first, split)
        last = np.append(split, last)

    for start, end in [*ambiguous_segments, *zip(first, last)]:
        if not stop_mask[start] and not stop_mask[end]:
            span = slice(start, end + 1)
            line = ExactPolyline(times[span], prices[span])
            max_error = Fraction(bases[start]) * tolerance
            keep_mask[span][list(line.cuts(max_error, stop_mask[span]))] = True
    return keep_mask


def _find_split_points(
    times: np.ndarray,
    prices: np.ndarray,
    max_errors: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Return each segment's split index, `_NO_CUT` if none, or `_TOO_CLOSE` if ambiguous.

    Distances are scaled by the segment duration to avoid division.
    """
    sizes = last - first - 1
    offsets = np.cumsum(sizes) - sizes
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    origin = first[segment_ids]
    interior = np.arange(sizes.sum()) - offsets[segment_ids] + origin + 1
    duration = times[last] - times[first]
    actual = (prices[interior] - prices[origin]) * duration[segment_ids]
    interpolated = (prices[last] - prices[first])[segment_ids] * (
        times[interior] - times[origin]
    )
    distance = np.abs(actual - interpolated)
    rounding_margin = _ROUNDING_TOLERANCE * (np.abs(actual) + np.abs(interpolated))

    threshold = max_errors * duration
    lower_bound = np.maximum.reduceat(distance - rounding_margin, offsets)
    is_candidate = (
        distance + rounding_margin >= np.maximum(lower_bound, threshold)[segment_ids]
    )
    n_candidates = np.bincount(segment_ids[is_candidate], minlength=len(sizes))
    split = np.full(len(sizes), _NO_CUT)
    split[segment_ids[is_candidate]] = interior[is_candidate]
    split[(n_candidates > 1) | (n_candidates == 1) & (lower_bound <= threshold)] = (
        _TOO_CLOSE
    )
    return split
