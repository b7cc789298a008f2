"""Intervals of a text, end exclusive."""

from __future__ import annotations

from bisect import bisect_left


class Covered:
    """A set of intervals that answers quickly whether another interval meets one of them."""

    def __init__(self, intervals: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(intervals):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """True when the interval shares a position with the set."""
        i = bisect_left(self.starts, end)
        return i > 0 and self.ends[i - 1] > start
