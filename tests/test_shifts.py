"""Level shifts agree with trying every way to cut a series."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from cumulus.plans import shifts
from tests.conftest import assert_same_rows, data_root, duck


def cheapest(values, penalty, shortest):
    """All ways to cut, by cost, then number of segments, then cuts."""
    def cost(cuts):
        return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(values, cuts))

    ways = [cuts for n in range(len(values) // shortest) for cuts in combinations(range(shortest, len(values) - shortest + 1), n)
            if all(b - a >= shortest for a, b in zip((0, *cuts), (*cuts, len(values))))]
    return [0, *min(ways, key=lambda cuts: (round(cost(list(cuts)), 6), len(cuts), cuts))]


def test_segments_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(60):
        levels = np.repeat(rng.integers(-3, 4, 5), rng.integers(1, 6, 5)).astype(float)
        values = levels + rng.choice([0.0, 0.5, -0.5], len(levels)) * rng.integers(0, 2)
        shortest = int(rng.integers(2, 4))
        if len(values) >= 2 * shortest:
            penalty = float(rng.choice([0.5, 2, 8]))
            assert shifts.level_segments(values, penalty, shortest) == cheapest(values, penalty, shortest)


@pytest.fixture
def three_months() -> str:
    """An archive with a run on most days, which level shifts need."""
    return os.path.join(data_root(), "sf0.1")


def test_shifts_of_the_archive(spark, three_months):
    series: dict[str, list] = {}
    for key, day, deviation in duck(three_months, shifts.DAILY_DEVIATIONS_SQL):
        series.setdefault(key, []).append((day, deviation))
    expected = []
    for key, rows in series.items():
        rows.sort()
        days, values = [r[0] for r in rows], np.array([r[1] for r in rows])
        if not 14 <= len(rows) <= 30:
            continue
        cuts = cheapest(values, 20.0, 7)
        levels = [part.mean() for part in np.split(values, cuts[1:])]
        expected += [(key, days[cut], float(a), float(b)) for cut, a, b in zip(cuts[1:], levels, levels[1:])]
    short = [key for key, rows in series.items() if len(rows) <= 30]
    assert expected
    found = shifts.temperature_level_shifts(spark, three_months, penalty=20.0)
    assert_same_rows(found.where(found["location_key"].isin(short)), expected)
