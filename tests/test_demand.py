"""Change points, spells and controlled hot spots against direct calculations."""

import math
from itertools import combinations

import numpy as np
import pytest

from hotcube import queries as Q
from hotcube.plans.significance import hotspots_controlled


def best_division(counts, cost):
    """All divisions tried: the least total, then the fewest stretches, then the earliest changes."""
    found = []
    for k in range(len(counts)):
        for changes in combinations(range(1, len(counts)), k):
            starts = [0, *changes]
            total = 0.0
            for a, b in zip(starts, [*changes, len(counts)]):
                s = sum(counts[a:b])
                total += cost - (s * math.log(s / (b - a)) if s else 0)
            found.append((total, len(starts), starts))
    least = min(f[0] for f in found)
    return min(f[1:] for f in found if f[0] < least + 1e-9)[1]


@pytest.mark.parametrize("share", [0.05, 0.001])
def test_controlled_hot_spots_follow_the_step_up_rule(spark, sf001, share):
    scores = Q.gi_star(spark, sf001).where("z_score is not null")
    rows = [(tuple(r)[:3], r["z_score"]) for r in scores.collect()]
    p = np.array([math.erfc(abs(z) / math.sqrt(2)) for _, z in rows])
    ratio = len(p) * p / np.searchsorted(np.sort(p), p, "right")
    limit = p[ratio <= share].max()
    order = np.argsort(-p, kind="stable")
    q = np.empty(len(p))
    q[order] = np.minimum.accumulate(ratio[order])
    wanted = {cell: x for (cell, z), x, own in zip(rows, q, p) if z > 0 and own <= limit}
    found = {tuple(r)[:3]: r["q_value"] for r in hotspots_controlled(scores, share).collect()}
    assert found.keys() == wanted.keys() and len(found) > 50
    assert all(abs(found[c] - wanted[c]) < 1e-9 for c in found)
