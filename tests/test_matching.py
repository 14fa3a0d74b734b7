"""One-to-one pairs of events against going through all possible pairs in order."""

import random

import pytest

from helioframe.operators.matching import match_one_to_one


def plain_pairs(left, right, window):
    possible = sorted((abs(a[1] - b[1]), a[2], b[2], a[0], b[0]) for a in left for b in right
                      if abs(a[1] - b[1]) <= window)
    used, chosen = set(), set()
    for *_, a, b in possible:
        if ("a", a) not in used and ("b", b) not in used:
            used |= {("a", a), ("b", b)}
            chosen.add((a, b))
    return chosen


@pytest.mark.parametrize("seed,span,n", [(1, 400, 60), (2, 30, 60), (3, 2000, 150), (4, 5, 0)])
def test_pairs_equal_a_pass_over_all(spark, seed, span, n):
    """Few distinct times give many ties and chains of them."""
    rng = random.Random(seed)
    sides = [[(k + shift, rng.randrange(span), place) for k, place in enumerate(rng.sample(range(999), n))]
             for shift in (0, 5000)]
    left, right = (spark.createDataFrame(s, "id long, us long, place int") for s in sides)
    found = match_one_to_one(left, right, 10, ["place"], ["place"]).collect()
    assert {tuple(r) for r in found} == plain_pairs(*sides, 10)
    assert len(found) == len({r[0] for r in found}) == len({r[1] for r in found})
