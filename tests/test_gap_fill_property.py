"""Gap filling against a direct Python statement of the rule, on generated series."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helioframe.functions.time import US_PER_MINUTE
from helioframe.operators.series import fill_gaps

LIMIT = 5
BASE = 1_600_000_000 // 60 * 60 * 1_000_000  # a minute boundary, in microseconds


def brute_force(bins: dict[int, float | None]) -> dict[int, float]:
    """Filled values by minute index for occupied bins ``bins`` (value None when missing)."""
    lo, hi = min(bins), max(bins)
    valid = sorted(m for m, v in bins.items() if v is not None)
    out = {}
    for m in range(lo, hi + 1):
        v = bins.get(m)
        if v is not None:
            out[m] = v
            continue
        before = [a for a in valid if a < m]
        after = [b for b in valid if b > m]
        a = before[-1] if before else None
        b = after[0] if after else None
        near_a = a is not None and m - a <= LIMIT
        near_b = b is not None and b - m <= LIMIT
        if a is not None and b is not None and (near_a or near_b):
            out[m] = bins[a] + (bins[b] - bins[a]) * (m - a) / (b - a)
        elif a is None and near_b:
            out[m] = bins[b]
        elif b is None and near_a:
            out[m] = bins[a]
    return out


series = st.dictionaries(st.integers(0, 400), st.one_of(st.none(), st.floats(-10, 10)),
                         min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bins=series, bucket_minutes=st.sampled_from([11, 60 * 24]))
def test_fill_matches_rule(spark, bins, bucket_minutes):
    rows = [(BASE + m * US_PER_MINUTE, v) for m, v in bins.items()]
    df = spark.createDataFrame(rows, "bin_us bigint, flux double")
    got = {(r["bin_us"] - BASE) // US_PER_MINUTE: r["flux"]
           for r in fill_gaps(df, bucket_us=bucket_minutes * US_PER_MINUTE).collect()}
    expected = brute_force(bins)
    assert set(got) == set(expected)
    for m, v in expected.items():
        assert got[m] == pytest.approx(v, rel=1e-9, abs=1e-9)
