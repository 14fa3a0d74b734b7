"""Event alignment and forward labels against a direct statement of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helioframe.functions.time import US_PER_MINUTE
from helioframe.operators.labels import align_events, forward_max

T0 = dt.datetime(2022, 3, 1)
RANKS = {"X": 4, "M": 3, "C": 2, "B": 1, "A": 1}


def brute_force(timeline: list[int], events: dict[int, str]) -> dict[int, tuple[int, int]]:
    """(aligned, label) per timeline second offset; events keyed by second offset."""
    aligned = {}
    for i, t in enumerate(timeline):
        p = timeline[i - 1] if i else None
        before = [e for e in events if e <= t]
        if before and (p is None or max(before) >= p):
            aligned[t] = RANKS.get(events[max(before)][:1], 0)
        else:
            aligned[t] = 0
    out = {}
    for t in timeline:
        window = [aligned[u] for u in timeline if t <= u < t + 3600]
        out[t] = (aligned[t], max(window))
    return out


minutes = st.sets(st.integers(0, 600), min_size=1, max_size=80)
event_map = st.dictionaries(st.integers(-3000, 40000), st.sampled_from(["X1", "M2", "C3", "B4", "A5", "m1"]),
                            max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(mins=minutes, ev=event_map, bucket_minutes=st.sampled_from([61, 60 * 24]))
def test_alignment_matches_rule(spark, mins, ev, bucket_minutes):
    timeline = sorted(m * 60 for m in mins)
    tl = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in timeline], "time timestamp_ntz")
    cat = spark.createDataFrame([(T0 + dt.timedelta(seconds=s), c) for s, c in ev.items()],
                                "datetime timestamp_ntz, class string")
    bucket = bucket_minutes * US_PER_MINUTE
    out = forward_max(align_events(tl, cat, bucket_us=bucket), "aligned", [60], ["label"],
                      bucket_us=bucket).collect()
    got = {int((r["time"] - T0).total_seconds()): (r["aligned"], r["label"]) for r in out}
    assert got == brute_force(timeline, ev)
