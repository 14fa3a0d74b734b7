"""Flares found in flux, against a plain loop over the series."""

import datetime as dt
import math
import random

import pytest

from helioframe.functions.time import US_PER_HOUR
from helioframe.operators.flares import detect_flares
from helioframe.operators.spans import count_inside, first_disjoint
from helioframe.plans import flares

START = dt.datetime(2022, 3, 1, 20)
SERIES = "time timestamp_ntz, flux_log double"


def at(minute):
    return START + dt.timedelta(minutes=minute)


def plain_flares(rows):
    """``(start, end, peak, peak_log)`` in minutes, by one pass over ``{minute: log flux}``."""
    flux = {m: 10 ** v for m, v in rows.items()}
    found, after = [], None
    for s in sorted(rows):
        rise = [flux.get(s + k) for k in range(4)]
        if (after is not None and s <= after or None in rise
                or any(a >= b for a, b in zip(rise, rise[1:])) or rise[3] < 1.4 * rise[0]):
            continue
        end = s
        while end + 1 in flux:
            end += 1
            if end > s + 3 and flux[end] <= (flux[s] + max(flux[m] for m in range(s, end + 1))) / 2:
                break
        peak = max(range(s, end + 1), key=lambda m: (rows[m], -m))
        found.append((at(s), at(end), at(peak), rows[peak]))
        after = end
    return found


def random_series(seed, minutes=2500):
    """Log flux with flares of all lengths, slow decays and missing minutes; made up for the test."""
    rng = random.Random(seed)
    rows, level = {}, -6.5
    for m in range(minutes):
        if rng.random() < 0.02:
            level += rng.choice([0.3, 0.8, 1.5])
        level += rng.gauss(0, 0.05) + (rng.choice([0.004, 0.02, 0.1]) * (-6.5 - level))
        if rng.random() > 0.002 or seed % 2:
            rows[m] = round(level, 2)
    return rows


@pytest.mark.parametrize("seed,hours", [(1, 24), (2, 1), (3, 1), (4, 7)])
def test_flares_equal_a_plain_loop(spark, seed, hours):
    rows = random_series(seed)
    series = spark.createDataFrame([(at(m), v) for m, v in rows.items()], SERIES)
    found = detect_flares(series, bucket_us=hours * US_PER_HOUR).collect()
    assert sorted((r["start_time"], r["end_time"], r["peak_time"], r["peak_log"]) for r in found) == (
        plain_flares(rows))


def test_flares_over_many_buckets_and_series(spark):
    """A step that never comes down, and one that does so after days, are followed over whole buckets."""
    def steps(end):
        return {m: -7.0 + 0.2 * min(m, 5) + (0.5 if m == 1500 else 0) - (1 if m >= end else 0)
                for m in range(4000) if m != 3900}

    series = {"a": steps(9999), "b": steps(2900)}
    rows = [(p, at(m), v) for p, s in series.items() for m, v in s.items()]
    df = spark.createDataFrame(rows, "platform string, " + SERIES)
    found = detect_flares(df, ["platform"], US_PER_HOUR).collect()
    assert len(found) == 2
    for platform, s in series.items():
        assert [(r["start_time"], r["end_time"], r["peak_time"], r["peak_log"]) for r in found
                if r["platform"] == platform] == plain_flares(s)


def test_chains_of_overlapping_spans(spark):
    rng = random.Random(2)
    starts = sorted(rng.sample(range(20_000), 3000))
    spans = [(s, s + rng.randint(0, 60)) for s in starts]
    expected, after = [], -1
    for s, e in spans:
        if s > after:
            expected.append((s, e))
            after = e
    df = spark.createDataFrame(spans, "start_us long, end_us long")
    chosen = first_disjoint(df, bucket_us=500)
    assert sorted(map(tuple, chosen.collect())) == expected
    times = [rng.randrange(-50, 20_100) for _ in range(2000)]
    counted = count_inside(chosen, spark.createDataFrame([(t,) for t in times], "t long"), "t", 500)
    assert sorted(map(tuple, counted.collect())) == [
        (s, e, sum(s <= t <= e for t in times)) for s, e in expected]


def test_events_of_a_flare_and_completed_labels(spark):
    """Two equal flares, the first of which crosses midnight and has an event in its last minute."""
    shape = [0, 0.3, 0.6, 0.9, 1.2, 1.1, 1.0, 0.2]
    rows = {m: -6.0 for m in range(900)}
    for start in (238, 600):
        rows |= {start + k: -6.0 + v for k, v in enumerate(shape)}
    series = spark.createDataFrame([(at(m), v) for m, v in rows.items()], SERIES)
    (first, last, peak, _), (other, *_) = plain_flares(rows)
    assert first.date() != last.date()
    catalogue = spark.createDataFrame([(last + dt.timedelta(seconds=59), "C1.0"),
                                       (other - dt.timedelta(seconds=1), "A1")],
                                      "datetime timestamp_ntz, class string")
    found = flares.flares_with_events(series, catalogue).orderBy("start_time").collect()
    assert [r["catalogue_events"] for r in found] == [1, 0]
    labels = {r["time"]: (r["label"], r["label_completed"])
              for r in flares.completed_labels(series, catalogue).collect()}
    assert all(a <= b for a, b in labels.values())
    assert labels[at(604)] == (0, 3) and labels[at(300)] == (0, 0) and labels[first] == (2, 2)
    assert {b for a, b in labels.values() if a != b} == {3}


def test_epoch_profile_counts_each_event(spark):
    rows = random_series(6, 500)
    series = spark.createDataFrame([(at(m), v) for m, v in rows.items()], SERIES)
    events = [(at(100), "C1"), (at(100) + dt.timedelta(seconds=30), "C2"), (at(400), "C3"),
              (at(-50), "X1"), (at(10), "m1"), (at(10), None)]
    found = flares.epoch_profile(series, spark.createDataFrame(
        events, "datetime timestamp_ntz, class string")).collect()
    for letter, minutes in {"C": [100, 100, 400], "X": [-50]}.items():
        for offset in range(-180, 181):
            values = [rows[m + offset] for m in minutes if m + offset in rows]
            row = [r for r in found if (r["letter"], r["minute_offset"]) == (letter, offset)]
            assert len(row) == bool(values)
            if values:
                mean = sum(values) / len(values)
                assert row[0]["events"] == len(values) and math.isclose(row[0]["mean_log"], mean)
                spread = math.sqrt(sum((v - mean) ** 2 for v in values) / max(len(values) - 1, 1))
                assert (row[0]["std_log"] is None) == (len(values) == 1)
                assert math.isclose(row[0]["std_log"] or 0, spread, abs_tol=1e-9)
    assert {r["letter"] for r in found} == {"C", "X"}


def test_profile_makes_no_row_for_each_event_and_minute_before_the_join(spark):
    """Such rows would be broadcast, as Spark expects as many of them as there are events."""
    rng = random.Random(6)
    rows = {m: rng.gauss(-6, 0.3) for m in range(3000) if rng.random() > 0.1}
    series = spark.createDataFrame([(at(m), v) for m, v in rows.items()], SERIES)
    events = [rng.randrange(-300, 3300) for _ in range(40)]
    catalogue = spark.createDataFrame([(at(m), "M1") for m in events], "datetime timestamp_ntz, class string")
    found = flares.epoch_profile(series, catalogue, reach_min=30)
    expected = {k: [rows[m + k] for m in events if m + k in rows] for k in range(-30, 31)}
    got = {r["minute_offset"]: r for r in found.collect()}
    assert {k: r["events"] for k, r in got.items()} == {k: len(v) for k, v in expected.items() if v}
    assert all(abs(r["mean_log"] - sum(expected[k]) / len(expected[k])) < 1e-9 for k, r in got.items())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "minute_offset" in plan and "minute_offset" not in plan[plan.index("Join "):]
