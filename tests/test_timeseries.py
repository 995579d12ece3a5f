"""Weekly decomposition, changepoints against a brute-force search, periodogram."""

import datetime as dt
import itertools

import numpy as np
import pytest

from adlens.operators import timeseries

FACTORS = [0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3]


def series_df(spark, values, keys=None, start=dt.date(2024, 1, 1)):
    rows = [(start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, cac double")


def test_decompose_recovers_weekly_factors(spark):
    df = series_df(spark, [50 * FACTORS[i % 7] for i in range(28)])
    rows = timeseries.decompose(df, "cac").orderBy("date").collect()
    assert [r["trend"] is None for r in rows[:3] + rows[-3:]] == [True] * 6
    for r in rows[3:-3]:
        assert r["trend"] == pytest.approx(50)
        assert r["residual"] == pytest.approx(1)
    assert [r["seasonal"] for r in rows[:7]] == pytest.approx(FACTORS)


def test_decompose_needs_fourteen_positive_points(spark):
    short = timeseries.decompose(series_df(spark, [1.0] * 13), "cac").collect()
    assert all(r["trend"] is None and r["seasonal"] is None for r in short)
    bad = timeseries.decompose(series_df(spark, [1.0] * 20 + [0.0]), "cac").collect()
    assert all(r["seasonal"] is None for r in bad)


def test_calendar_phase_skips_gaps(spark):
    days = [d for d in range(35) if d not in (10, 11)]
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), 50 * FACTORS[d % 7]) for d in days]
    df = spark.createDataFrame(rows, "date date, cac double")
    out = {r["date"]: r for r in timeseries.decompose(df, "cac", phase="calendar").collect()}
    assert dt.date(2024, 1, 11) not in out
    assert out[dt.date(2024, 1, 10)]["trend"] is None
    full = out[dt.date(2024, 1, 20)]
    assert full["trend"] == pytest.approx(50) and full["residual"] == pytest.approx(1)
    assert full["weekday"] == dt.date(2024, 1, 20).weekday()


def brute_force(x, penalty=10.0, min_size=2, jump=5):
    n = len(x)
    inner = [b for b in range(jump, n, jump)]
    best = None
    for k in range(len(inner) + 1):
        for ends in itertools.combinations(inner, k):
            bounds = [0, *ends, n]
            if any(b - a < min_size for a, b in zip(bounds, bounds[1:])):
                continue
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + penalty * k
            cand = (round(cost, 9), k, tuple(bounds[1:]))
            if best is None or cand < best:
                best = cand
    return list(best[2])


@pytest.mark.parametrize("seed", range(12))
def test_segments_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 33))
    levels = rng.choice([5.0, 10.0, 20.0], size=4)
    x = np.concatenate([rng.normal(lv, rng.uniform(0.1, 3), n) for lv in levels])[:n]
    assert timeseries.optimal_segments(x) == brute_force(x)


def test_known_segments():
    assert timeseries.optimal_segments(np.array([10.0] * 20 + [20.0] * 20)) == [20, 40]
    assert timeseries.optimal_segments(np.array([7.0] * 40)) == [40]
    assert timeseries.optimal_segments(np.array([3.0])) == []
    assert timeseries.optimal_segments(np.array([1.0] * 11)) == [11]


def test_changepoints_per_key(spark):
    rows = []
    for key, shift in [("a", 20), ("b", 10)]:
        for i in range(40):
            rows.append((key, dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 if i < shift else 30.0))
    df = spark.createDataFrame(rows, "campaign string, date date, cac double")
    out = timeseries.changepoints(df, "cac", keys=["campaign"]).orderBy("campaign", "segment").collect()
    assert [(r["campaign"], r["end_pos"]) for r in out] == [("a", 20), ("a", 40), ("b", 10), ("b", 40)]
    assert out[0]["mean_cac"] == 10.0 and out[1]["start_date"] == dt.date(2024, 1, 21)


def test_periodogram_peaks_at_weekly_frequency(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(10 + np.sin(2 * np.pi * i / 7)), 3.0) for i in range(70)]
    df = spark.createDataFrame(rows, "date date, cac double, roas double")
    out = timeseries.periodogram(df, ["cac"]).orderBy("power", ascending=False).first()
    assert out["k"] == 10 and out["period_days"] == pytest.approx(7)


def test_changepoints_name_the_mean_after_the_series(spark):
    rows = [("a", dt.date(2024, 1, 1) + dt.timedelta(days=i), 2.0 if i < 15 else 5.0) for i in range(30)]
    rows += [(None, dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "campaign string, date date, roas double")
    out = timeseries.changepoints(df, "roas", keys=["campaign"]).orderBy("campaign", "segment").collect()
    assert "mean_roas" in out[0].asDict() and "mean_cac" not in out[0].asDict()
    assert [(r["campaign"], r["end_pos"], r["mean_roas"]) for r in out] == [
        (None, 3, 1.0),
        ("a", 15, 2.0),
        ("a", 30, 5.0),
    ]


def test_periodogram_per_key_matches_a_direct_transform(spark):
    # Two made-up series of different lengths, one with a missing day.
    rows = []
    for key, n in [("a", 21), ("b", 16)]:
        for i in range(n):
            if key == "b" and i == 5:
                continue
            rows.append((key, dt.date(2024, 3, 1) + dt.timedelta(days=i), float((i * 7919 + len(key)) % 13), 1.0 + i))
    df = spark.createDataFrame(rows, "campaign string, date date, cac double, roas double")
    got = {
        (r["campaign"], r["series"], r["k"]): r["power"]
        for r in timeseries.periodogram(df, ["cac", "roas"], keys=["campaign"]).collect()
    }
    want = {}
    for key in ["a", "b"]:
        for series, col in [("cac", 2), ("roas", 3)]:
            x = np.array([r[col] for r in sorted(rows) if r[0] == key])
            x = x - x.mean()
            n = len(x)
            for k in range(1, n // 2 + 1):
                t = np.arange(n)
                re, im = np.sum(x * np.cos(2 * np.pi * k * t / n)), np.sum(x * np.sin(2 * np.pi * k * t / n))
                want[(key, series, k)] = (re * re + im * im) / n
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
