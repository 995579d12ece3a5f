"""Changes beyond noise, drift of scoring items, budgets and forecasts, against plain
calculations over small made-up rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import budgets, drift, ordering, significance
from adlens.operators.features import training_set
from adlens.sources import tables
from tests import support

FACTS = "date date, platform string, campaign string, country string, device string, spend decimal(38,9), conversions long"
END = dt.date(2025, 6, 30)


def facts_of(spark, rows):
    table = spark.createDataFrame([(d, p, c, k, v, None if s is None else str(s), n) for d, p, c, k, v, s, n in rows], FACTS.replace("decimal(38,9)", "string"))
    return table.withColumn("spend", F.col("spend").cast("decimal(38,9)"))


def test_p_values_match_closed_forms():
    t = np.array([0.0, 1e-6, 0.3, 1.0, 4.0, 50.0, -2.0])
    one, two = np.full(len(t), 1.0), np.full(len(t), 2.0)
    assert significance.two_sided_p(t, one) == pytest.approx([2 / math.pi * math.atan2(1, abs(x)) for x in t], rel=1e-11)
    assert significance.two_sided_p(t, two) == pytest.approx([1 - abs(x) / math.sqrt(2 + x * x) for x in t], rel=1e-9)
    # Density of 7.3 degrees of freedom, integrated.
    f, x = 7.3, np.linspace(0, 1.7, 200_001)
    density = math.exp(math.lgamma((f + 1) / 2) - math.lgamma(f / 2)) / math.sqrt(f * math.pi) * (1 + x * x / f) ** (-(f + 1) / 2)
    assert significance.two_sided_p([1.7], [f])[0] == pytest.approx(1 - 2 * np.trapezoid(density, x), abs=1e-10)


def test_changed_campaigns(spark):
    rng, rows = np.random.default_rng(3), []
    for d in range(61):
        day = dt.date(2025, 5, 1) + dt.timedelta(days=d)
        rows += [(day, "Meta", "halved", "US", "m", 100, int(rng.integers(18, 23)) // (1 if d < 31 else 2))]
        rows += [(day, "Meta", None, "US", "m", 100, int(rng.integers(5, 30)))] * 2
        rows += [(day, "Meta", "constant", "US", "m", 50, 2 if d < 31 else 3), (day, "Meta", "no spend", "US", "m", 0, 1)]
    rows.append((dt.date(2025, 5, 3), "Meta", "one day", "US", "m", 10, None))
    got = {r["campaign"]: r for r in significance.significant_changes(facts_of(spark, rows)).collect()}
    assert set(got) == {"halved", None, "constant", "one day"}
    assert got["halved"]["changed"] is True and got[None]["changed"] is False
    assert got["constant"]["p_value"] is None and got["constant"]["adjusted_p"] is None and got["constant"]["changed"] is None
    assert (got["one day"]["days_first"], got["one day"]["mean_roas_first"], got["one day"]["mean_roas_second"]) == (1, 0.0, None)

    a = np.array([100.0 * r[6] / 100 for r in rows if r[1:3] == ("Meta", None) and r[0].month == 5][::2])
    b = np.array([100.0 * r[6] / 100 for r in rows if r[1:3] == ("Meta", None) and r[0].month == 6][::2])
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    freedom = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    want = significance.two_sided_p([(b.mean() - a.mean()) / math.sqrt(va + vb)], [freedom])[0]
    assert got[None]["p_value"] == pytest.approx(want, rel=1e-9)


def test_adjusted_p_values_over_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(ordering, "PIECE_ROWS", 7)
    rng = np.random.default_rng(1)
    p = [*rng.random(60).round(2) ** 2, None, 0.0, 1.0]
    tests = spark.createDataFrame([(i, None if x is None else float(x)) for i, x in enumerate(p)], "id long, p_value double")
    got = {r["id"]: r["adjusted_p"] for r in significance.adjust_p_values(tests).collect()}
    known = sorted(x for x in p if x is not None)
    for i, x in enumerate(p):
        want = None if x is None else min(q * len(known) / (j + 1) for j, q in enumerate(known) if q >= x)
        assert got[i] == (None if want is None else pytest.approx(want))


@pytest.mark.parametrize("n_train,n_items", [(40, 25), (0, 5), (6, 0), (0, 0)])
def test_drift_matches_plain_counts(spark, monkeypatch, n_train, n_items):
    monkeypatch.setattr(ordering, "PIECE_ROWS", 5)
    rng = np.random.default_rng(8)
    columns = "platform string, account string, country string, device string, spend double, impressions double, extra int"
    draw = lambda n, up: [(*(str(x) for x in rng.integers(0, up, 4)), float(rng.integers(0, up * 2)), float(rng.integers(1, 5)), 1) for _ in range(n)]
    train, items = draw(n_train, 4), draw(n_items, 6)
    rows = drift.scoring_drift(spark.createDataFrame(train, columns), spark.createDataFrame(items, columns)).collect()
    assert [r["feature"] for r in sorted(rows)] == sorted(["platform", "account", "country", "device", "spend", "impressions"])
    for r in rows:
        at = columns.split(", ").index(next(c for c in columns.split(", ") if c.startswith(r["feature"])))
        a, b = [x[at] for x in train], [x[at] for x in items]
        assert (r["train_rows"], r["items"]) == (n_train, n_items)
        unseen = sum(not a or (x not in a if at < 4 else not min(a) <= x <= max(a)) for x in b)
        assert r["unseen"] == unseen
        if not a or not b:
            assert r["distance"] is None
        elif at < 4:
            assert r["distance"] == pytest.approx(sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2)
        else:
            assert r["distance"] == pytest.approx(max(abs(np.mean(np.array(a) <= v) - np.mean(np.array(b) <= v)) for v in {*a, *b}))


def test_equal_sides_have_no_distance(spark, small_dir):
    rows = training_set(tables.facts(spark, small_dir))
    assert all(r["distance"] == 0 and r["unseen"] == 0 for r in drift.scoring_drift(rows, rows).collect())


def test_budget_brings_the_most_conversions(spark):
    curves, rows = {"a": (1.0, 0.4), "b": (0.5, 0.6), "c": (2.0, 0.3), "steep": (0.1, 1.4)}, []
    for i in range(20):
        day = END - dt.timedelta(days=i)
        for name, (a, b) in curves.items():
            spend = 50 + 17 * (i % 7)
            rows.append((day, name, "x", "US", None, spend, round(1000 * math.exp(a) * spend**b)))
        rows.append((day, "same", "x", "US", None, 30, 5 + i))
    rows += [(END, "short", "x", "US", None, 10, 1), (END, "none", "x", "US", None, 10, 0), (END - dt.timedelta(days=90), "old", "x", "US", None, 9, 9)]
    got = {r["platform"]: r for r in budgets.allocate_budget(facts_of(spark, rows)).collect()}
    assert set(got) == {*curves, "same", "short"}
    assert got["same"]["elasticity"] is None and got["short"]["elasticity"] is None
    for name in ("steep", "same", "short"):
        assert got[name]["proposed_spend"] == got[name]["current_spend"]
    moved = [got[n] for n in "abc"]
    total = sum(r["current_spend"] for r in moved)
    assert sum(r["proposed_spend"] for r in moved) == pytest.approx(total, rel=1e-12)

    def conversions(spends):
        return sum(r["days"] * math.exp(curves[r["platform"]][0]) * (s / r["days"]) ** r["elasticity"] for r, s in zip(moved, spends))

    best, current = conversions([r["proposed_spend"] for r in moved]), moved[0]["current_spend"]
    grid = np.linspace(0.5, 2, 61) * current
    others = [(x, y, total - x - y) for x in grid for y in grid if current / 2 <= total - x - y <= 2 * current]
    assert best >= max(map(conversions, others)) * (1 - 1e-5)
    assert all(0.5 - 1e-9 <= r["proposed_spend"] / r["current_spend"] <= 2 + 1e-9 for r in moved)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_budget_keeps_its_total(spark, scale):
    got = budgets.allocate_budget(tables.facts(spark, support.data_dir(scale))).toPandas()
    assert got["proposed_spend"].sum() == pytest.approx(got["current_spend"].sum(), rel=1e-12)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("back", [0, 200])
def test_forecast_beats_repeating_the_last_weeks(spark, scale, back):
    facts = tables.facts(spark, support.data_dir(scale))
    as_of = facts.agg(F.max("date")).first()[0] - dt.timedelta(days=back)
    got = budgets.forecast(facts, as_of).toPandas().astype({"actual_spend": float})
    keys = ["platform", "country", "device"]
    n_segments = facts.where(F.col("date") <= F.lit(as_of)).select(*keys).distinct().count()
    assert got.groupby("part").size().to_dict() == {"backtest": 28 * n_segments, "forecast": 28 * n_segments}
    assert not got.duplicated(["part", *keys, "date"]).any()
    assert (got[["predicted_spend", "predicted_conversions"]] >= 0).all(axis=None)
    assert got.loc[got["part"] == "forecast", ["actual_spend", "actual_conversions"]].isna().all(axis=None)

    earlier = budgets.forecast(facts, as_of - dt.timedelta(days=28)).toPandas().astype({"actual_spend": float})
    shown = got[got["part"] == "backtest"]
    before = earlier[earlier["part"] == "backtest"].assign(date=lambda x: x["date"] + dt.timedelta(days=28))
    both = shown.merge(before, on=[*keys, "date"], how="left", suffixes=("", "_before"))
    for m in ("spend", "conversions"):
        repeated = both[f"actual_{m}_before"].fillna(0).astype(float)
        actual = both[f"actual_{m}"].astype(float)
        assert ((actual - both[f"predicted_{m}"]) ** 2).sum() < ((actual - repeated) ** 2).sum()


def test_backtest_does_not_see_its_own_days(spark, small_dir):
    facts = tables.facts(spark, small_dir)
    end = facts.agg(F.max("date")).first()[0]
    hidden = F.col("date") > F.lit(end - dt.timedelta(days=28))
    changed = facts.withColumn("spend", F.when(hidden, F.col("spend") * 9).otherwise(F.col("spend")).cast("decimal(38,9)"))
    keep = lambda table: sorted(map(str, budgets.forecast(table).where("part = 'backtest'").drop("actual_spend").collect()))
    assert keep(facts) == keep(changed)


def test_no_facts_no_plans(spark, small_dir):
    none = tables.facts(spark, small_dir).limit(0)
    assert budgets.allocate_budget(none).count() == 0 and budgets.forecast(none).count() == 0
    assert significance.significant_changes(none).count() == 0
