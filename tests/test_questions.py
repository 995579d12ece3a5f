"""Plain-language questions resolved to metrics and date ranges."""

import datetime as dt

from adlens.operators import questions


def test_question_forms(spark):
    cases = [
        ("Compare CAC and ROAS for last 30 days vs prior 30 days", ["CAC", "ROAS"], "rolling_days", ("05-02", "05-31", "06-01", "06-30")),
        ("Compare spend for last 7 days vs previous 7 days", ["spend"], "rolling_days", ("06-17", "06-23", "06-24", "06-30")),
        ("revenue this month vs last month", ["revenue"], "month_to_date", ("05-01", "05-31", "06-01", "06-30")),
        ("Conversions MAYO vs Junio", ["conversions"], "named_months", ("05-01", "05-31", "06-01", "06-30")),
        ("performance last week vs prior week", ["all"], "rolling_weeks", ("06-16", "06-22", "06-23", "06-29")),
        ("spend and revenue june vs may", ["spend"], "named_months", ("06-01", "06-30", "05-01", "05-31")),
        ("  SPEND   this \t month vs mes pasado", ["spend"], "month_to_date", ("05-01", "05-31", "06-01", "06-30")),
        ("Gasto setiembre vs octubre", ["all"], "named_months", ("09-01", "09-30", "10-01", "10-31")),
        ("last 30 days vs prior 7 days", ["all"], None, None),
        ("este mes vs mes pasado", ["all"], None, None),
        ("", ["all"], None, None),
        (None, ["all"], None, None),
    ]
    rows = [(i, dt.date(2025, 6, 30), q) for i, (q, *_) in enumerate(cases)]
    df = spark.createDataFrame(rows, "question_id long, as_of date, question string")
    got = {r["question_id"]: r for r in questions.resolve_questions(df).collect()}
    for i, (_, metrics, kind, dates) in enumerate(cases):
        r = got[i]
        assert r["metrics"] == metrics and r["kind"] == kind, cases[i]
        found = None if kind is None else tuple(d.strftime("%m-%d") for d in (r["first_start"], r["first_end"], r["second_start"], r["second_end"]))
        assert found == dates, cases[i]
