"""Plain-language comparison questions, resolved and answered as a table.

A question log of (question_id, question, as_of) is resolved row by row with column
expressions: which metrics it asks about and which two date ranges it compares.  All
resolvable questions are then answered together from one read of the facts, using the
calendar of running totals of ``periods``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import fold_text
from adlens.operators.periods import long_period_values, period_totals, running_totals

# Month names understood in questions, English then Spanish, with their month number.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "enero": 1, "febrero": 2, "marzo": 3, "abril": 4, "mayo": 5, "junio": 6,
    "julio": 7, "agosto": 8, "septiembre": 9, "setiembre": 9, "octubre": 10, "noviembre": 11, "diciembre": 12,
}

# Words that select metrics, checked in this order; 'all' keeps every metric.
METRIC_WORDS = [
    ("cac", "CAC"),
    ("roas", "ROAS"),
    ("spend", "spend"),
    ("conversions", "conversions"),
    ("revenue", "revenue"),
    ("performance", "all"),
    ("metrics", "all"),
]

# (?U) makes \s match Unicode white space.
ROLLING_LAST = r"last ([0-9]+) days?"
ROLLING_PRIOR = r"(prior|previous) ([0-9]+) days?"
THIS_MONTH = r"(?U)(this|este)\s+month"
LAST_MONTH = r"(?U)last\s+month|mes pasado"
MONTH_PAIR = r"(?U)([a-z]+)\s+vs\s+([a-z]+)"


def _metrics(q: Column) -> Column:
    expr = F.when(q.contains("cac") & q.contains("roas"), F.array(F.lit("CAC"), F.lit("ROAS")))
    for word, metric in METRIC_WORDS:
        expr = expr.when(q.contains(word), F.array(F.lit(metric)))
    return expr.otherwise(F.array(F.lit("all")))


def _month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def resolve_questions(questions: DataFrame, id_col: str = "question_id") -> DataFrame:
    """Metrics, kind of comparison and four dates per question; kind and dates are
    null when no rule matches.  Rules are tried in order, the first match wins:
    rolling_days, month_to_date, named_months, rolling_weeks."""
    t = F.col("as_of")
    q = F.col("_q")
    folded = questions.select(id_col, "as_of", fold_text(F.col("question")).alias("_q"))

    n_last = F.regexp_extract(q, ROLLING_LAST, 1)
    n_prior = F.regexp_extract(q, ROLLING_PRIOR, 2)
    n = n_last.try_cast("int")
    # Two such periods must begin in year 1 or later; longer ones match no rule.
    days_before = F.datediff(t, F.lit("0001-01-01").cast("date"))
    rolling_days = (n_last != "") & (n_prior != "") & (n == n_prior.try_cast("int")) & (2 * n.cast("bigint") - 1 <= days_before)

    month_to_date = q.rlike(THIS_MONTH) & q.rlike(LAST_MONTH)

    month_map = F.create_map(*[x for name, num in MONTHS.items() for x in (F.lit(name), F.lit(num))])
    m1 = F.try_element_at(month_map, F.regexp_extract(q, MONTH_PAIR, 1))
    m2 = F.try_element_at(month_map, F.regexp_extract(q, MONTH_PAIR, 2))
    named_months = m1.isNotNull() & m2.isNotNull()

    rolling_weeks = q.contains("last week") & (q.contains("prior week") | q.contains("previous week"))

    kind = (
        F.when(rolling_days, F.lit("rolling_days"))
        .when(month_to_date, F.lit("month_to_date"))
        .when(named_months, F.lit("named_months"))
        .when(rolling_weeks, F.lit("rolling_weeks"))
    )
    this_month = F.trunc(t, "month")
    prev_month = F.add_months(this_month, -1)
    year = F.year(t)

    def pick(days, mtd, named, weeks) -> Column:
        k = F.col("kind")
        return (
            F.when(k == "rolling_days", days)
            .when(k == "month_to_date", mtd)
            .when(k == "named_months", named)
            .when(k == "rolling_weeks", weeks)
        )

    nn = F.col("_n")
    resolved = folded.select(
        id_col,
        "as_of",
        _metrics(q).alias("metrics"),
        kind.alias("kind"),
        n.alias("_n"),
        m1.alias("_m1"),
        m2.alias("_m2"),
    )
    first_named = _month_start(year, F.col("_m1"))
    second_named = _month_start(year, F.col("_m2"))
    return resolved.select(
        id_col,
        "metrics",
        "kind",
        pick(F.date_sub(t, 2 * nn - 1), prev_month, first_named, F.date_sub(t, 14)).alias("first_start"),
        pick(F.date_sub(t, nn), F.last_day(prev_month), F.last_day(first_named), F.date_sub(t, 8)).alias(
            "first_end"
        ),
        pick(F.date_sub(t, nn - 1), this_month, second_named, F.date_sub(t, 7)).alias("second_start"),
        pick(t, t, F.last_day(second_named), F.date_sub(t, 1)).alias("second_end"),
    )


def answer_questions(questions: DataFrame, facts: DataFrame, id_col: str = "question_id") -> DataFrame:
    """Per-period totals and unrounded ratios for the metrics each resolvable question
    asks about, one row per question, non-empty period and metric."""
    resolved = resolve_questions(questions, id_col).where(F.col("kind").isNotNull())
    totals = period_totals(resolved, running_totals(facts))
    all_metrics = F.array(*[F.lit(m) for m in ["spend", "conversions", "revenue", "CAC", "ROAS"]])
    wanted = F.when(F.array_contains("metrics", "all"), all_metrics).otherwise(F.col("metrics"))
    return long_period_values(totals, id_col, wanted)
