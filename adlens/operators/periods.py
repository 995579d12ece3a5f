"""Comparing two date ranges on spend, conversions, revenue, CAC and ROAS.

A row belongs to the first period when its date lies in the first range, else to the
second when in the second: on overlap the first period wins.  Rows without a date or
outside both ranges are ignored.

Single comparisons are one filtered scan with a conditional aggregate.  Logs of many
requests are answered together from a calendar of running totals (see
``running_totals``), so each request costs a few equi-join lookups however long its
ranges are, and the facts are read once for all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.dates import parse_strict_date
from adlens.functions.ratios import pct_delta, round_half_up, safe_ratio
from adlens.functions.text import strip_ws
from adlens.operators.joins import attach_row, broadcast_if_small
from adlens.schema import MONEY, REVENUE_PER_CONVERSION
from adlens.session import ensure_rdd_checkpoint_dir

DEFAULT_PERIODS = ("2025-05-01", "2025-05-31", "2025-06-01", "2025-06-30")

LONG_METRICS = ["spend", "conversions", "revenue", "CAC", "ROAS"]

WIDE_COLUMNS = [
    "spend_{s}",
    "spend_{f}",
    "conv_{s}",
    "conv_{f}",
    "revenue_{s}",
    "revenue_{f}",
    "CAC_{s}",
    "CAC_{f}",
    "ROAS_{s}",
    "ROAS_{f}",
    "spend_delta_pct",
    "conversions_delta_pct",
    "revenue_delta_pct",
    "CAC_delta_pct",
    "ROAS_delta_pct",
]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(str(value)))


def period_label(first_start, first_end, second_start, second_end, date_col: str = "date") -> Column:
    """'first', 'second' or null; the first range wins on overlap."""
    d = F.col(date_col)
    in_first = d.between(_date(first_start), _date(first_end))
    in_second = d.between(_date(second_start), _date(second_end))
    return F.when(in_first, F.lit("first")).when(in_second, F.lit("second"))


def in_either_range(first_start, first_end, second_start, second_end, date_col: str = "date") -> Column:
    """Explicit range filter, written so that it reaches the Parquet scan."""
    d = F.col(date_col)
    return d.between(_date(first_start), _date(first_end)) | d.between(_date(second_start), _date(second_end))


def wide_measures(
    spend_first: Column,
    spend_second: Column,
    conv_first: Column,
    conv_second: Column,
    first: str = "first",
    second: str = "second",
) -> list[Column]:
    """The fifteen wide columns from period sums that are already zero-filled."""
    rev_f = (conv_first * REVENUE_PER_CONVERSION).cast("long")
    rev_s = (conv_second * REVENUE_PER_CONVERSION).cast("long")
    cac_f = safe_ratio(spend_first, conv_first)
    cac_s = safe_ratio(spend_second, conv_second)
    roas_f = safe_ratio(rev_f, spend_first)
    roas_s = safe_ratio(rev_s, spend_second)
    names = [c.format(s=second, f=first) for c in WIDE_COLUMNS]
    values = [
        spend_second.cast(MONEY),
        spend_first.cast(MONEY),
        conv_second.cast("long"),
        conv_first.cast("long"),
        rev_s,
        rev_f,
        round_half_up(cac_s, 2),
        round_half_up(cac_f, 2),
        round_half_up(roas_s, 2),
        round_half_up(roas_f, 2),
        pct_delta(spend_second, spend_first),
        pct_delta(conv_second, conv_first),
        pct_delta(rev_s, rev_f),
        pct_delta(cac_s, cac_f),
        pct_delta(roas_s, roas_f),
    ]
    return [v.alias(n) for v, n in zip(values, names)]


def compare_periods(
    facts: DataFrame,
    first_start=DEFAULT_PERIODS[0],
    first_end=DEFAULT_PERIODS[1],
    second_start=DEFAULT_PERIODS[2],
    second_end=DEFAULT_PERIODS[3],
    by: Sequence[str] = (),
    first_suffix: str = "first",
    second_suffix: str = "second",
) -> DataFrame:
    """Wide comparison: one row (per segment of ``by``) of sums, ratios and deltas.

    Without ``by`` there is always exactly one row, even when both periods are empty.
    With ``by`` there is one row per segment that has rows in either period.
    """
    by = list(by)
    label = period_label(first_start, first_end, second_start, second_end)
    rows = facts.where(in_either_range(first_start, first_end, second_start, second_end))
    rows = rows.select(*by, label.alias("_period"), "spend", "conversions")
    is_first = F.col("_period") == "first"
    is_second = F.col("_period") == "second"
    sums = rows.groupBy(*by).agg(
        F.sum(F.when(is_first, F.col("spend"))).alias("_sf"),
        F.sum(F.when(is_second, F.col("spend"))).alias("_ss"),
        F.sum(F.when(is_first, F.col("conversions"))).alias("_cf"),
        F.sum(F.when(is_second, F.col("conversions"))).alias("_cs"),
    )
    zero = F.lit(0)
    return sums.select(
        *by,
        *wide_measures(
            F.coalesce("_sf", zero.cast(MONEY)),
            F.coalesce("_ss", zero.cast(MONEY)),
            F.coalesce("_cf", zero),
            F.coalesce("_cs", zero),
            first=first_suffix,
            second=second_suffix,
        ),
    )


def month_bounds(month: str) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """(previous month start, previous month end, month start, month end) for 'yyyy-MM'."""
    year, mon = (int(p) for p in month.split("-")[:2])
    start = dt.date(year, mon, 1)
    prev_end = start - dt.timedelta(days=1)
    prev_start = prev_end.replace(day=1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return prev_start, prev_end, start, nxt - dt.timedelta(days=1)


def month_over_month(facts: DataFrame, month: str = "2025-06", by: Sequence[str] = ()) -> DataFrame:
    """A month ('last') against the month before ('prev'), in one wide row per segment."""
    ps, pe, s, e = month_bounds(month)
    return compare_periods(facts, ps, pe, s, e, by=by, first_suffix="prev", second_suffix="last")


def select_metrics(df: DataFrame, metrics: str | None, key_cols: Sequence[str] = ("period",)) -> DataFrame:
    """Keeps the key columns plus the requested metric columns.

    'all' in any case keeps everything; otherwise names are split on commas, trimmed
    and matched exactly (case-sensitive); unknown names are ignored.
    """
    if metrics is None or metrics.lower() == "all":
        return df
    wanted = {m.strip() for m in metrics.split(",")}
    keep = [c for c in df.columns if c in key_cols or c in wanted]
    return df.select(*keep)


def period_metrics(
    facts: DataFrame,
    first_start=DEFAULT_PERIODS[0],
    first_end=DEFAULT_PERIODS[1],
    second_start=DEFAULT_PERIODS[2],
    second_end=DEFAULT_PERIODS[3],
    metrics: str | None = "all",
    by: Sequence[str] = (),
) -> DataFrame:
    """Long comparison: one row per non-empty period (per segment of ``by``) with
    unrounded CAC and ROAS."""
    by = list(by)
    label = period_label(first_start, first_end, second_start, second_end)
    rows = facts.where(in_either_range(first_start, first_end, second_start, second_end))
    sums = (
        rows.select(*by, label.alias("period"), "spend", "conversions")
        .where(F.col("period").isNotNull())
        .groupBy(*by, "period")
        .agg(F.sum("spend").cast(MONEY).alias("spend"), F.sum("conversions").cast("long").alias("conversions"))
    )
    out = sums.select(
        *by,
        "period",
        "spend",
        "conversions",
        (F.col("conversions") * REVENUE_PER_CONVERSION).cast("long").alias("revenue"),
        safe_ratio("spend", "conversions").alias("CAC"),
        safe_ratio(F.col("conversions") * REVENUE_PER_CONVERSION, "spend").alias("ROAS"),
    )
    return select_metrics(out, metrics, key_cols=(*by, "period"))


# ---------------------------------------------------------------------------
# Many requests at once
# ---------------------------------------------------------------------------


def validate_period_pairs(pairs: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """Parses the four dates of each request and names its first problem, if any.

    error is 'invalid_date', 'first_start_after_end', 'second_start_after_end' or null.
    The order of the two periods is not checked.
    """
    fs, fe, ss, se = (parse_strict_date(F.col(c)) for c in ("first_start", "first_end", "second_start", "second_end"))
    parsed = pairs.select(
        id_col,
        fs.alias("first_start"),
        fe.alias("first_end"),
        ss.alias("second_start"),
        se.alias("second_end"),
    )
    any_bad = F.col("first_start").isNull() | F.col("first_end").isNull()
    any_bad = any_bad | F.col("second_start").isNull() | F.col("second_end").isNull()
    error = (
        F.when(any_bad, F.lit("invalid_date"))
        .when(F.col("first_start") > F.col("first_end"), F.lit("first_start_after_end"))
        .when(F.col("second_start") > F.col("second_end"), F.lit("second_start_after_end"))
    )
    return parsed.withColumn("error", error)


def running_totals(facts: DataFrame) -> DataFrame:
    """Calendar of running totals: for every day from the first to the last date of
    the table, the totals of all rows dated up to and including it.

    Totals: spend (sum), spend_n (non-null spends), conv (sum), conv_n (non-null
    conversions) and rows (row count).  A range sum is the difference of two lookups.
    Days without rows carry the previous day's totals forward.  The calendar is
    bounded by the table's date span, not its row count; lookups broadcast it after
    checking its row count and shuffle-join it beyond that.  The window over it runs
    on that day table only.

    The calendar is computed once (one scan of the facts) and written to the shared
    checkpoint folder, so every lookup reads the same small table.
    """
    ensure_rdd_checkpoint_dir(facts.sparkSession)
    return _calendar(daily_totals(facts)).checkpoint(eager=True)


def daily_totals(facts: DataFrame) -> DataFrame:
    """Per-day sums and non-null counts of spend and conversions, and row counts."""
    return (
        facts.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.sum("spend").alias("d_spend"),
            F.count("spend").alias("d_spend_n"),
            F.sum("conversions").alias("d_conv"),
            F.count("conversions").alias("d_conv_n"),
            F.count(F.lit(1)).alias("d_rows"),
        )
    )


_TOTALS = ["spend", "spend_n", "conv", "conv_n", "rows"]


def _calendar(daily: DataFrame) -> DataFrame:
    w = Window.orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero_money = F.lit(0).cast(MONEY)
    cum = daily.select(
        "date",
        F.lead("date").over(w).alias("_next"),
        F.sum(F.coalesce("d_spend", zero_money)).over(running).cast(MONEY).alias("spend"),
        F.sum("d_spend_n").over(running).alias("spend_n"),
        F.sum(F.coalesce("d_conv", F.lit(0))).over(running).alias("conv"),
        F.sum("d_conv_n").over(running).alias("conv_n"),
        F.sum("d_rows").over(running).alias("rows"),
    )
    # Fill the gap up to the next day with rows, so every day of the span is a key.
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    return cum.select(F.explode(F.sequence(F.col("date"), last_day)).alias("date"), *_TOTALS)


def _summary(calendar: DataFrame) -> DataFrame:
    """First and last day and the grand totals (those of the last day), one row."""
    return calendar.agg(
        F.min("date").alias("_lo"),
        F.max("date").alias("_hi"),
        *[F.max_by(c, "date").alias(f"_t_{c}") for c in _TOTALS],
    )


def _zero(total: str) -> Column:
    return F.lit(0).cast(MONEY) if total == "spend" else F.lit(0).cast("long")


def _difference(total: str, left: str, right: str) -> Column:
    """left - right.  Money is narrowed by a digit first, or the result would lose its
    last decimal to make room for a carry."""
    if total != "spend":
        return F.col(left) - F.col(right)
    return F.col(left).cast("decimal(37,9)") - F.col(right).cast("decimal(37,9)")


def _lookup(requests: DataFrame, calendar: DataFrame, date_col: str, prefix: str) -> DataFrame:
    """Adds ``<prefix>_<total>``: the running totals as of the date in ``date_col``,
    zero before the first day of the table and the grand total after its last."""
    key = f"_{prefix}_key"
    cal = calendar.select(F.col("date").alias(key), *[F.col(c).alias(f"_{prefix}_{c}") for c in _TOTALS])
    joined = requests.join(cal, F.col(date_col) == F.col(key), "left")
    after_end = F.col(date_col) > F.col("_hi")
    values = [
        F.coalesce(F.col(f"_{prefix}_{c}"), F.when(after_end, F.col(f"_t_{c}")).otherwise(_zero(c))).alias(f"{prefix}_{c}")
        for c in _TOTALS
    ]
    return joined.select(*requests.columns, *values)


def range_sums(requests: DataFrame, calendar: DataFrame, ranges: dict[str, tuple[str, str]]) -> DataFrame:
    """For each named (start, end) pair of date columns, adds totals over that
    inclusive range as ``<name>_<total>``; an empty or reversed range gives zeros.

    ``calendar`` is the output of ``running_totals``; each lookup is an equi-join on
    one date (broadcast when the calendar's row count allows), so a request costs the
    same however long its ranges are.
    """
    befores = {f"_{name}_before": F.date_sub(F.col(start), 1) for name, (start, _) in ranges.items()}
    r = attach_row(requests, _summary(calendar)).select("*", *[v.alias(k) for k, v in befores.items()])
    calendar = broadcast_if_small(calendar)
    for name, (start, end) in ranges.items():
        r = _lookup(r, calendar, end, f"_{name}_hi")
        r = _lookup(r, calendar, f"_{name}_before", f"_{name}_lo")
    sums = []
    for name, (start, end) in ranges.items():
        nonempty = F.col(start) <= F.col(end)
        for c in _TOTALS:
            diff = _difference(c, f"_{name}_hi_{c}", f"_{name}_lo_{c}")
            sums.append(F.when(nonempty, diff).otherwise(_zero(c)).alias(f"{name}_{c}"))
    return r.select(*requests.columns, *sums)


def period_totals(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Totals of each request's first and second period, the first winning on overlap.

    ``requests`` needs date columns first_start, first_end, second_start, second_end.
    Adds first_<total> and second_<total> for spend, spend_n, conv, conv_n and rows.
    """
    r = requests.select(
        "*",
        F.greatest("second_start", "first_start").alias("_ov_start"),
        F.least("second_end", "first_end").alias("_ov_end"),
    )
    r = range_sums(
        r,
        calendar,
        {
            "first": ("first_start", "first_end"),
            "_sec": ("second_start", "second_end"),
            "_ov": ("_ov_start", "_ov_end"),
        },
    )
    second = [_difference(c, f"_sec_{c}", f"_ov_{c}").alias(f"second_{c}") for c in _TOTALS]
    return r.select(*requests.columns, *[f"first_{c}" for c in _TOTALS], *second)


def compare_many(pairs: DataFrame, facts: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """The wide comparison for every logged request, with validation errors kept."""
    checked = validate_period_pairs(pairs, id_col)
    valid = checked.where(F.col("error").isNull())
    totals = period_totals(valid, running_totals(facts))
    answered = totals.select(
        id_col,
        *wide_measures(
            F.col("first_spend"),
            F.col("second_spend"),
            F.col("first_conv"),
            F.col("second_conv"),
        ),
    )
    names = [c.format(s="second", f="first") for c in WIDE_COLUMNS]
    return checked.select(id_col, "error").join(answered, id_col, "left").select(id_col, *names, "error")


def _metric_list(metrics: Column) -> Column:
    """Requested metric names as an array; null means all."""
    all_names = F.array(*[F.lit(m) for m in LONG_METRICS])
    split = F.transform(F.split(metrics, ","), strip_ws)
    return F.when(metrics.isNull() | (F.lower(metrics) == "all"), all_names).otherwise(split)


def long_period_values(totals: DataFrame, id_col: str, metrics: Column) -> DataFrame:
    """Explodes per-period totals into (id, period, metric, value) for kept metrics."""
    periods = []
    for p in ("first", "second"):
        spend = F.when(F.col(f"{p}_spend_n") > 0, F.col(f"{p}_spend"))
        conv = F.when(F.col(f"{p}_conv_n") > 0, F.col(f"{p}_conv"))
        rev = conv * REVENUE_PER_CONVERSION
        values = F.struct(
            F.lit(p).alias("period"),
            (F.col(f"{p}_rows") > 0).alias("present"),
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), v.cast("double").alias("value"))
                    for name, v in [
                        ("spend", spend),
                        ("conversions", conv),
                        ("revenue", rev),
                        ("CAC", safe_ratio(spend, conv)),
                        ("ROAS", safe_ratio(rev, spend)),
                    ]
                ]
            ).alias("values"),
        )
        periods.append(values)
    exploded = totals.select(id_col, metrics.alias("_wanted"), F.explode(F.array(*periods)).alias("p"))
    exploded = exploded.where("p.present")
    exploded = exploded.select(id_col, "_wanted", "p.period", F.explode("p.values").alias("m"))
    return exploded.where(F.array_contains("_wanted", F.col("m.metric"))).select(
        id_col, "period", F.col("m.metric").alias("metric"), F.col("m.value").alias("value")
    )


def period_metrics_many(pairs: DataFrame, facts: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """Long-form answers, one value per request, non-empty period and kept metric.

    Requests whose dates do not parse give no rows; reversed ranges are empty ranges.
    """
    checked = validate_period_pairs(pairs, id_col).join(pairs.select(id_col, "metrics"), id_col)
    parsed = checked.where(F.col("error").isNull() | (F.col("error") != "invalid_date"))
    totals = period_totals(parsed, running_totals(facts))
    return long_period_values(totals, id_col, _metric_list(F.col("metrics")))


def comparison_json(pairs: DataFrame, facts: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """Each valid comparison as the nested JSON document clients receive."""
    answered = compare_many(pairs, facts, id_col).where(F.col("error").isNull())
    dates = validate_period_pairs(pairs, id_col).where(F.col("error").isNull())
    both = answered.join(dates.drop("error"), id_col)

    def iso(c: str) -> Column:
        return F.date_format(F.col(c), "yyyy-MM-dd")

    doc = F.struct(
        F.struct(
            F.struct(iso("first_start").alias("start"), iso("first_end").alias("end")).alias("first"),
            F.struct(iso("second_start").alias("start"), iso("second_end").alias("end")).alias("second"),
        ).alias("periods"),
        F.struct(
            *[
                F.struct(
                    F.col(f"spend_{p}").cast("double").alias("spend"),
                    F.col(f"conv_{p}").alias("conversions"),
                    F.col(f"revenue_{p}").alias("revenue"),
                    F.col(f"CAC_{p}").alias("CAC"),
                    F.col(f"ROAS_{p}").alias("ROAS"),
                ).alias(p)
                for p in ("first", "second")
            ]
        ).alias("metrics"),
        F.struct(
            F.col("spend_delta_pct").alias("spend"),
            F.col("conversions_delta_pct").alias("conversions"),
            F.col("revenue_delta_pct").alias("revenue"),
            F.col("CAC_delta_pct").alias("CAC"),
            F.col("ROAS_delta_pct").alias("ROAS"),
        ).alias("deltas_pct"),
    )
    return both.select(id_col, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def roas_change_drivers(
    facts: DataFrame,
    first_start=DEFAULT_PERIODS[0],
    first_end=DEFAULT_PERIODS[1],
    second_start=DEFAULT_PERIODS[2],
    second_end=DEFAULT_PERIODS[3],
    by: Sequence[str] = ("platform", "country", "device"),
) -> DataFrame:
    """Splits a change of overall ROAS into what each segment added to it.

    ``shift_effect`` comes from spending another share of the budget on the segment,
    ``own_effect`` from the segment's own return.  All effects add up to the change.
    A segment without earlier spend has only an own effect; if a period has no spend at
    all, shares and effects are null.
    """
    label = period_label(first_start, first_end, second_start, second_end)
    rows = facts.where(in_either_range(first_start, first_end, second_start, second_end)).withColumn("_period", label)

    def total(measure: str, period: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_period") == period, F.col(measure))), F.lit(0)).alias(f"{measure}_{period}")

    sums = [total(m, p) for m in ("spend", "conversions") for p in ("first", "second")]
    segments = rows.groupBy(*by).agg(*sums)
    # Added up from the segments.  All four sums stay in one array, so that both uses of the
    # segments need the same columns and Spark reads and shuffles the facts once.
    names = [f"{m}_{p}" for m in ("spend", "conversions") for p in ("first", "second")]
    overall = segments.agg(F.array(*[F.sum(name).cast("double") for name in names]).alias("_all"))
    r = attach_row(segments, overall)
    share, roas, part, whole = {}, {}, {}, {}
    for p in ("first", "second"):
        revenue, spent = F.col(f"conversions_{p}") * REVENUE_PER_CONVERSION, F.col("_all")[names.index(f"spend_{p}")]
        share[p], part[p] = safe_ratio(F.col(f"spend_{p}"), spent), safe_ratio(revenue, spent)
        roas[p] = safe_ratio(revenue, F.col(f"spend_{p}"))
        whole[p] = safe_ratio(F.col("_all")[names.index(f"conversions_{p}")] * REVENUE_PER_CONVERSION, spent)
    known = share["first"].isNotNull() & share["second"].isNotNull()
    shift = F.when(roas["first"].isNull(), F.lit(0.0)).otherwise((share["second"] - share["first"]) * (roas["first"] - whole["first"]))
    own = F.when(roas["first"].isNull(), part["second"] - part["first"] - share["second"] * whole["first"]).otherwise(
        part["second"] - share["second"] * roas["first"]
    )
    return r.select(
        *by,
        share["first"].alias("share_first"),
        share["second"].alias("share_second"),
        roas["first"].alias("roas_first"),
        roas["second"].alias("roas_second"),
        F.when(known, F.round(shift, 9)).alias("shift_effect"),
        F.when(known, F.round(own, 9)).alias("own_effect"),
    )
