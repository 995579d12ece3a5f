"""Question-log jobs over a warehouse folder: resolve and answer plain-language
comparison questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import questions
from adlens.sources import tables


def resolve_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return questions.resolve_questions(tables.questions(spark, base_dir))


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return questions.answer_questions(tables.questions(spark, base_dir), tables.facts(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_MONTH_ROWS = ", ".join(f"('{name}', {num})" for name, num in questions.MONTHS.items())
_WS = "[\\s\\x{85}\\p{Z}\\x{FEFF}]"

RESOLVE_QUESTIONS_SQL = f"""
WITH months(name, num) AS (VALUES {_MONTH_ROWS}),
f AS (SELECT question_id, as_of, strip_accents(lower(question)) AS q FROM questions),
r AS (
  SELECT question_id, as_of, q,
    regexp_extract(q, 'last ([0-9]+) days?', 1) AS nl,
    regexp_extract(q, '(prior|previous) ([0-9]+) days?', 2) AS np,
    regexp_matches(q, '(this|este){_WS}+month') AND regexp_matches(q, 'last{_WS}+month|mes pasado') AS mtd,
    regexp_extract(q, '([a-z]+){_WS}+vs{_WS}+([a-z]+)', 1) AS a,
    regexp_extract(q, '([a-z]+){_WS}+vs{_WS}+([a-z]+)', 2) AS b,
    contains(q, 'last week') AND (contains(q, 'prior week') OR contains(q, 'previous week')) AS wk
  FROM f
),
k AS (
  SELECT r.*, m1.num AS m1, m2.num AS m2, TRY_CAST(nl AS INTEGER) AS n,
    CASE WHEN nl <> '' AND np <> '' AND TRY_CAST(nl AS INTEGER) = TRY_CAST(np AS INTEGER) THEN 'rolling_days'
         WHEN mtd THEN 'month_to_date'
         WHEN m1.num IS NOT NULL AND m2.num IS NOT NULL THEN 'named_months'
         WHEN wk THEN 'rolling_weeks' END AS kind
  FROM r LEFT JOIN months m1 ON m1.name = r.a LEFT JOIN months m2 ON m2.name = r.b
)
SELECT question_id,
  CASE WHEN contains(q, 'cac') AND contains(q, 'roas') THEN ['CAC', 'ROAS']
       WHEN contains(q, 'cac') THEN ['CAC'] WHEN contains(q, 'roas') THEN ['ROAS']
       WHEN contains(q, 'spend') THEN ['spend'] WHEN contains(q, 'conversions') THEN ['conversions']
       WHEN contains(q, 'revenue') THEN ['revenue'] WHEN contains(q, 'performance') THEN ['all']
       WHEN contains(q, 'metrics') THEN ['all'] ELSE ['all'] END AS metrics,
  kind,
  CASE kind WHEN 'rolling_days' THEN as_of - (2 * n - 1)
            WHEN 'month_to_date' THEN CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE)
            WHEN 'named_months' THEN make_date(year(as_of), m1, 1)
            WHEN 'rolling_weeks' THEN as_of - 14 END AS first_start,
  CASE kind WHEN 'rolling_days' THEN as_of - n
            WHEN 'month_to_date' THEN CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE)
            WHEN 'named_months' THEN last_day(make_date(year(as_of), m1, 1))
            WHEN 'rolling_weeks' THEN as_of - 8 END AS first_end,
  CASE kind WHEN 'rolling_days' THEN as_of - (n - 1)
            WHEN 'month_to_date' THEN CAST(date_trunc('month', as_of) AS DATE)
            WHEN 'named_months' THEN make_date(year(as_of), m2, 1)
            WHEN 'rolling_weeks' THEN as_of - 7 END AS second_start,
  CASE kind WHEN 'rolling_days' THEN as_of
            WHEN 'month_to_date' THEN as_of
            WHEN 'named_months' THEN last_day(make_date(year(as_of), m2, 1))
            WHEN 'rolling_weeks' THEN as_of - 1 END AS second_end
FROM k
"""

ANSWER_QUESTIONS_SQL = f"""
WITH res AS ({RESOLVE_QUESTIONS_SQL}),
p AS (
  SELECT question_id, first_start, first_end, second_start, second_end,
    CASE WHEN list_contains(metrics, 'all') THEN ['spend', 'conversions', 'revenue', 'CAC', 'ROAS']
         ELSE metrics END AS wanted
  FROM res WHERE kind IS NOT NULL
),
lab AS (
  SELECT p.question_id, p.wanted,
    CASE WHEN f.date BETWEEN p.first_start AND p.first_end THEN 'first' ELSE 'second' END AS period,
    f.spend, f.conversions
  FROM p JOIN spend_facts f
    ON f.date BETWEEN p.first_start AND p.first_end OR f.date BETWEEN p.second_start AND p.second_end
),
agg AS (
  SELECT question_id, any_value(wanted) AS wanted, period, SUM(spend)::DOUBLE AS s, SUM(conversions)::DOUBLE AS c
  FROM lab GROUP BY question_id, period
),
vals AS (
  SELECT question_id, wanted, period, 'spend' AS metric, s AS value FROM agg
  UNION ALL SELECT question_id, wanted, period, 'conversions', c FROM agg
  UNION ALL SELECT question_id, wanted, period, 'revenue', c * 100 FROM agg
  UNION ALL SELECT question_id, wanted, period, 'CAC', s / NULLIF(c, 0) FROM agg
  UNION ALL SELECT question_id, wanted, period, 'ROAS', c * 100 / NULLIF(s, 0) FROM agg
)
SELECT question_id, period, metric, value FROM vals WHERE list_contains(wanted, metric)
"""
