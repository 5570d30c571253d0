"""Reference SQL (DuckDB dialect) for the streaming jobs.

Once the whole source has been consumed, the maintained tables equal these
batch statements.
"""

from __future__ import annotations

from panelspark.plans.marts_sql import (
    ANNUAL_PRICES_SQL,
    ANNUAL_WAGES_CTES,
    ANNUAL_WAGES_SQL,
    pct,
    units,
    units_mean,
)

STREAMED_ANNUAL_PRICES_SQL = ANNUAL_PRICES_SQL

STREAMED_ANNUAL_WAGES_SQL = ANNUAL_WAGES_SQL

ON_TIME_WEEKLY_PRICES_SQL = f"""SELECT category_code, date_from AS week_start,
       CAST(count(*) AS BIGINT) AS observations,
       CAST(sum({units('value')}) AS DOUBLE) / 1e12 / count(*) AS mean_price
FROM food_prices
WHERE value IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
  AND region_code IS NOT NULL AND reported_at <= date_to + INTERVAL 14 DAY
GROUP BY category_code, date_from"""

_LATEST_PAYROLL = """payroll_versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY reported_at DESC) AS version
    FROM payroll
),
latest_payroll AS (SELECT * FROM payroll_versions WHERE version = 1)"""

REVISED_WAGES_SQL = (f"WITH {_LATEST_PAYROLL}, "
                     f"{ANNUAL_WAGES_CTES.replace('FROM payroll p', 'FROM latest_payroll p')} "
                     "SELECT * FROM annual_wages")

PRICE_ALERTS_SQL = f"""WITH weeks AS (
    SELECT category_code, region_code, date_from AS week_start, sum({units('value')}) AS s,
           count(value) AS n
    FROM food_prices
    WHERE value IS NOT NULL AND region_code IS NOT NULL AND date_from IS NOT NULL
      AND reported_at <= date_to + INTERVAL 14 DAY
    GROUP BY ALL
),
based AS (
    SELECT w.category_code, w.region_code, w.week_start, w.s, w.n, sum(b.s) AS bs,
           CAST(sum(b.n) AS BIGINT) AS bn
    FROM weeks w JOIN weeks b
      ON b.category_code = w.category_code AND b.region_code = w.region_code
     AND b.week_start < w.week_start AND b.week_start >= w.week_start - INTERVAL 28 DAY
    GROUP BY ALL
),
priced AS (
    SELECT category_code, region_code, week_start, {units_mean('s', 'n', 2)} AS price,
           {units_mean('bs', 'bn', 2)} AS base_price
    FROM based
)
SELECT *, {pct('price', 'base_price')} AS rise_pct FROM priced
WHERE CAST(round(price * 100) AS BIGINT) * 10 > CAST(round(base_price * 100) AS BIGINT) * 11
  AND base_price > 0"""
