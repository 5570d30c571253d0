"""Reference SQL (DuckDB dialect) for price jumps and for mean prices with subtotals."""

from __future__ import annotations

from panelspark.plans.marts_sql import pct, round_even, units, units_mean

LARGEST_PRICE_JUMPS_SQL = f"""WITH weeks AS (
    SELECT category_code, region_code, date_from AS week_start,
           CAST(sum({units('value')}) AS DOUBLE) / 1e12 / count(*) AS price
    FROM food_prices
    WHERE value IS NOT NULL AND region_code IS NOT NULL AND date_from IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT *, lag(week_start) OVER w AS prev_week, lag(price) OVER w AS prev_price
    FROM weeks WINDOW w AS (PARTITION BY category_code, region_code ORDER BY week_start)
),
rises AS (
    SELECT *, {round_even(pct('price', 'prev_price'), 6)} AS rise_pct FROM pairs
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY category_code ORDER BY rise_pct DESC) AS r
    FROM rises WHERE rise_pct > 0 AND prev_price > 0
)
SELECT category_code, c.name AS item, CAST(r AS INTEGER) AS rank, region_code, week_start,
       prev_week, prev_price, price, rise_pct
FROM ranked JOIN price_categories c ON c.code = category_code WHERE r <= 10"""

FOOD_PRICE_TOTALS_SQL = f"""WITH used AS (
    SELECT c.name AS item, CAST(year(p.date_from) AS INTEGER) AS year, p.region_code, p.value
    FROM food_prices p JOIN price_categories c ON c.code = p.category_code
    WHERE p.value IS NOT NULL AND p.date_from IS NOT NULL
),
scoped AS (
    SELECT item, year, 'region' AS scope, region_code, value FROM used WHERE region_code IS NOT NULL
    UNION ALL
    SELECT item, year, 'all regions', NULL, value FROM used WHERE region_code IS NOT NULL
    UNION ALL
    SELECT item, year, 'national', NULL, value FROM used WHERE region_code IS NULL
),
sums AS (
    SELECT item, year, scope, region_code, CAST(count(*) AS BIGINT) AS n, sum({units('value')}) AS s
    FROM scoped
    GROUP BY GROUPING SETS ((item, year, scope, region_code), (item, scope, region_code),
                            (year, scope, region_code), (scope, region_code))
)
SELECT item, year, scope, region_code, n AS observations, {units_mean('s', 'n', 2)} AS avg_price
FROM sums"""
