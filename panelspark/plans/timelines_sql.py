"""Reference SQL (DuckDB dialect) for wages and prices set beside each other in time."""

from __future__ import annotations

from panelspark.plans.marts_sql import round_even, units, units_mean

WAGE_AT_KNOWN_PRICES_SQL = f"""WITH wages AS (
    SELECT DISTINCT p.id, p.reported_at, p.region_code, p.value AS wage
    FROM regional_payroll p
    JOIN payroll_value_types v ON p.value_type_code = v.code
    JOIN payroll_calculations k ON p.calculation_code = k.code
    WHERE v.name = 'Average gross wage per employee' AND k.name = 'physical'
      AND p.value IS NOT NULL AND p.region_code IS NOT NULL
),
known AS (
    SELECT w.*, f.category_code, c.name AS item,
           max(struct_pack(week := f.date_from, arrived := f.reported_at, id := f.id,
                           price := f.value)) AS latest
    FROM wages w
    JOIN food_prices f ON f.region_code = w.region_code AND f.reported_at <= w.reported_at
    JOIN price_categories c ON c.code = f.category_code
    WHERE f.value IS NOT NULL AND f.date_from IS NOT NULL
    GROUP BY ALL
)
SELECT id, reported_at, region_code, wage, category_code, item, latest.week AS week_start,
       latest.price AS price, {round_even('wage / nullif(latest.price, 0)', 0)} AS units_per_wage
FROM known"""

QUARTERLY_FOOD_PRICES_SQL = f"""WITH days AS (
    SELECT c.name AS item, p.value,
           unnest(generate_series(CAST(p.date_from AS DATE), CAST(p.date_to AS DATE),
                                  INTERVAL 1 DAY)) AS day
    FROM food_prices p JOIN price_categories c ON c.code = p.category_code
    WHERE p.value IS NOT NULL AND p.region_code IS NOT NULL AND p.date_to >= p.date_from
),
sums AS (
    SELECT item, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
           CAST(count(*) AS BIGINT) AS n, sum({units('value')}) AS s
    FROM days GROUP BY 1, 2, 3
)
SELECT item, year, quarter, n AS days, {units_mean('s', 'n', 2)} AS avg_price FROM sums"""
