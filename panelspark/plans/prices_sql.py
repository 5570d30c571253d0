"""Reference SQL (DuckDB dialect) for the finer price readings."""

from __future__ import annotations

from panelspark.plans.marts_sql import pct, round_even, units, units_mean

VALID_PRICE_OBSERVATIONS_SQL = """SELECT id, category_code, CAST(year(date_from) AS INTEGER) AS year,
       value
FROM food_prices
WHERE region_code IS NOT NULL AND date_from IS NOT NULL AND year(date_from) <> 0"""

PRICE_OBSERVATIONS_LABELLED_SQL = """SELECT p.id, p.value, CAST(year(p.date_from) AS INTEGER) AS year,
       p.date_from, p.region_code, r.name AS region, c.name AS item,
       c.price_value AS quantity, c.price_unit AS unit
FROM food_prices p JOIN price_categories c ON c.code = p.category_code
LEFT JOIN price_regions r ON r.code = p.region_code"""

_REGIONAL = f"""regional AS (
    SELECT region_code, year, item, {units_mean('s', 'n', 2)} AS avg_price,
           CAST(n AS BIGINT) AS observations
    FROM (
        SELECT p.region_code, CAST(year(p.date_from) AS INTEGER) AS year, c.name AS item,
               sum({units('p.value')}) AS s, count(p.value) AS n
        FROM food_prices p JOIN price_categories c ON c.code = p.category_code
        WHERE p.region_code IS NOT NULL AND p.date_from IS NOT NULL
          AND year(p.date_from) <> 0
        GROUP BY 1, 2, 3
    )
)"""

REGIONAL_ANNUAL_PRICES_SQL = f"WITH {_REGIONAL} SELECT * FROM regional"

REGIONAL_PRICE_DISPERSION_SQL = f"""WITH {_REGIONAL}
SELECT item, year, CAST(count(*) AS BIGINT) AS regions, min(avg_price) AS min_price,
       max(avg_price) AS max_price,
       {round_even('(max(avg_price) - min(avg_price)) / nullif(min(avg_price), 0) * 100', 1)}
           AS spread_pct
FROM regional WHERE avg_price IS NOT NULL GROUP BY item, year"""

NATIONAL_VS_REGIONAL_SQL = f"""WITH sums AS (
    SELECT c.name AS item, CAST(year(p.date_from) AS INTEGER) AS year,
           sum({units('p.value')}) FILTER (WHERE p.region_code IS NULL) AS ns,
           count(p.value) FILTER (WHERE p.region_code IS NULL) AS nn,
           count(*) FILTER (WHERE p.region_code IS NULL) AS nrows,
           sum({units('p.value')}) FILTER (WHERE p.region_code IS NOT NULL) AS rs,
           count(p.value) FILTER (WHERE p.region_code IS NOT NULL) AS rn,
           count(*) FILTER (WHERE p.region_code IS NOT NULL) AS rrows
    FROM food_prices p JOIN price_categories c ON c.code = p.category_code
    WHERE p.date_from IS NOT NULL
    GROUP BY 1, 2
),
prices AS (
    SELECT item, year, {units_mean('ns', 'nn', 2)} AS national_price,
           {units_mean('rs', 'rn', 2)} AS regional_price
    FROM sums WHERE nrows > 0 AND rrows > 0
)
SELECT item, year, national_price, regional_price,
       {round_even('(national_price - regional_price) / nullif(regional_price, 0) * 100', 1)}
           AS diff_pct
FROM prices"""

WEEKLY_CATEGORY_PRICES_SQL = f"""SELECT category_code, date_from AS week_start,
       CAST(count(*) AS BIGINT) AS observations,
       CAST(sum({units('value')}) AS DOUBLE) / 1e12 / count(*) AS mean_price
FROM food_prices
WHERE region_code IS NOT NULL AND date_from IS NOT NULL AND value IS NOT NULL
GROUP BY category_code, date_from"""

PRICE_OUTLIERS_SQL = """WITH considered AS (
    SELECT * FROM food_prices
    WHERE value IS NOT NULL AND date_from IS NOT NULL AND region_code IS NOT NULL
),
medians AS (
    SELECT category_code, date_from, median(value) AS week_median
    FROM considered GROUP BY category_code, date_from
)
SELECT c.id, c.reported_at, c.category_code, c.date_from, c.value, m.week_median
FROM considered c JOIN medians m USING (category_code, date_from)
WHERE c.value > m.week_median * 3.0 OR c.value < m.week_median / 3.0"""

REGIONAL_PRICE_GROWTH_SQL = f"""WITH {_REGIONAL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_code, item
                                 ORDER BY year, avg_price NULLS FIRST) AS rn
    FROM regional
)
SELECT a.region_code, a.item, a.year, a.avg_price, b.year AS prev_year,
       b.avg_price AS prev_avg_price, {round_even(pct('a.avg_price', 'b.avg_price'), 1)} AS growth_pct
FROM ranked a JOIN ranked b
  ON a.region_code = b.region_code AND a.item = b.item AND a.rn = b.rn + 1"""
