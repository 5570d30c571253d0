"""Reference SQL (DuckDB dialect) for the ingest and data-quality jobs."""

from __future__ import annotations

from panelspark import schemas
from panelspark.plans.marts_sql import annual_wages_ctes, units, units_mean

_PAYROLL_REASON = """CASE
    WHEN p.value IS NULL THEN 'missing_value'
    WHEN p.value_type_code NOT IN (SELECT code FROM payroll_value_types)
         OR p.value_type_code IS NULL THEN 'unknown_value_type'
    WHEN p.calculation_code NOT IN (SELECT code FROM payroll_calculations)
         OR p.calculation_code IS NULL THEN 'unknown_calculation'
    WHEN p.industry_branch_code IS NOT NULL
         AND p.industry_branch_code NOT IN (SELECT code FROM industry_branches)
         THEN 'unknown_industry'
    WHEN p.payroll_quarter IS NULL OR p.payroll_quarter NOT BETWEEN 1 AND 4 THEN 'bad_quarter'
    WHEN p.value < 0 THEN 'negative_value'
END"""

_PRICE_REASON = """CASE
    WHEN p.value IS NULL THEN 'missing_value'
    WHEN p.date_from IS NULL THEN 'missing_date'
    WHEN p.category_code NOT IN (SELECT code FROM price_categories)
         OR p.category_code IS NULL THEN 'unknown_category'
    WHEN p.region_code IS NOT NULL AND p.region_code NOT IN (SELECT code FROM price_regions)
         THEN 'unknown_region'
    WHEN p.value <= 0 THEN 'non_positive_value'
    WHEN p.date_to IS NULL OR p.date_to < p.date_from THEN 'bad_period'
END"""

PAYROLL_REJECTS_SQL = f"""SELECT * FROM (
    SELECT p.id, p.reported_at, {_PAYROLL_REASON} AS reason FROM payroll p
) WHERE reason IS NOT NULL"""

FOOD_PRICE_REJECTS_SQL = f"""SELECT * FROM (
    SELECT p.id, p.reported_at, {_PRICE_REASON} AS reason FROM food_prices p
) WHERE reason IS NOT NULL"""

PAYROLL_LATEST_SQL = """SELECT DISTINCT p.* FROM payroll p
WHERE p.reported_at = (SELECT max(q.reported_at) FROM payroll q WHERE q.id = p.id)"""

FOOD_PRICES_LATEST_SQL = """SELECT DISTINCT p.* FROM food_prices p
WHERE p.reported_at = (SELECT max(q.reported_at) FROM food_prices q WHERE q.id = p.id)"""

# The mart over valid latest revisions: the mart statement with both report
# tables replaced by their cleaned versions.
_CLEAN_PAYROLL = f"""(SELECT * FROM ({PAYROLL_LATEST_SQL}) p
    WHERE {_PAYROLL_REASON} IS NULL)"""
_CLEAN_PRICES = f"""(SELECT * FROM ({FOOD_PRICES_LATEST_SQL}) p
    WHERE {_PRICE_REASON} IS NULL)"""

CLEAN_MART_SQL = f"""WITH
ap_groups AS (
    SELECT CAST(year(p.date_from) AS INTEGER) AS year, c.name AS item,
           sum({units('p.value')}) AS s, count(p.value) AS n,
           min(struct_pack(q := c.price_value, u := c.price_unit)) AS pack
    FROM {_CLEAN_PRICES} p JOIN price_categories c ON c.code = p.category_code
    WHERE p.region_code IS NOT NULL AND p.date_from IS NOT NULL AND year(p.date_from) <> 0
    GROUP BY 1, 2
),
annual_prices AS (
    SELECT year, item, {units_mean('s', 'n', 2)} AS avg_price,
           CAST(pack.q AS DOUBLE) AS quantity, pack.u AS unit
    FROM ap_groups
),
{annual_wages_ctes().replace("FROM payroll p", "FROM " + _CLEAN_PAYROLL + " p").strip()}
SELECT w.year AS wage_year, w.industry, w.avg_wage, p.year AS price_year, p.item, p.avg_price,
       p.quantity, p.unit
FROM annual_wages w JOIN annual_prices p ON w.year = p.year"""


def _dup(table: str) -> str:
    cols = ", ".join(schemas.INPUTS[table].names)
    return f"""SELECT '{table}' AS table_name,
       CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT)
           AS distinct_rows,
       CAST((SELECT count(*) FROM {table})
            - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT)
           AS extra_copies,
       CAST((SELECT count(DISTINCT id) FROM {table}) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT {cols} FROM {table})
                                   GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS revised_ids"""


DUPLICATE_REPORT_SQL = _dup("payroll") + "\nUNION ALL\n" + _dup("food_prices")

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {t}"
    for t, schema in schemas.INPUTS.items() for c in schema.names)

_ORPHAN_CHECKS = [
    ("payroll", "industry_branch_code", "industry_branches"),
    ("payroll", "value_type_code", "payroll_value_types"),
    ("payroll", "calculation_code", "payroll_calculations"),
    ("food_prices", "category_code", "price_categories"),
    ("food_prices", "region_code", "price_regions"),
]

ORPHAN_CODES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS source_column, CAST({c} AS VARCHAR) AS code, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT code FROM {lk}) GROUP BY {c}"
    for t, c, lk in _ORPHAN_CHECKS)

LATE_ARRIVALS_SQL = """SELECT 'payroll' AS table_name, payroll_year AS period_year,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE reported_at > CAST(make_date(payroll_year, 1, 1)
            + to_months(payroll_quarter * 3) AS TIMESTAMP) + INTERVAL 365 DAY) AS BIGINT)
           AS late_rows
FROM payroll GROUP BY payroll_year
UNION ALL
SELECT 'food_prices', CAST(year(date_from) AS INTEGER), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE reported_at > date_to + INTERVAL 365 DAY) AS BIGINT)
FROM food_prices WHERE date_to IS NOT NULL GROUP BY year(date_from)"""

CATEGORY_NAME_CONFLICTS_SQL = """SELECT name AS item, list_sort(list(code)) AS codes,
       CAST(min(struct_pack(q := price_value, u := price_unit)).q AS DOUBLE) AS chosen_quantity,
       min(struct_pack(q := price_value, u := price_unit)).u AS chosen_unit
FROM price_categories GROUP BY name HAVING count(DISTINCT code) >= 2"""
