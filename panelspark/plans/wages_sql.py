"""Reference SQL (DuckDB dialect) for the finer payroll readings."""

from __future__ import annotations

from panelspark.plans.marts_sql import annual_wages_ctes, pct, round_even, units, units_mean

_KEPT = """FROM payroll p
JOIN industry_branches i ON p.industry_branch_code = i.code
JOIN payroll_value_types v ON p.value_type_code = v.code
JOIN payroll_calculations c ON p.calculation_code = c.code
WHERE v.name = 'Average gross wage per employee' AND c.name = 'physical'"""

PAYROLL_LABELLED_SQL = """SELECT p.id, p.value, p.payroll_year, p.payroll_quarter,
       p.industry_branch_code AS industry_code, i.name AS industry, v.name AS value_type,
       c.name AS calculation, p.reported_at
FROM payroll p
JOIN industry_branches i ON p.industry_branch_code = i.code
JOIN payroll_value_types v ON p.value_type_code = v.code
JOIN payroll_calculations c ON p.calculation_code = c.code"""

QUARTERLY_WAGES_SQL = f"""SELECT industry_code, industry, year, quarter,
       {units_mean('s', 'n', 0)} AS avg_wage
FROM (
    SELECT p.industry_branch_code AS industry_code, i.name AS industry, p.payroll_year AS year,
           p.payroll_quarter AS quarter, sum({units('p.value')}) AS s, count(p.value) AS n
    {_KEPT}
    GROUP BY 1, 2, 3, 4
)"""

FTE_VS_PHYSICAL_SQL = f"""WITH
{annual_wages_ctes(name='phys', column='physical_wage').strip()},
{annual_wages_ctes(calculation='full-time equivalent', name='fte', column='fte_wage').strip()}
SELECT p.industry_code, p.year, p.physical_wage, f.fte_wage,
       {round_even('f.fte_wage / nullif(p.physical_wage, 0)', 4)} AS ratio
FROM phys p JOIN fte f ON p.industry_code = f.industry_code AND p.year = f.year"""

HEADCOUNT_BY_INDUSTRY_SQL = f"""WITH
{annual_wages_ctes(value_type='Average headcount of employees', name='heads', digits=3,
                   column='avg_thousands').strip()}
SELECT * FROM heads"""

MEDIAN_WAGE_EXACT_SQL = f"""SELECT p.industry_branch_code AS industry_code, p.payroll_year AS year,
       CAST(count(p.value) AS BIGINT) AS n, median(p.value) AS median_wage
{_KEPT} AND p.value IS NOT NULL
GROUP BY 1, 2"""

QUARTER_COMPLETENESS_SQL = f"""SELECT p.industry_branch_code AS industry_code, p.payroll_year AS year,
       CAST(count(DISTINCT p.payroll_quarter) AS INTEGER) AS quarters,
       CAST(count(*) AS BIGINT) AS rows
{_KEPT} AND p.value IS NOT NULL
GROUP BY 1, 2"""

NATIONAL_WAGE_TOTALS_SQL = f"""SELECT year, {units_mean('s', 'n', 0)} AS avg_wage, reports
FROM (
    SELECT p.payroll_year AS year, sum({units('p.value')}) AS s, count(p.value) AS n,
           CAST(count(*) AS BIGINT) AS reports
    FROM payroll p
    JOIN payroll_value_types v ON p.value_type_code = v.code
    JOIN payroll_calculations c ON p.calculation_code = c.code
    WHERE v.name = 'Average gross wage per employee' AND c.name = 'physical'
      AND p.industry_branch_code IS NULL
    GROUP BY 1
)"""

QUARTERLY_WAGE_GROWTH_SQL = f"""WITH q AS ({QUARTERLY_WAGES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY industry_code
                                 ORDER BY year, quarter, avg_wage NULLS FIRST) AS rn
    FROM q
)
SELECT a.industry_code, a.year, a.quarter, a.avg_wage, b.year AS prev_year,
       b.quarter AS prev_quarter, b.avg_wage AS prev_avg_wage,
       {round_even(pct('a.avg_wage', 'b.avg_wage'), 1)} AS growth_pct
FROM ranked a JOIN ranked b ON a.industry_code = b.industry_code AND a.rn = b.rn + 1"""
