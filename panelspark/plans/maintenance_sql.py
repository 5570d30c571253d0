"""Reference SQL (DuckDB dialect) for the maintenance jobs of the stored mart.

A rerun that appends doubles every row; the backfill and the incremental
refresh must end with exactly the mart; the point-in-time mart is the mart
over the reports that had arrived by the chosen moment.
"""

from __future__ import annotations

from panelspark.plans.marts_sql import MART_CTES, WAGE_PRICE_MART_SQL

MART_APPENDED_TWICE_SQL = f"WITH {MART_CTES} SELECT * FROM mart UNION ALL SELECT * FROM mart"

MART_BACKFILLED_SQL = WAGE_PRICE_MART_SQL

MART_REFRESHED_SQL = WAGE_PRICE_MART_SQL

MART_AS_OF_SQL = (f"WITH {MART_CTES} SELECT * FROM mart"
                  .replace("FROM food_prices p",
                           "FROM (SELECT * FROM food_prices "
                           "WHERE reported_at <= TIMESTAMP '2012-06-30 00:00:00') p")
                  .replace("FROM payroll p",
                           "FROM (SELECT * FROM payroll "
                           "WHERE reported_at <= TIMESTAMP '2012-06-30 00:00:00') p"))
