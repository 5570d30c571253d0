"""A hand-sized panel that exercises gaps, one-row series, a decline that
rounds to zero and years present on one side only. All rows are made up for
the tests."""

from datetime import date, datetime

from panelspark import schemas
from panelspark.plans.params import PanelParams
from panelspark.sources.tables import PanelInputs

PARAMS = PanelParams(value_type="gross_wage", calculation="headcount",
                     fte_calculation="full_time_equivalent", headcount_type="employees",
                     continent="Europe", country="Alpha", items=("Bread", "Milk"))

INDUSTRIES = [("A", "Farming"), ("B", "Mining")]
CALCULATIONS = [(1, "headcount"), (2, "full_time_equivalent")]
VALUE_TYPES = [(1, "gross_wage"), (2, "employees")]
CATEGORIES = [(1, "Bread", 1.0, "kg"), (2, "Milk", 1.0, "l"), (3, "Wine", 0.75, "l")]
REGIONS = [("R1", "North"), ("R2", "South")]
COUNTRIES = [("Alpha", "Europe"), ("Alpha", "Europe"), ("Beta", "Europe"), ("Gamma", "Asia")]

# value, year, industry, calculation, value type
PAYROLL = [
    (8000.0, 2005, "A", 1, 1),
    (9000.0, 2006, "A", 1, 1),
    (11000.0, 2006, "A", 1, 1),
    (None, 2006, "A", 1, 1),
    (99999.0, 2006, "A", 2, 1),
    (500.0, 2006, "A", 1, 2),
    (77777.0, 2006, None, 1, 1),
    (11000.0, 2007, "A", 1, 1),
    (10450.0, 2008, "A", 1, 1),
    (10450.0, 2009, "A", 1, 1),
    (30000.0, 2006, "B", 1, 1),
    (29990.0, 2007, "B", 1, 1),
    (32989.0, 2009, "B", 1, 1),
]

# value, week start, category, region
PRICES = [
    (19.0, date(2006, 1, 2), 1, "R1"),
    (21.0, date(2006, 12, 31), 1, "R2"),
    (999.0, date(2006, 6, 1), 1, None),
    (999.0, None, 1, "R1"),
    (25.0, date(2007, 6, 1), 1, "R1"),
    (30.0, date(2008, 6, 1), 1, "R1"),
    (27.0, date(2009, 6, 1), 1, "R1"),
    (40.0, date(2010, 6, 1), 1, "R1"),
    (10.0, date(2006, 6, 1), 2, "R1"),
    (11.0, date(2007, 6, 1), 2, "R1"),
    (11.0, date(2008, 6, 1), 2, "R1"),
    (12.1, date(2009, 6, 1), 2, "R1"),
    (90.0, date(2009, 6, 1), 3, "R1"),
]

ECONOMIES = [
    ("Alpha", 2005, 10.0, 900.0, 26.0, 14.0),
    ("Alpha", 2006, 10.0, 1000.0, 26.0, 14.0),
    ("Alpha", 2007, 10.0, 1100.0, None, 14.0),
    ("Alpha", 2008, 10.0, 1045.0, 26.0, 14.0),
    ("Alpha", 2009, 10.0, 1254.0, 26.0, 14.0),
    ("Beta", 2007, 5.0, 500.0, 30.0, 20.0),
    ("Gamma", 2007, 50.0, 7000.0, 40.0, 10.0),
]


def _ts(d):
    return None if d is None else datetime(d.year, d.month, d.day)


def payroll_rows(rows, start_id=1):
    out = []
    for i, (value, year, industry, calc, vt) in enumerate(rows, start_id):
        out.append((i, value, vt, 610, calc, industry, year, 1, datetime(year + 1, 1, 15)))
    return out


def price_rows(rows, start_id=1):
    out = []
    for i, (value, day, code, region) in enumerate(rows, start_id):
        start = _ts(day)
        end = None if start is None else datetime.fromordinal(start.toordinal() + 6)
        arrived = datetime(2021, 1, 1) if start is None else datetime.fromordinal(
            start.toordinal() + 8)
        out.append((i, value, code, start, end, region, arrived))
    return out


def make_inputs(spark, payroll=PAYROLL, prices=PRICES, categories=CATEGORIES,
                industries=INDUSTRIES, economies=ECONOMIES, countries=COUNTRIES):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)
    country_rows = [(c, k, None, None, None) for c, k in countries]
    return PanelInputs(
        payroll=df(payroll_rows(payroll), schemas.PAYROLL),
        food_prices=df(price_rows(prices), schemas.FOOD_PRICES),
        industry_branches=df(industries, schemas.INDUSTRY_BRANCHES),
        payroll_value_types=df(VALUE_TYPES, schemas.PAYROLL_VALUE_TYPES),
        payroll_calculations=df(CALCULATIONS, schemas.PAYROLL_CALCULATIONS),
        price_categories=df(categories, schemas.PRICE_CATEGORIES),
        price_regions=df(REGIONS, schemas.PRICE_REGIONS),
        countries=df(country_rows, schemas.COUNTRIES),
        economies=df(economies, schemas.ECONOMIES),
    )


def rows(df, digits=6):
    """Collected rows as sorted tuples, doubles rounded for comparison."""
    def norm(v):
        return round(v, digits) if isinstance(v, float) else v
    out = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is not None, str(v)) for v in r))
