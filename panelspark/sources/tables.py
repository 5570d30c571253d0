"""Typed readers for the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder (a file or a directory of part files; local paths and object-store
URIs both work). Reads use the explicit schemas of ``panelspark.schemas``, so
Spark prunes to the columns a plan touches and pushes its filters into the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` with its fixed schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class PanelInputs:
    """The nine input tables of the panel, as lazy DataFrames."""

    payroll: DataFrame
    food_prices: DataFrame
    industry_branches: DataFrame
    payroll_value_types: DataFrame
    payroll_calculations: DataFrame
    price_categories: DataFrame
    price_regions: DataFrame
    countries: DataFrame
    economies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "PanelInputs":
        return cls(**{name: read_table(spark, data_dir, name) for name in schemas.INPUTS})

    def with_reports(self, payroll: DataFrame, food_prices: DataFrame) -> "PanelInputs":
        """The same lookups over other payroll and price reports."""
        values = {name: getattr(self, name) for name in schemas.INPUTS}
        values.update(payroll=payroll, food_prices=food_prices)
        return PanelInputs(**values)
