"""Forecasts beside what was earned, and whether both layers loaded them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.text import zero_fill

MONEY = "decimal(38,2)"
CELL = ["profit_center", "fiscal_yr_period"]


def forecast_row_counts(t) -> DataFrame:
    """Rows of each forecast table that silver and gold have loaded, with a verdict."""
    counts = [table.agg(F.count("src_load_dt_silver").alias("silver_rows"), F.count("src_load_dt_gold").alias("gold_rows"))
              .select(F.lit(name).alias("dataset"), "*")
              for name, table in (("DAY_7_FORECAST", t.forecast_detail), ("DAY_17_FORECAST", t.forecast_summary))]
    return counts[0].unionByName(counts[1]) \
        .withColumn("status", F.when(F.col("silver_rows") == F.col("gold_rows"), "passed").otherwise("failed"))


def _latest_forecast(table: DataFrame, scenario: str, keys: list[str]) -> DataFrame:
    """The last submitted line of each forecast, as ``profit_center``, ``fiscal_yr_period`` and ``gross_profit``."""
    lines = table.where(F.upper("scenario") == scenario.upper()).withColumn("profit_center", zero_fill("profit_center", 10))
    last = F.max_by(F.struct("gross_profit"), F.struct("submitted_at", "forecast_id"))
    return lines.groupBy(*keys).agg(last.alias("last")).select(*CELL, "last.gross_profit")


def forecast_accuracy(t, scenario: str = "FORECAST") -> DataFrame:
    """Gross profit per profit centre and period beside its day-7 and day-17 forecasts, and the gaps between them.

    A forecast line that was submitted again counts once, as last submitted.
    """
    parts = {"actual": t.profit_lines.select(zero_fill("profit_center", 10).alias("profit_center"), "fiscal_yr_period", "gross_profit"),
             "day7_forecast": _latest_forecast(t.forecast_detail, scenario, [*CELL, "cust_acct_id"]),
             "day17_forecast": _latest_forecast(t.forecast_summary, scenario, CELL)}
    lines = reduce(DataFrame.unionByName, [df.withColumn("part", F.lit(name)) for name, df in parts.items()])
    sums = [F.sum(F.when(F.col("part") == name, F.coalesce("gross_profit", F.lit(0)))).cast(MONEY).alias(name) for name in parts]
    return lines.groupBy(*CELL).agg(*sums) \
        .withColumn("day7_gap", (F.col("actual") - F.col("day7_forecast")).cast(MONEY)) \
        .withColumn("day17_gap", (F.col("actual") - F.col("day17_forecast")).cast(MONEY))
