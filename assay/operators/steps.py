"""Ordered SQL load steps with bound parameters.

Callers supply statements as a list (no text splitting) and parameters as a
dictionary bound with named markers (``:run_id``, ``IDENTIFIER(:table)``), so
values are never pasted into SQL text.  Execution stops at the first failing
statement and reports which one failed; earlier statements are not undone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class StepFailure(RuntimeError):
    index: int
    statement: str
    cause: BaseException

    def __str__(self) -> str:
        return f"step {self.index} failed: {type(self.cause).__name__}: {self.cause}"


def run_steps(spark: SparkSession, statements: list[str], params: dict | None = None,
              views: dict[str, DataFrame] | None = None) -> DataFrame | None:
    """Publish ``views``, run ``statements`` in order, return the last result."""
    for name, frame in (views or {}).items():
        frame.createOrReplaceTempView(name)
    result = None
    for index, statement in enumerate(statements):
        used = {k: v for k, v in (params or {}).items() if f":{k}" in statement}
        try:
            result = spark.sql(statement, args=used or None)
        except Exception as error:
            raise StepFailure(index, statement, error) from error
    return result
