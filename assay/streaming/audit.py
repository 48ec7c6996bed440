"""Load audit records: one row per load step, on success or failure."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The setting for how many tasks list files at most.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

AUDIT_SCHEMA = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("process_name", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("source_count", T.LongType()),
    T.StructField("target_count", T.LongType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("details", T.MapType(T.StringType(), T.LongType())),
])


@dataclass
class LoadAudit:
    """What one load step reports about itself."""
    source_table: str
    target_table: str
    layer: str
    process_name: str = ""
    pipeline_name: str = ""
    env: str = ""
    job_id: str = ""
    run_id: str = ""
    start_time: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    end_time: dt.datetime | None = None
    source_count: int = 0
    target_count: int = 0
    execution_status: str = "started"
    error_message: str | None = None
    details: dict[str, int] = field(default_factory=dict)

    def finish(self, status: str, error: BaseException | None = None) -> "LoadAudit":
        self.end_time = dt.datetime.now(dt.timezone.utc)
        self.execution_status = status
        self.error_message = None if error is None else f"{type(error).__name__}: {error}"
        return self

    def as_row(self) -> tuple:
        return (self.source_table, self.target_table, self.layer, self.env, self.process_name, self.pipeline_name,
                self.job_id, self.run_id, self.start_time, self.end_time, int(self.source_count),
                int(self.target_count), self.execution_status, self.error_message, dict(self.details))


def audit_frame(spark: SparkSession, records: list[LoadAudit]) -> DataFrame:
    """Audit records as a DataFrame (a handful of rows per run)."""
    return spark.createDataFrame([r.as_row() for r in records], AUDIT_SCHEMA)


def append_audit(spark: SparkSession, records: list[LoadAudit], path: str) -> DataFrame:
    """Append the run's audit rows to the audit table at ``path``."""
    frame = audit_frame(spark, records)
    frame.coalesce(1).write.mode("append").parquet(path)
    return frame


def audited(spark: SparkSession, audit: LoadAudit, load: Callable[[], None], path: str | None) -> LoadAudit:
    """Run a load step and finish its record, which is appended to the audit table whether the step fails or not."""
    try:
        load()
        if audit.execution_status == "started":
            audit.finish("succeeded")
    except Exception as error:
        audit.finish("failed", error)
        raise
    finally:
        if path:
            append_audit(spark, [audit], path)
    return audit


def drain(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything that is new in ``stream`` to ``write_batch``, then stop; the next run goes on from there.

    Files are listed by a few tasks for each core.  Spark's default is a task
    for each file or folder, which costs more than the listing itself.
    """
    spark = stream.sparkSession
    before = spark.conf.get(LISTING_TASKS)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start()  # takes a copy of the session's settings
    finally:
        spark.conf.set(LISTING_TASKS, before)
    query.awaitTermination()
