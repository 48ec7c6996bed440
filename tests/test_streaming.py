"""File-stream loaders: incremental ingest, reruns, restarts, quarantine and the gold fold."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import types as T

from assay.streaming.audit import LISTING_TASKS, drain

BUSINESS = ["change_type", "cust_acct_id", "cust_acct_name", "status", "acct_classification", "cust_chn_id",
            "national_grp_cd", "phs_340b_id", "sales_amt", "changed_on"]
SCHEMA = T.StructType([T.StructField("line_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in BUSINESS])


def write_file(root, rel, rows, mtime):
    """Write one landing CSV (made-up account changes) and stamp its arrival time."""
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle, quoting=csv.QUOTE_STRINGS)
        writer.writerow(["line_no", *BUSINESS])
        for row in rows:
            writer.writerow(row)
    os.utime(path, (mtime, mtime))


def line(no, op, acct, name, day, amount="10.00"):
    return [no, op, acct, name, "ACTIVE", "004", "100", "0240", "CH001", amount, day]


def test_many_files_are_listed_by_few_tasks(spark, workdir):
    for n in range(40):
        write_file(workdir, f"landing/{n}/f.csv", [line(n, "I", f"A{n}", "Acme", "2024-01-01")], 1_700_000_000 + n)
    tasks, lines, before = [], [], spark.conf.get(LISTING_TASKS)

    def write(batch, batch_id):
        tasks.append(int(batch.sparkSession.conf.get(LISTING_TASKS)))
        lines.append(batch.count())

    files = spark.readStream.schema(SCHEMA).option("header", True).option("recursiveFileLookup", True).csv(f"{workdir}/landing")
    drain(files, write, f"{workdir}/checkpoint")
    assert sum(lines) == 40 and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before
