"""The report refresh: every report is written, and reusing shared reports changes no result."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from assay.jobs import AS_OF
from assay.plans.refresh import CODING, DATED, REPORT_ORDER, refresh_reports
from assay.sources import Tables


@pytest.mark.parametrize("folder", ["odd"])
def test_refresh_matches_direct_reports(spark, data_root, tmp_path, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    out = str(tmp_path / folder)
    counts = {r.report: r.row_count for r in refresh_reports(spark, t, out, as_of=AS_OF).collect()}
    assert list(counts) == [name for name, _ in REPORT_ORDER]
    source = t.with_tables(accounts=spark.read.parquet(f"{out}/account_master"))
    for name, build in REPORT_ORDER:
        inputs = t if name in CODING else source
        direct = build(inputs, as_of=AS_OF) if name in DATED else build(inputs)
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == direct.columns, name
        got = Counter(tuple(r) for r in written.collect())
        assert got == Counter(tuple(r) for r in direct.collect()), name
        assert counts[name] == sum(got.values()), name


def test_refresh_of_a_subset_computes_what_it_needs(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    counts = refresh_reports(spark, t, str(tmp_path / "subset"), reports=["phs_submission"]).collect()
    assert [r.report for r in counts] == ["phs_submission"] and counts[0].row_count >= 0
