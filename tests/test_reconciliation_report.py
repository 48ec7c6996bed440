"""The nested reconciliation report carries exactly the flat report's counts and messages."""

from __future__ import annotations

import os

import pytest

from assay import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nested_report_round_trips_the_flat_one(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    flat = {r.dataset: r for r in jobs.layer_reconciliation(spark, base).collect()}
    nested = jobs.reconciliation_report(spark, base).collect()
    assert sorted(r.dataset for r in nested) == sorted(flat)
    for row in nested:
        want = flat[row.dataset]
        info = row.count_info
        got = (info.source["count"], info.landing["count"], info.bronze["count"], info.silver["count"],
               info.gold["count"])
        assert got == (want.source_count, want.landing_count, want.bronze_count, want.silver_count,
                       want.gold_count)
        assert info.source.identifier == row.dataset
        assert row.summary == want.summary and row.status == want.status
        assert row.last_message == (want.summary[-1] if want.summary else want.status)
