"""Fuzzy linkage: the distributed best match equals a brute-force scan of all pairs."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from assay import jobs
from assay.operators import linkage
from assay.operators.linkage import accept, best_matches, blocked_matches
from assay.plans.linkage import partner_name_check, read_partner_file
from assay.sources import Tables
from test_similarity import slow_score


def clean(name: str) -> str:
    """A name as it is scored."""
    return re.sub(r"[^a-zA-Z0-9 \t\n\v\f\r]", "", name).strip(" \t\n\v\f\r").lower()


def brute_force_best(lefts, rights):
    out = {}
    for left in set(lefts):
        lc = clean(left)
        best = min(set(rights), key=lambda r: (-slow_score(lc, clean(r)), r))
        out[left] = (best, round(slow_score(lc, clean(best)), 6))
    return out


@pytest.mark.parametrize("block_size", [16, 1024])
def test_best_matches_equal_brute_force(spark, data_root, block_size):
    base = os.path.join(data_root, "sf0.001")
    accounts = spark.read.parquet(f"{base}/accounts.parquet")
    registry = spark.read.parquet(f"{base}/entity_registry.parquet")
    got = {r.left_name: (r.right_name, r.jaro_winkler)
           for r in best_matches(accounts, "cust_acct_name", registry, "entity_name", block_size).collect()}
    lefts = [r[0] for r in accounts.select("cust_acct_name").collect() if r[0] is not None]
    rights = [r[0] for r in registry.select("entity_name").collect() if r[0] is not None]
    want = brute_force_best(lefts, rights)
    assert got.keys() == want.keys()
    for name, (right, score) in want.items():
        assert got[name][1] == pytest.approx(score, abs=1e-9)
        assert got[name][0] == right


def test_clean_names_lose_spaces_at_the_ends_alone(spark):
    left = spark.createDataFrame([(" Acme Clinic\t",), ("A\u00a0B",), (None,)], "name string")
    right = spark.createDataFrame([("\nACME clinic!",), ("ab",)], "name string")
    found = {r.left_name: (r.right_name, r.left_clean, r.right_clean, r.jaro_winkler) for r in best_matches(left, "name", right, "name").collect()}
    assert found == {" Acme Clinic\t": ("\nACME clinic!", "acme clinic\t", "\nacme clinic", 1.0), "A\u00a0B": ("ab", "ab", "ab", 1.0)}


def test_names_on_both_sides_are_not_compared_with_all_others(spark, monkeypatch):
    def no_left_names(pdf):
        assert (pdf["side"] == 1).all()
        return pd.DataFrame(columns=["left_clean", "right_clean", "right_name", "jaro_winkler"], dtype=object)

    monkeypatch.setattr(linkage, "_score_block", no_left_names)
    names = spark.createDataFrame([("Acme Clinic",), ("ACME clinic!",), ("Northern Hospital",)], "name string")
    found = {r.left_name: (r.right_name, r.jaro_winkler) for r in best_matches(names, "name", names, "name").collect()}
    assert found == {"Acme Clinic": ("ACME clinic!", 1.0), "ACME clinic!": ("ACME clinic!", 1.0), "Northern Hospital": ("Northern Hospital", 1.0)}


def test_partner_names_from_a_delivered_file(spark, workdir):
    # Made-up partner file with a quoted line break, a doubled quote and an entry without an id.
    with open(f"{workdir}/partner.csv", "w", encoding="utf-8") as handle:
        handle.write('entry_id,ship_to_acct_no,partner_340b_id,entity_name\n1,007,E1,"St. Mary\nHospital, ""North"""\n2,008,E2,Other Name\n'
                     '3,009,E9,Nobody\n4,010,E3,\n5,011,,Lost\n')
    registry = spark.createDataFrame([("E1", "ST MARY HOSPITAL NORTH"), ("E2", "Quite Different"), ("E3", "Third")], "entity_id string, entity_name string")
    t = Tables(spark, overrides={"entity_registry": registry, "partner_names": read_partner_file(spark, f"{workdir}/partner.csv")})
    found = {r.entry_id: r for r in partner_name_check(t).collect()}
    assert {i: r.verdict for i, r in found.items()} == {1: "agrees", 2: "differs", 3: "unknown", 4: "unnamed"}
    assert found[1].ship_to_acct_no == "007" and found[1].jaccard == 1.0 and found[4].jaro_winkler is None
    assert found[2].jaro_winkler == pytest.approx(round(slow_score("other name", "quite different"), 6))


def test_suggested_ids_come_from_the_accepted_match(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    accepted = {r.left_name: r.right_name for r in jobs.fuzzy_accepted_matches(spark, base).collect()}
    registry = spark.read.parquet(f"{base}/entity_registry.parquet").collect()
    ids = {e.entity_id for e in registry}
    live = [a for a in spark.read.parquet(f"{base}/accounts.parquet").collect()
            if (a.status or "").upper() == "ACTIVE" and a.cust_chn_id not in (None, "989") and a.acct_classification in ("003", "004", "005")]
    want = {a.cust_acct_id: sorted(e.entity_id for e in registry if e.entity_name == accepted[a.cust_acct_name])
            for a in live if a.phs_340b_id not in ids and a.cust_acct_name in accepted}
    found = jobs.entity_id_suggestions(spark, base).collect()
    assert want and {r.cust_acct_id: r.candidate_ids for r in found} == want
    assert all(r.suggested_id == (r.candidate_ids[0] if len(r.candidate_ids) == 1 else None) for r in found)


def test_accept_thresholds_and_block_words(spark):
    # Made-up name pairs for the test.
    best = spark.createDataFrame(
        [("Red Widget", "Red Ring", "red widget", "red ring", 0.5),
         ("Martha", "Marhta", "martha", "marhta", 0.922222),
         ("Acme Clinic Inc", "Acme Inc", "acme clinic inc", "acme inc", 0.9),
         ("", "X", "", "x", 0.0)],
        "left_name string, right_name string, left_clean string, right_clean string, jaro_winkler double")
    kept = {r.left_name: r for r in accept(best).collect()}
    assert kept["Red Widget"].jaccard == pytest.approx(1 / 3, abs=1e-6)
    assert "Martha" not in kept
    assert "" not in kept
    blocked = {r.left_name: r for r in accept(best, block_words=["INC"]).collect()}
    assert blocked["Acme Clinic Inc"].left_clean == "acme clinic "
    assert blocked["Acme Clinic Inc"].jaccard == pytest.approx(0.5, abs=1e-6)


def test_blocked_matches_only_score_shared_tokens(spark):
    # Made-up names for the test.
    left = spark.createDataFrame([("North Clinic",), ("Zeta",)], "n string")
    right = spark.createDataFrame([("North Hospital",), ("Clinic West",), ("Zetb",)], "n string")
    rows = {r.left_name: r for r in blocked_matches(left, "n", right, "n").collect()}
    assert set(rows) == {"North Clinic"}
    assert rows["North Clinic"].right_name in {"North Hospital", "Clinic West"}


def test_blocked_matches_score_tokens_that_every_name_has(spark):
    # Made-up names for the test; all of them share a token, which fills several blocks.
    left = spark.createDataFrame([(f"clinic {chr(97 + i) * 4}",) for i in range(9)], "n string")
    right = spark.createDataFrame([(f"{chr(97 + i) * 4} clinic",) for i in range(9)] + [("clinic eeee x",)], "n string")
    pick = lambda df: {r.left_name: (r.right_name, r.jaro_winkler) for r in df.collect()}
    assert pick(blocked_matches(left, "n", right, "n", block_size=3)) == pick(best_matches(left, "n", right, "n"))
