"""assay: load, clean, reconcile and audit business data on stock Spark.

The package moves delivered files through bronze, silver and gold tables
(quality quarantine, deduplication, change capture, effective-dated history),
reconciles counts across the layers, links records by fuzzy name similarity,
classifies a flattened profit hierarchy by rules, and builds account and
contract compliance reports for a drug-pricing programme.

Everything is expressed as DataFrame plans so Catalyst can prune, push down
and choose join strategies; Python runs inside tasks only where a built-in
expression cannot state the semantics (the name-similarity score).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
