"""Operators that prepare text corpora for language-model training.

Each module holds one operator (mixing, classification, near-duplicate search,
resharding, scoring, ...).  ``jobs`` applies them to a folder of tables.
"""
