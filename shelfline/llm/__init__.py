"""Preparing text for language-model training.

Each module holds one operator over a table of texts: byte-pair encoding,
toxicity and language scoring, quality rules, near-duplicate and
repeated-passage removal, fingerprints, language-model scoring, chat
formatting and sequence packing. ``jobs`` runs them over a folder of tables.
"""
