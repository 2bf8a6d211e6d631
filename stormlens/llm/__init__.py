"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface over DataFrames:
quality scoring, tokenising, URL filtering, near-duplicate linking, secret
scanning, toxicity scoring, benchmark decontamination, quality rules,
language identification, language-model scoring, cutting of repeated passages,
filter audits and the trie of conversation beginnings. ``queries`` applies them
to a folder of tables.
"""
