"""Operators for preparing language-model training data as Spark jobs.

Each module holds one operator: packing, language identification, near-duplicate
search on vectors and on texts, chat formatting, toxicity scoring, byte-pair
encoding, license detection, exact nearest-code search and sharding.
``queries`` applies them to whole tables.
"""
