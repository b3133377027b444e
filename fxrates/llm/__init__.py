"""Preparation of language-model training data: text cleaning, deduplication, scoring and packing.

Each module holds one operator over DataFrames of documents or vectors;
``queries`` applies them to a folder of tables. Nothing outside this
subpackage depends on it.
"""
