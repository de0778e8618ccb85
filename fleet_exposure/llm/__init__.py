"""Preparing text and embedding collections for training language models.

Each module holds one operator over DataFrames: near-duplicate search,
tokenizing, extraction, filtering, scoring and mixing. ``queries`` applies
them to a folder of tables.
"""
