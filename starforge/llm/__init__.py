"""Preparation of training text: selection, deduplication, screening, tokens.

Each module holds one operator on plain DataFrames; :mod:`starforge.llm.queries`
applies them with production settings to a folder of tables.
"""
