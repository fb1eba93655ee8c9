"""Preparation of language-model training text: filtering, deduplication, decontamination, packing.

Each module holds one operator on DataFrames; :mod:`videorank.llm.queries` applies them to the
tables of a data folder.
"""
