"""Operators for preparing language-model training text: filtering, deduplication, decontamination,
mixing, sharding, language identification and scoring.

Each module holds one operator as functions over DataFrames; ``jobs`` has one entry point per
operator, taking (spark, tables_dir).  Nothing else in the library imports this package.
"""
