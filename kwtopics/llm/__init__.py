"""Preparation of language-model training text: filters, deduplication, sharding, packing.

Each module holds one operator that takes and returns DataFrames, and at its
end a job ``f(spark, tables_dir)`` that applies it to the ``documents``,
``pages`` or ``embeddings`` table with production settings.
"""
