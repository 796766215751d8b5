"""Preparation of text corpora for language models: deduplication, filtering, tokenising and packing.

Every operator takes and returns DataFrames; Spark partitions and shuffles the
rows, and numpy, pyarrow and the tokenizer libraries work on Arrow batches
inside tasks. ``jobs`` applies each operator to a folder of Parquet tables.
"""
