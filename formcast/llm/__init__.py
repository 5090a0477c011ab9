"""Preparation of text corpora for language models, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame.
``corpus_pipeline.py`` at the repository top chains several of them.
"""
