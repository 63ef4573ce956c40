"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names, so it can be used on any table;
:mod:`tessera.llm.jobs` applies them to a folder of Parquet tables.
"""
