"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; :mod:`roadlake.llm.jobs`
runs each of them on a folder of corpus tables.  Nothing else in the library
depends on this subpackage.
"""
