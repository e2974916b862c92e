"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the job that applies it to a
folder of tables. Nothing outside this package imports it.
"""
