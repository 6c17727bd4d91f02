"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or pages) and the job that
applies it to the stored tables. Operators read only the id, text and key columns they
name, so other columns of the input never clash with their own.
"""
