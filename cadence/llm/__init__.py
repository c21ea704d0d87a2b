"""Operators that prepare text for training language models: quality, duplicates, leaks, tokens.

Each module holds one operator and the job that runs it over a folder of
tables. Texts are worked on in Arrow batches inside Spark tasks; everything
that compares documents with each other is a Spark join or grouping.
"""
