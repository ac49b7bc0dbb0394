"""Preparing text corpora for training: cleaning, de-duplication, mixing.

Every operator takes and returns DataFrames. Each module also holds the job
that applies its operator to a folder of tables.
"""
