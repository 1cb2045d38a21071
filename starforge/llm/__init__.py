"""Operators for preparing text corpora: identification, deduplication, scanning, tokenising.

Every operator takes and returns DataFrames. Those that run Python do so on Arrow batches, cut
into slices of a few megabytes of text, so that a task's memory does not grow with its partition.
"""
