"""Structured Streaming jobs over arriving flight deliveries and text lines.

Sources are folders of parquet (or any file format) that grow as data lands;
every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows.

Keyed results that must be *upserted* (the typed feature table, current
cluster assignments, running word counts) are kept as change sets: every
micro-batch appends to its own folder ``changes/batch_id=N``; a replay
appends identical rows, which the merge collapses, so nothing is deleted.  Readers merge the change sets (latest
version per key), which makes the result independent of batch sizes and of
the order in which versions of one key arrive.  ``compact`` folds the change
sets into one snapshot.
"""
