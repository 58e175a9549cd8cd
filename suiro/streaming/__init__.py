"""Structured Streaming wrappers: file ingestion, incremental change
application, news appends and vector indexing, forecast merges.

Streams run with ``trigger(availableNow=True)``: they drain what has landed,
stop, and resume from their checkpoint on the next run.  Stateful steps run
in ``foreachBatch`` and store every result under the batch id, so a
replayed batch rewrites the same folders instead of adding duplicates.
"""
