"""Structured Streaming jobs.

Each job takes a streaming DataFrame and its sinks and returns a ``DataStreamWriter``. Start it with
``runner.start``, which sets the checkpoint location so the query can resume after a stop. Each output is tied
to its checkpoint: a job rejects an output that was written under a different one.
"""
