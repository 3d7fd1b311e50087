"""Checkpointed Structured Streaming forms of the jobs.

Sinks are written per micro-batch under the batch id, so a batch replayed after a
restart overwrites its own output instead of adding to it; together with the source
offsets and state in the checkpoint this gives exactly-once table content.
"""
