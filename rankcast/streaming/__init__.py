"""Streaming jobs that incrementally update stored tables as files arrive in the feeds.

Corrections can arrive years late, so no watermark is safe. The streaming queries are therefore
stateless: each micro-batch is merged into stored tables, reading and rewriting only the affected
partitions. The tables record the last committed batch ID, so replays are idempotent.

Each job processes all available input and returns its table. Rerunning with the same ``output_dir``
resumes from the checkpoint. See ``TriggerConfig`` to limit the batch size or run indefinitely.
"""
