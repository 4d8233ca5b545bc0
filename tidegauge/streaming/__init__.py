"""Structured Streaming jobs.

Each job reads its input as a file stream, processes all available files and returns its output
table. Call it again with the same ``output`` to resume from the checkpoint.
``files_per_batch`` limits the micro-batch size and never affects the results.

Spark replays interrupted batches, so every batch is applied idempotently. No job drops late data
with a watermark: where past dates can still change, the stored table serves as the state, and only
the partitions affected by a batch are read.
"""
