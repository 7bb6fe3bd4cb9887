"""Structured Streaming versions of the lake jobs.

Every job reads its input table as a file stream, keeps its progress in a checkpoint
below the shared ``spark.checkpoint.dir``, and runs with an ``availableNow`` trigger:
it processes whatever has arrived, in as many micro-batches as needed, and stops. Run
it again (on a schedule, or after a failure) and it resumes from the checkpoint without
losing or repeating input.

Sinks are exactly-once: the file sink for append-only feeds, and for merged results a
``foreachBatch`` writer that stores each micro-batch's contribution in partitions keyed
by the batch id (or by a key bucket), overwritten dynamically, so a replayed batch
replaces its own output instead of adding to it.
"""
