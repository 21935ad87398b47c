"""Incremental versions of the jobs over landing streams and daily batches.

Streaming jobs are Structured Streaming queries: stateful de-duplication of
re-delivered rows within a watermark, stateful aggregation, and a
``foreachBatch`` sink that writes each micro-batch's updated rows under its
batch id.  A replayed batch overwrites its own folder with the same rows, so
restarting from the checkpoint neither loses nor repeats counts.
"""
