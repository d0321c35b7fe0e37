"""Structured Streaming jobs: the order change feed and the landing log read as streams.

Every job keeps a checkpoint folder, so a restart resumes after the last
completed micro-batch and never counts or applies a row twice. Results are
written per micro-batch into new, committed folders (``foreachBatch``), so a
re-run batch only adds an identical copy that readers resolve.
"""
