"""Structured Streaming jobs: landed files and weekly order extracts as they arrive.

Every job reads a file source, keeps its progress in a checkpoint folder and
writes through ``foreachBatch`` into versioned tables keyed by the batch id,
so a replayed batch finds its earlier write instead of applying twice.
"""
