"""Structured Streaming jobs: edge-line upserts, a live top-k and a run-log summary.

Each job reads a folder of delivered files with ``readStream``, keeps its
source progress and de-duplication state in a checkpoint folder, and
applies every micro-batch through ``foreachBatch`` with an idempotent
commit (``ugraph.streaming.commits``), so a stop and restart neither repeats
nor skips input.
"""
