"""Streaming jobs that update tables as bars, loads and predictions arrive.

Corrections must be applied however late they arrive, so there are no watermarks. To avoid unbounded
streaming state, the full bar history is stored in partitioned tables, and each micro-batch reads
only the partitions it affects. Batches are idempotent, and final results do not depend on batch
boundaries or arrival order.
"""
