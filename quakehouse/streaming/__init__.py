"""Structured Streaming jobs that incrementally update tables from a landing folder or the notice feed.

A notice can revise an event of any age, so no watermark delay could safely drop late rows or state. These jobs
therefore keep no state on the executors. Each micro-batch is reduced and written to a journal partitioned by period,
and the result is recomputed for the affected days. A batch retried after a failure overwrites its own rows, so
processing is idempotent, and the result does not depend on arrival order.
"""
