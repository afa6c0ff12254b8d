"""Streaming jobs that incrementally update a table as files arrive.

No job sets a watermark, because archive files can arrive weeks late and must still be processed.
Each batch is applied to a stored table with an idempotent, order-independent merge, so batch
boundaries, restarts and replays cannot change the result.
"""
