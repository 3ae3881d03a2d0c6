"""Structured Streaming jobs that consume the price feed and the model's replies.

A price message may arrive months late and must still be processed, so no watermark could safely
evict Spark's streaming state. These jobs keep their state in store tables instead and read back
only the days that a micro-batch affects. Batch processing is idempotent, which gives exactly-once
results across restarts.
"""
