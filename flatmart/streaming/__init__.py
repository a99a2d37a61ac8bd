"""Streaming jobs that update tables incrementally as files arrive.

Each job returns a configured writer for `arrivals.start` to run. No job uses a watermark, so late
sales are never dropped. Results are independent of batch boundaries, arrival order and restarts.
"""
