"""Structured Streaming jobs that incrementally update tables as files arrive.

Records can arrive decades late and must still be counted, so no job uses a watermark. Each job produces
the same result regardless of arrival order, batch size or number of restarts.
"""
