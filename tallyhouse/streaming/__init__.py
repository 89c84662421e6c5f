"""Streaming jobs that update tables as files and filings arrive.

Filings can arrive months late and must still be included, so no job uses a watermark. Results are independent of input
batching, arrival order and restarts.
"""
