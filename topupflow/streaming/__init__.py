"""Structured Streaming: the topic source, the per-batch report application, running totals and batch handlers."""
