"""Structured Streaming versions of the operators.

Each function takes a streaming DataFrame and a :class:`~tallymill.streaming.target.StreamTarget`, and returns the
started query. Checkpoints are stored with the results, and every micro-batch is applied exactly once, even on replay.
"""
