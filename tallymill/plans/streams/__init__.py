"""Streaming jobs that replay the stored tables.

Each job processes all available data in micro-batches and returns its latest published result. Rerunning with the
same ``output`` resumes from the checkpoint.
"""
