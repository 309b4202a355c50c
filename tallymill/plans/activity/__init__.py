"""Exact statistics and sketches over the activity log."""
