"""Bounded-size data sketches that are built in one pass and can be stored, merged and queried."""
