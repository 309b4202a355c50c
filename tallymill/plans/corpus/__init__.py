"""Word statistics for a text corpus."""
