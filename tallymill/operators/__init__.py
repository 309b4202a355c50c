"""DataFrame transformations parameterized by column names and thresholds."""
