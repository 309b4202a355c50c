"""Jobs to ingest, chart and verify gridded weather forecasts."""
