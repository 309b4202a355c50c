"""Jobs for file ingestion, format conversion, partitioning and synthetic data generation."""
