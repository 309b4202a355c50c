"""Reporting and profiling jobs for taxi trips."""
