"""Gridded weather forecasts as long-format tables.

A grid table has one row per run (``run_time``), step (``step_h`` hours ahead), field (``short_name``,
``level_type``, ``level``) and node (``lat``, ``lon``), with its ``value``. Node coordinates are multiples of a quarter
degree, which floats represent exactly, so they are safe join keys. Input may contain duplicate rows, which are
counted once.
"""
