"""Built-in jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write data also take an
``output`` path, which defaults to a new directory in the shared scratch space. A ``.sql`` file named after a job
contains the equivalent DuckDB query, and the tests compare the two results.
"""
