"""Jobs and reports, organized by subject.

Functions named ``run_...`` run batch jobs on paths, and ``start_...`` functions start streaming
jobs. A function taking ``(spark, data_dir)`` applies a job or report to the standard tables in
``data_dir`` and returns its result; a ``.sql`` file of the same name contains the equivalent
DuckDB query.
"""
