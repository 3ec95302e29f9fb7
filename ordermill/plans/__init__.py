"""Batch jobs, with one package per subject area.

A job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write also take
``output_dir``. Each job delegates to a DataFrame transformation defined alongside it, so the same
report can run on source or published tables. A ``.sql`` file with the same name as a job contains
its reference query, and the tests compare the two results.
"""
