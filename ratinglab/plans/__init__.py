"""Batch jobs. Each reads its tables from `data_dir`, applies operators and returns a DataFrame.

Jobs that write output also take `out_dir`, which defaults to a new directory under the session's
shared directory. Jobs that can be expressed in plain SQL have an equivalent query in `sql/`.
"""
