"""The retail, epidemic and housing jobs, built from the operators.

Each query function takes ``(spark, data_dir, ...)``: ``data_dir`` is the
folder holding the input tables (``<name>.parquet``), and keyword parameters
carry the query's options.  Functions return lazy DataFrames; the caller picks
the action (write, collect, count).
"""
