"""Job entry points. Each is called as ``job(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Jobs that write tables also accept ``out_dir``, which
defaults to a temporary directory under ``spark.checkpoint.dir``, kept until the application exits.
"""
