"""Predefined analyses that run on a directory of input tables.

Every plan is a function of `(spark, data_dir)` with optional keyword arguments, returns a
DataFrame and can be run by name from the command line. Plans that write data take an `output`
path, which defaults to a new directory under `spark.checkpoint.dir`. Plans log their reports at
INFO level.
"""
