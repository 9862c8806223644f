"""Job entry points. Each is a function ``job(spark, source, ...)`` that returns its main result.

``source`` or ``data_dir`` is a directory of input tables; ``source`` may also be an ``Archive``, for
example one backed by raw files. Jobs that write output take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
