"""Batch jobs.

Each job is a function that takes ``(spark, source, ...)`` and returns a DataFrame. ``source`` is
the input table directory or an ``Inputs`` instance. Jobs that write tables also take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``. ``as_of`` is the run
date and defaults to ``TIDEGAUGE_AS_OF``; the job fails if neither is set.
"""
