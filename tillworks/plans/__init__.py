"""Named queries over raw Parquet tables: ``plan(spark, data_dir)`` returns a DataFrame.

A plan only wires tables to operators, models and jobs. Plans that write output accept an
``output_dir``, which defaults to a new directory in the shared scratch space.
"""
