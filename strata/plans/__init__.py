"""The well-registry and oil-price warehouse, built from the general operators.

Each module holds the model's transformations (DataFrame in, DataFrame out) and the
jobs that read the warehouse's input tables from a data folder and run them. A job
takes ``(spark, data_dir)`` plus keyword parameters with sensible defaults.
"""
