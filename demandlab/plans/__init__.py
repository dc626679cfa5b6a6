"""End-to-end jobs: each reads the raw tables below a folder and returns its result.

Every job takes ``(spark, data_dir)`` and uses the default run parameters
(``RunConfig()``); the operators they call take every parameter explicitly.
"""
