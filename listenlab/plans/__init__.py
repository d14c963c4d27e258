"""Table-level jobs: each reads the tables of a data folder and chains the operators.

Every function here takes ``(spark, data_dir, ...)`` and returns a DataFrame; the
write steps of the ingest jobs live in ``listenlab.plans.runs``.
"""
