"""The jobs: models, checks, questions, rollups, ingestion, file audits and incremental upkeep.

Each job has a transform over DataFrames and a ``run_*`` function of ``(spark, data_dir)``
that reads the raw tables of a data folder.
"""
