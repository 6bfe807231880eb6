"""feedyard: polled weather and bike-share feeds turned into tested tables on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (relational
building blocks), ``sources`` (landing tables, ingestion, publishing), ``plans``
(models and analyses), ``streaming`` (continuous jobs). ``feedyard.jobs`` holds
one runnable entry point per job.
"""
