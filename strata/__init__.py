"""Layered tables from raw feed files on Apache Spark.

Bronze keeps feeds typed and stamped with lineage, silver conforms and
deduplicates them, gold publishes reporting tables. See ``strata.jobs`` for
runnable jobs and ``strata.plans`` for the transforms they are built from.
"""
