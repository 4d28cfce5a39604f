"""retailflow: clean, repair, validate, publish and report on retail sales exports with Spark.

Every operator is a plain function from DataFrame(s) to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans the whole job and the work
spreads over the cluster. ``retailflow.jobs`` holds one entry point per query,
each taking ``(spark, data_dir)`` and reading the tables it needs from that folder.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming", "jobs"]
