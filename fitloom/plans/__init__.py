"""Batch jobs, grouped by domain.

Every job takes a SparkSession and the directory of its input tables, and returns a DataFrame. Jobs that
write output also take ``out_dir``, their :class:`~fitloom.sources.workspace.Workspace`. Where a result can
be expressed in SQL, ``<job>.sql`` next to the job holds a DuckDB reference query that the tests compare against.
"""
