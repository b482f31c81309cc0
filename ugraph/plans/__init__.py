"""Whole jobs and table-level queries over a folder of Parquet tables.

Every public function here takes ``(spark, tables_dir, ...)`` where
``tables_dir`` holds ``prob_edges.parquet`` and the other input tables, and
returns a DataFrame.  Jobs that publish a table also take ``output_dir``;
when it is omitted they write below the session's checkpoint folder.
"""
