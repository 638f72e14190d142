"""Batch jobs that write data: publishing, loading, importing and fact table maintenance.

Each job takes its sources and destinations as arguments. A companion ``(spark, data_dir)``
function runs it on a dataset, writes to a scratch folder instead of the production tables, and
returns the output.
"""
