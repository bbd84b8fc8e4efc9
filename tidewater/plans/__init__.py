"""End-to-end jobs.

Each module offers the building blocks of its jobs (start an ingest, apply a
batch of changes) and one function per job that runs it over a folder of
captured input tables, ``<data_dir>/<table>.parquet``, in a fresh workspace
and returns its result as a DataFrame.
"""
