"""Catalog tables: definitions, appends, partition rewrites and statistics.

Tables are ordinary Parquet tables in the session catalog, partitioned by
identity on text columns, with dynamic partition overwrite set in their
options so that an overwrite replaces only the partitions it writes.
"""
