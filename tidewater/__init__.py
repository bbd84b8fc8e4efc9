"""tidewater: stream-to-table ingestion and partition-level table mutation on Spark.

The package turns record streams (trade messages, order-line change events and
announcements of Parquet change files) into partitioned catalog tables, keeps
those tables current with merges, updates, deletes and change application that
rewrite only the partitions they touch, and reports file, partition and write
statistics as ordinary DataFrames.

Layout:
    functions/  column expressions (payload decoding, JSON parsing, keys, dates)
    operators/  DataFrame -> DataFrame operators (projections, mutations, changes)
    sources/    record streams, file scans, literal and generated relations
    tables/     table definitions, writes, partition rewrites, statistics
    streaming/  micro-batch writers, triggers, checkpoints and progress
    plans/      end-to-end jobs built from the pieces above
"""

__all__ = ["session"]
