"""Exact deduplication that a very common text cannot slow down.

Texts are equal when they match after lower-casing the letters A-Z.  Groups
are formed in three steps, each comparing the whole text and not just its
digest: Spark combines equal texts inside every map task, then across the
cluster within salted groups, and last the few salt winners of each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

EXACT_GROUPS_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS n
           FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(n) AS text_sha256
FROM t WINDOW w AS (PARTITION BY n)
"""


def fold_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and null as the empty text; other letters keep their case."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def combine_by_task(texts: DataFrame, salts: int) -> DataFrame:
    """One row per different text and salt, with its largest id and number of rows.

    All rows of a task share a salt, so each task sends a text once however
    often it has it, and the copies of a very common text still meet in as many
    tasks as there are salts.
    """
    salted = texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    return (salted.groupBy("text_sha256", "content", "salt")
            .agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int | None = None) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``
    (rows), ``kept`` and ``text_sha256`` (of the folded text).  Null texts are
    empty texts.  A null id loses to any other; if a group has no other, its
    rows are all kept.  Rows repeated with the same id and text are kept or
    dropped together.  Other columns of ``docs`` are ignored.

    The last step joins documents with their group by the SHA-256 of the text.
    ``salts`` is the most parts that each text's rows are split into; it
    defaults to the session's shuffle partitions, so it grows with the cluster.
    """
    salts = salts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), fold_case(F.col(text_col)).alias("content"))
    texts = texts.withColumn("text_sha256", F.sha2("content", 256))
    salted = combine_by_task(texts, salts)
    groups = (salted.groupBy("text_sha256", "content")
              .agg(F.max("winner").alias("keep_id"), F.sum("copies").alias("group_size"))
              .select("text_sha256", "keep_id", "group_size"))
    # Only ids and digests are joined; adaptive execution splits the rows of a hot digest.
    return (texts.select("doc_id", "text_sha256").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts, columns unchanged.

    The row with the largest id stays; of repeated rows with that id, one stays.
    """
    # One key of digest and id for both steps, so that the texts are shuffled once and not again to drop repeats.
    row = lambda digest, ident: F.concat(digest, F.coalesce(F.concat(F.lit(":"), ident.cast("string")), F.lit("")))
    kept = (exact_groups(docs, id_col, text_col).where("kept")
            .select(row(F.col("text_sha256"), F.col("doc_id")).alias("__row")).distinct())
    marked = docs.withColumn("__row", row(F.sha2(fold_case(F.col(text_col)), 256), F.col(id_col)))
    return marked.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
