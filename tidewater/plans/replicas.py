"""Jobs over the history of order lines, and over copies of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.comparison import compare_copies
from tidewater.operators.history import changed_values, counted_events, daily_book, validity_periods
from tidewater.operators.mutations import MergeCardinalityError, merge_changes
from tidewater.operators.order_lines import usable_change_events
from tidewater.operators.profile import field_profile
from tidewater.plans.changes import CDC_APPLY_SQL, cdc_apply
from tidewater.plans.mutations import MERGE_UPSERT_SQL, merge_source
from tidewater.plans.order_lines import CHANGE_EVENTS_SQL, CURRENT_STATE_SQL, order_line_current_state
from tidewater.schemas import MONEY, ORDER_LINE_FIELDS, ORDER_LINE_INT_FIELDS, ORDER_LINE_MONEY_FIELDS, SAMPLE_TABLE
from tidewater.session import input_table

FEEDS = {"trade_records": ("data", "arrival_ts"), "order_envelopes": ("data", "arrival_ts"),
         "order_topic": ("value", "msg_ts"), "file_notices": ("data", "arrival_ts")}


def order_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order line, with the operation that made it and its period of validity."""
    images = [name.lower() for name in ORDER_LINE_FIELDS if name != "LINE_ID"]
    events = counted_events(usable_change_events(input_table(spark, data_dir, "order_envelopes")), "line_id", "change_ts",
                            "transaction_id", [*images, "operation"])
    return validity_periods(events, "line_id", "change_ts", F.col("operation") == "delete")


def order_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that changed in an order line, with its old and new value and the time of the change."""
    columns = [name.lower() for name in ORDER_LINE_FIELDS if name != "LINE_ID"]
    return changed_values(order_line_versions(spark, data_dir), "line_id", columns)


def product_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, units and sales that each product has on the books at the end of every day that changed them."""
    return daily_book(order_line_versions(spark, data_dir), "product_id", "quantity", "unit_price")


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that arrive on each stream, to notice when senders change their messages."""
    feeds = [input_table(spark, data_dir, feed).select(F.lit(feed).alias("feed"), F.col(payload).alias("payload"),
                                                       F.col(arrival).cast("timestamp").alias("arrival"))
             for feed, (payload, arrival) in FEEDS.items()]
    records = feeds[0]
    for feed in feeds[1:]:
        records = records.unionByName(feed)
    return field_profile(records)


def merge_change_feed(spark: SparkSession, data_dir: str, batch_no: int | None = None) -> DataFrame:
    """Net row changes that merging a source makes to the sample table; none if the merge fails."""
    target = input_table(spark, data_dir, "mutable_rows").select(*SAMPLE_TABLE.names)
    source = merge_source(spark, data_dir, batch_no)
    try:
        return merge_changes(target, source, "id")
    except MergeCardinalityError:
        return merge_changes(target, source.limit(0), "id")


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that differ between the copy kept from change files and the one kept from the event stream."""
    types = {name: "bigint" for name in ORDER_LINE_INT_FIELDS} | {name: MONEY for name in ORDER_LINE_MONEY_FIELDS}
    columns = {name.lower(): lambda value, kind=types.get(name, "date"): value.cast(kind)
               for name in ORDER_LINE_FIELDS if name != "LINE_ID"}
    files = cdc_apply(spark, data_dir)
    return compare_copies(files.toDF(*[name.lower() for name in files.columns]), order_line_current_state(spark, data_dir),
                          "line_id", columns, ("files", "stream"))


# Reference SQL (DuckDB) for the versions of order lines.
ORDER_LINE_VERSIONS_SQL = CHANGE_EVENTS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY LINE_ID, change_ts ORDER BY tx DESC NULLS LAST,
         LINE_NUMBER DESC, ORDER_ID DESC, PRODUCT_ID DESC, QUANTITY DESC, UNIT_PRICE DESC, DISCOUNT DESC,
         SUPPLY_COST DESC, TAX DESC, ORDER_DATE DESC, op DESC) AS rn
  FROM typed WHERE LINE_ID IS NOT NULL),
periods AS (SELECT *, lead(change_ts) OVER (PARTITION BY LINE_ID ORDER BY change_ts NULLS FIRST) AS valid_to
            FROM ranked WHERE rn = 1)
SELECT LINE_ID, LINE_NUMBER, ORDER_ID, PRODUCT_ID, QUANTITY, UNIT_PRICE, DISCOUNT, SUPPLY_COST, TAX, ORDER_DATE, op,
       change_ts AS valid_from, valid_to
FROM periods WHERE op <> 'delete'
"""

# Reference SQL (DuckDB) for the values that changed between a version and the one it replaced.
_SHOWN = {name: f"CAST({{0}}.{name} AS VARCHAR)" for name in (field.lower() for field in ORDER_LINE_FIELDS if field != "LINE_ID")}
_SHOWN |= {name.lower(): f"regexp_replace(CAST({{0}}.{name} AS VARCHAR), '\\.?0+$', '')" for name in ORDER_LINE_MONEY_FIELDS}
ORDER_LINE_AUDIT_SQL = f"WITH v AS ({ORDER_LINE_VERSIONS_SQL})" + " UNION ALL ".join(
    f"""
SELECT n.line_id, n.valid_from AS changed_at, '{name}' AS column_name, {shown.format('o')} AS old_value, {shown.format('n')} AS new_value
FROM v n JOIN v o ON n.line_id = o.line_id AND n.valid_from = o.valid_to WHERE n.{name} IS DISTINCT FROM o.{name}"""
    for name, shown in _SHOWN.items())

# Reference SQL (DuckDB) for what each product has on the books at the end of each day with a change.
PRODUCT_ORDER_BOOK_SQL = f"""
WITH v AS ({ORDER_LINE_VERSIONS_SQL}),
days AS (SELECT product_id, CAST(valid_from AS DATE) AS book_date FROM v WHERE valid_from IS NOT NULL
         UNION SELECT product_id, CAST(valid_to AS DATE) FROM v WHERE valid_to IS NOT NULL)
SELECT d.product_id, d.book_date, COUNT(v.line_id) AS lines, CAST(SUM(v.quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(v.quantity AS DECIMAL(10,0)) * CAST(v.unit_price AS DECIMAL(27,10))) AS DECIMAL(38,10)) AS sales
FROM days d LEFT JOIN v ON v.product_id IS NOT DISTINCT FROM d.product_id
  AND (v.valid_from IS NULL OR v.valid_from < d.book_date + INTERVAL 1 DAY)
  AND (v.valid_to IS NULL OR v.valid_to >= d.book_date + INTERVAL 1 DAY)
GROUP BY ALL
"""

# Reference SQL (DuckDB) for the net changes of a merge.
MERGE_CHANGE_FEED_SQL = f"""
WITH signed AS (SELECT id, name, dt, hh, 1 AS n FROM ({MERGE_UPSERT_SQL})
                UNION ALL SELECT id, name, dt, hh, -1 FROM mutable_rows)
SELECT id, name, dt, hh, CASE WHEN SUM(n) > 0 THEN 'insert' ELSE 'delete' END AS change, CAST(abs(SUM(n)) AS BIGINT) AS copies
FROM signed GROUP BY id, name, dt, hh HAVING SUM(n) <> 0
"""

_COLUMNS = [name.lower() for name in ORDER_LINE_FIELDS if name != "LINE_ID"]
_DIFFERS = {name: f"f.{name} IS DISTINCT FROM s.{name}" for name in _COLUMNS}
_DIFFERS["order_date"] = "CAST(f.order_date AS DATE) IS DISTINCT FROM s.order_date"

# Reference SQL (DuckDB) for the order lines in which the two copies differ.
REPLICA_RECONCILIATION_SQL = f"""
WITH f AS ({CDC_APPLY_SQL}), s AS ({CURRENT_STATE_SQL}),
d AS (SELECT coalesce(f.line_id, s.line_id) AS line_id,
             CASE WHEN s.line_id IS NULL THEN 'files_only' WHEN f.line_id IS NULL THEN 'stream_only' ELSE 'different' END AS status,
             concat_ws(',', {', '.join(f"CASE WHEN {test} THEN '{name}' END" for name, test in _DIFFERS.items())}) AS names
      FROM f FULL JOIN s ON f.line_id = s.line_id)
SELECT line_id, status, CASE WHEN status = 'different' THEN names END AS differing FROM d
WHERE status <> 'different' OR names <> ''
"""
