"""Queries over the cell-table export ``wide_cells`` and the request log ``cell_requests``."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.functions.text import decode_utf8
from tidewell.operators import cells as cl
from tidewell.session import unique_name
from tidewell.sources.catalog import ensure_table, save_table
from tidewell.sources.tables import read_table

log = logging.getLogger(__name__)

#: Versions kept per cell by ``cell_version_trim``.
TRIM_VERSIONS = 3
#: The session's column, get key and scan range (row keys compare as unsigned bytes).
SESSION_FAMILY, SESSION_QUALIFIER = "c1", "c11"
SESSION_GET_KEY = b"00010730257914.5"
SESSION_SCAN_START, SESSION_SCAN_STOP = b"00010", b"00010730363610.4"


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wide_cells")


def _requests(spark: SparkSession, folder: str, op: str) -> DataFrame:
    return read_table(spark, folder, "cell_requests").where(F.col("op") == op)


def cell_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every cell."""
    return cl.latest(_cells(spark, folder))


CELL_LATEST_SNAPSHOT_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM wide_cells GROUP BY row_key, family, qualifier
"""


def cell_version_trim(spark: SparkSession, folder: str) -> DataFrame:
    """At most the three newest versions of each cell."""
    return cl.trim_versions(_cells(spark, folder), TRIM_VERSIONS).select(*cl.VERSION_KEY, "value")


CELL_VERSION_TRIM_SQL = """
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, dense_rank() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
  FROM (SELECT DISTINCT * FROM wide_cells) d) x
WHERE r <= 3
"""


def cell_row_width(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, versions and value bytes of every row."""
    return cl.row_width(_cells(spark, folder))


CELL_ROW_WIDTH_SQL = """
SELECT row_key, count(DISTINCT (family, qualifier))::BIGINT AS columns, count(*)::BIGINT AS versions,
       sum(octet_length(value))::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM wide_cells) d GROUP BY row_key
"""


def cell_family_qualifier_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys, versions and value bytes per column."""
    return cl.column_census(_cells(spark, folder))


CELL_FAMILY_QUALIFIER_CENSUS_SQL = """
SELECT family, qualifier, count(DISTINCT row_key)::BIGINT AS row_keys, count(*)::BIGINT AS versions,
       sum(octet_length(value))::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM wide_cells) d GROUP BY family, qualifier
"""


def cell_batch_get(spark: SparkSession, folder: str) -> DataFrame:
    """Every get request answered with the newest value of its cell."""
    return cl.get_cells(_cells(spark, folder), _requests(spark, folder, "get"))


CELL_BATCH_GET_SQL = """
SELECT r.request_id, utf8_replace(c.value) AS value
FROM (SELECT * FROM cell_requests WHERE op = 'get') r
LEFT JOIN (SELECT row_key, family, qualifier, arg_max(value, version) AS value
           FROM wide_cells GROUP BY ALL) c USING (row_key, family, qualifier)
"""


def cell_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every scan request answered with the newest value per row key in its range."""
    return cl.scan_cells(_cells(spark, folder), _requests(spark, folder, "scan"))


CELL_BATCH_SCAN_SQL = """
SELECT r.request_id, c.row_key, utf8_replace(c.value) AS value
FROM (SELECT * FROM cell_requests WHERE op = 'scan') r
JOIN (SELECT row_key, family, qualifier, arg_max(value, version) AS value FROM wide_cells GROUP BY ALL) c
  ON c.family = r.family AND c.qualifier = r.qualifier AND c.row_key >= r.row_key AND c.row_key < r.stop_key
"""


def cell_batch_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delete requests and show what remains of each targeted cell."""
    targets = cl.delete_targets(_requests(spark, folder, "delete"))
    _, touched = cl.apply_deletes(_cells(spark, folder), targets)
    return cl.deletion_report(targets, touched)


CELL_BATCH_DELETE_SQL = """
WITH t AS (SELECT row_key, family, qualifier, min(max_versions) AS m
           FROM cell_requests WHERE op = 'delete' GROUP BY ALL),
     v AS (SELECT d.*, t.m, row_number() OVER (PARTITION BY d.row_key, d.family, d.qualifier
                                               ORDER BY d.version DESC) AS r
           FROM (SELECT DISTINCT * FROM wide_cells) d JOIN t USING (row_key, family, qualifier))
SELECT t.row_key, t.family, t.qualifier, utf8_replace(v.value) AS value_after
FROM t LEFT JOIN v ON v.row_key = t.row_key AND v.family = t.family AND v.qualifier = t.qualifier
                  AND v.r = 2 AND (t.m IS NULL OR t.m >= 2)
"""


def cell_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create a cell table from the export (each version once, in row-key order) unless it
    exists, then read it back.  A second load with other rows leaves it unchanged."""
    name = unique_name("cells")
    export = cl.distinct_versions(_cells(spark, folder))
    ensure_table(spark, name, export, sort_by=["row_key"], properties={"cell.families": SESSION_FAMILY})
    ensure_table(spark, name, export.limit(0))
    return spark.table(name).select(*cl.VERSION_KEY, "value")


CELL_TABLE_LOAD_SQL = "SELECT DISTINCT row_key, family, qualifier, version, value FROM wide_cells"


def _timed(label: str, df: DataFrame) -> DataFrame:
    start = time.perf_counter()
    n = df.count()
    log.info("%s: %d rows in %.0f ms", label, n, (time.perf_counter() - start) * 1000)
    print(f"{label}: {n} rows in {(time.perf_counter() - start) * 1000:.0f} ms")
    return df


def cell_store_session(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Ensure the cell table, get one row's c1:c11 and scan c1:c11 over a key range, timing both.

    ``table_name`` names the table to keep between sessions: it is loaded from the export only
    where it is missing.  Without a name the session loads a table of its own.
    """
    name = table_name or unique_name("cell_store")
    ensure_table(spark, name, cl.distinct_versions(_cells(spark, folder)), sort_by=["row_key"],
                 properties={"cell.families": SESSION_FAMILY})
    column = (F.col("family") == SESSION_FAMILY) & (F.col("qualifier") == SESSION_QUALIFIER)
    table = spark.table(name).where(column)
    got = cl.latest(table.where(F.col("row_key") == F.lit(SESSION_GET_KEY)))
    get_row = (
        spark.range(1)
        .select(F.lit("get").alias("op"), F.lit(SESSION_GET_KEY).alias("row_key"))
        .join(got.select("row_key", "value"), "row_key", "left")
        .select("op", "row_key", decode_utf8("value").alias("value"))
    )
    in_range = (F.col("row_key") >= F.lit(SESSION_SCAN_START)) & (F.col("row_key") < F.lit(SESSION_SCAN_STOP))
    scan_rows = cl.latest(table.where(in_range)).select(
        F.lit("scan").alias("op"), "row_key", decode_utf8("value").alias("value")
    )
    _timed("get", get_row)
    _timed("scan", scan_rows)
    return get_row.unionByName(scan_rows)


CELL_STORE_SESSION_SQL = """
SELECT 'get' AS op, '\\x30\\x30\\x30\\x31\\x30\\x37\\x33\\x30\\x32\\x35\\x37\\x39\\x31\\x34\\x2E\\x35'::BLOB AS row_key,
       (SELECT utf8_replace(arg_max(value, version)) FROM wide_cells
        WHERE family = 'c1' AND qualifier = 'c11' AND row_key = '00010730257914.5'::BLOB) AS value
UNION ALL
SELECT 'scan', row_key, utf8_replace(arg_max(value, version)) FROM wide_cells
WHERE family = 'c1' AND qualifier = 'c11' AND row_key >= '00010'::BLOB AND row_key < '00010730363610.4'::BLOB
GROUP BY row_key
"""


def cell_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    """All gets, scans and deletes replayed in request-time order, reads seeing earlier deletes."""
    return cl.replay_requests(_cells(spark, folder), read_table(spark, folder, "cell_requests"))


#: Regions a cell table is pre-split into.
REGIONS = 16


def cell_region_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Split points cutting the cell table's row keys into 16 near-equal contiguous regions."""
    return cl.region_splits(_cells(spark, folder), REGIONS)


CELL_REGION_SPLITS_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM wide_cells),
     r AS (SELECT row_key, ((row_number() OVER (ORDER BY row_key)) * 16 - 1) // (count(*) OVER ()) AS region FROM k),
     g AS (SELECT region::INT AS region, min(row_key) AS start_key, count(*)::BIGINT AS row_keys FROM r GROUP BY 1)
SELECT region, start_key, lead(start_key) OVER (ORDER BY region) AS stop_key, row_keys FROM g
"""


#: Cell columns that the relational table has, as family and qualifier.
RELATIONAL_COLUMNS = {
    "c11": ("c1", "c11"),
    "c12": ("c1", "c12"),
    "c13": ("c1", "c13"),
    "status": ("c1", "status"),
    "price": ("c1", "price"),
    "note": ("c2", "note"),
}


def cell_relational_table(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """The cell table as a catalog table for SQL: a row per row key, a column per mapped cell column."""
    name = table_name or unique_name("cells_relational")
    save_table(cl.relational(_cells(spark, folder), RELATIONAL_COLUMNS), name)
    return spark.table(name)


CELL_RELATIONAL_TABLE_SQL = """
WITH newest AS (SELECT row_key, family || ':' || qualifier AS c, utf8_replace(arg_max(value, version)) AS v
                FROM wide_cells GROUP BY row_key, family, qualifier)
SELECT row_key, max(v) FILTER (WHERE c = 'c1:c11') AS c11, max(v) FILTER (WHERE c = 'c1:c12') AS c12,
       max(v) FILTER (WHERE c = 'c1:c13') AS c13, max(v) FILTER (WHERE c = 'c1:status') AS status,
       max(v) FILTER (WHERE c = 'c1:price') AS price, max(v) FILTER (WHERE c = 'c2:note') AS note
FROM newest WHERE c IN ('c1:c11', 'c1:c12', 'c1:c13', 'c1:status', 'c1:price', 'c2:note') GROUP BY row_key
"""


def cell_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The cells that each UTC day changed, with their values before and after."""
    return cl.daily_changes(_cells(spark, folder))


CELL_DAILY_CHANGES_SQL = """
WITH d AS (SELECT (make_timestamptz(version * 1000) AT TIME ZONE 'UTC')::DATE AS day, row_key, family, qualifier,
                  max(version) AS version, arg_max(value, version) AS value FROM wide_cells GROUP BY ALL),
     o AS (SELECT *, lag(value) OVER w AS old_value, lag(version) OVER w AS old_version FROM d
           WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY day))
SELECT day, row_key, family, qualifier, old_value, value AS new_value, version FROM o
WHERE old_version IS NULL OR old_value IS DISTINCT FROM value
"""
