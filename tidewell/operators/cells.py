"""Wide-column cell tables as DataFrames.

A cell table has one row per stored cell version:
``row_key binary, family string, qualifier string, version bigint, value binary``.
Row keys compare as unsigned bytes (a shorter prefix first), which is Spark's binary order.
A read sees the newest version of a cell.  Operators return new DataFrames; nothing is
changed in place.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tidewell.functions.text import decode_utf8
from tidewell.functions.timeutil import utc_date, utc_trunc
from tidewell.operators.ranking import global_positions, running

CELL = ["row_key", "family", "qualifier"]
VERSION_KEY = [*CELL, "version"]


def distinct_versions(cells: DataFrame) -> DataFrame:
    """Each stored cell version once.  An export may repeat a version, always as an
    identical row, so a whole-row ``distinct`` (a hash aggregation) suffices."""
    return cells.select(*VERSION_KEY, "value").distinct()


def latest(cells: DataFrame) -> DataFrame:
    """The newest version of every cell: ``row_key, family, qualifier, version, value``.

    Grouping runs in (family, qualifier, row_key) order, the order range scans need, so a
    sort-based aggregation already leaves each partition sorted for them.
    """
    newest = F.max(F.struct("version", "value")).alias("_n")
    return cells.groupBy("family", "qualifier", "row_key").agg(newest).select(*CELL, "_n.version", "_n.value")


def trim_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """Keep the ``max_versions`` newest distinct versions of each cell.

    Ranking and de-duplication share one shuffle: the rank's hash partitioning by cell
    already clusters every repeated ``(cell, version)`` row.
    """
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    ranked = cells.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= max_versions)
    return ranked.drop("_r").distinct()


def daily_changes(cells: DataFrame) -> DataFrame:
    """What each UTC day changed: ``day, row_key, family, qualifier, old_value, new_value, version``.

    Only the last version of a cell's day counts, and a day that ends with the bytes it began with has
    no row.  The changes of all days, applied in order to an empty table, give the newest values.
    """
    day = utc_date(F.timestamp_millis("version")).alias("day")
    ends = cells.groupBy(*CELL, day).agg(F.max(F.struct("version", "value")).alias("new"))
    ends = ends.withColumn("old", F.lag("new").over(Window.partitionBy(*CELL).orderBy("day")))
    changed = ends.where("old is null or not (old.value <=> new.value)")
    return changed.select("day", *CELL, F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"), "new.version")


def row_width(cells: DataFrame) -> DataFrame:
    """Per row key: distinct columns, distinct versions and their value bytes.

    One shuffle by cell serves the version and cell levels; a very wide row is thereby spread
    over its columns, and only per-task partial sums travel to the row-key groups.
    """
    versions = (
        cells.select(*VERSION_KEY, F.octet_length("value").alias("_b"))
        .repartition(*CELL)
        .groupBy(*VERSION_KEY)
        .agg(F.max("_b").alias("_b"))
    )
    per_cell = versions.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_v"), F.sum("_b").alias("_b"))
    return per_cell.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("columns"),
        F.sum("_v").cast("bigint").alias("versions"),
        F.sum("_b").cast("bigint").alias("value_bytes"),
    )


def column_census(cells: DataFrame) -> DataFrame:
    """Per column (family, qualifier): row keys holding it, distinct versions, value bytes.

    A table has few columns, so each would be one hot group; cells are first reduced per
    cell (one shuffle by cell), and only per-task partial sums travel to the column groups.
    """
    versions = (
        cells.select(*VERSION_KEY, F.octet_length("value").alias("_b"))
        .repartition(*CELL)
        .groupBy(*VERSION_KEY)
        .agg(F.max("_b").alias("_b"))
    )
    per_cell = versions.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_v"), F.sum("_b").alias("_b"))
    return per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("row_keys"),
        F.sum("_v").cast("bigint").alias("versions"),
        F.sum("_b").cast("bigint").alias("value_bytes"),
    )


def relational(cells: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per row key, with the newest value of each mapped cell column as text.

    ``columns`` maps a name to a ``(family, qualifier)``.  Row keys without any of them have no
    row.  The newest versions are picked while grouping, so cells are shuffled once.
    """
    wanted = {name: (F.col("family") == f) & (F.col("qualifier") == q) for name, (f, q) in columns.items()}
    version = F.struct("version", "value")
    newest = [F.max(F.when(own, version)).alias(name) for name, own in wanted.items()]
    rows = cells.where(reduce(or_, wanted.values())).groupBy("row_key").agg(*newest)
    return rows.select("row_key", *(decode_utf8(F.col(name)["value"]).alias(name) for name in columns))


def get_cells(cells: DataFrame, gets: DataFrame) -> DataFrame:
    """Answer ``gets(request_id, row_key, family, qualifier)`` with the newest value as text.

    Cells are first narrowed to the requested ones (a semi-join the optimiser can run as a
    broadcast when the request side measures small), then reduced to their newest version.
    """
    wanted = gets.select(*CELL).distinct()
    newest = latest(cells.join(wanted, CELL, "left_semi"))
    return gets.join(newest, CELL, "left").select("request_id", decode_utf8("value").alias("value"))


#: Sampled keys per bucket boundary when choosing the buckets.
SAMPLES_PER_BUCKET = 20


def _composite(family, qualifier, row_key):
    """One binary sort key for ``(family, qualifier, row_key)``: UTF-8 names each followed by a
    NUL byte, then the row key.  NUL is the smallest byte, so byte order equals tuple order as
    long as family and qualifier names hold no NUL character (column names never do)."""
    sep = F.lit(b"\x00")
    return F.concat(F.encode(family, "UTF-8"), sep, F.encode(qualifier, "UTF-8"), sep, row_key)


def _bucket_bounds(cells: DataFrame, ranges: int) -> list[bytes]:
    """Boundary keys ``(family, qualifier, row_key)`` cutting the cells into ``ranges`` of near-equal
    size, from a sample of ``SAMPLES_PER_BUCKET`` keys per range."""
    total = cells.count()
    if ranges <= 1 or not total:
        return []
    fraction = min(1.0, SAMPLES_PER_BUCKET * ranges / total)
    picked = cells.select(_composite(F.col("family"), F.col("qualifier"), F.col("row_key")).alias("k"))
    sample = sorted(bytes(r.k) for r in picked.sample(False, fraction, seed=17).collect())
    step = max(1, len(sample) // ranges)
    return sorted(set(sample[step::step]))[: ranges - 1]


def _bucket_of(bounds: list[bytes]):
    """Vectorised bucket lookup: the number of boundaries not above each composite key
    (one binary search per Arrow batch, in numpy)."""
    edges = np.array(bounds, dtype=object)

    @F.pandas_udf("int")
    def lookup(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(dtype=object), side="right"), dtype="int32")

    def bucket(family, qualifier, row_key):
        return lookup(_composite(family, qualifier, row_key))

    return bucket


def _sweep():
    """``mapInPandas`` body of the range join.  Input rows arrive sorted by bucket, then
    requests before cells, then composite key and version (newest first); output is one row
    per request and newest cell version in its range.  Keys are compared as composite
    byte strings, so one binary search per request covers family, qualifier and row key."""

    def run(batches):
        bucket, pending, index, last = None, [], None, None
        for pdf in batches:
            for b, part in pdf.groupby("_bucket", sort=False):
                if b != bucket:
                    bucket, pending, index, last = b, [], None, None
                rq = part[part["_kind"] == 0]
                if len(rq):
                    pending.extend(zip(rq["_cs"], rq["_ce"], rq["request_id"]))
                    index = None
                cells = part[part["_kind"] == 1]
                if cells.empty:
                    continue
                ck = cells["_ck"].to_numpy(dtype=object)
                newest = np.empty(len(ck), dtype=bool)
                newest[0] = last is None or ck[0] != last
                newest[1:] = ck[1:] != ck[:-1]
                last = ck[-1]
                if not pending:
                    continue
                if index is None:
                    pending.sort(key=lambda r: r[0])
                    index = (
                        np.array([r[0] for r in pending], dtype=object),
                        np.array([r[1] for r in pending], dtype=object),
                        np.array([r[2] for r in pending], dtype=np.int64),
                    )
                starts, stops, ids = index
                if not newest.any():
                    continue  # older versions of the key before
                ck = ck[newest]
                lo = np.searchsorted(ck, starts, side="left")
                found = np.maximum(np.searchsorted(ck, stops, side="left") - lo, 0)
                at = np.arange(found.sum()) - np.repeat(found.cumsum() - found - lo, found)
                yield pd.DataFrame(
                    {
                        "request_id": np.repeat(ids, found),
                        "row_key": cells["row_key"].to_numpy(dtype=object)[newest][at],
                        "value": cells["value"].to_numpy(dtype=object)[newest][at],
                    }
                )

    return run


def range_match(cells: DataFrame, requests: DataFrame, ranges: int | None = None) -> DataFrame:
    """Range join: for each request ``(request_id, start, stop, family, qualifier)`` and each
    row key ``start <= K < stop`` holding that column, the newest version's value:
    ``request_id, row_key, value``.

    A sort-merge range join in one shuffle.  The cells are cut into ``ranges`` of keys (by default
    as many as the session has shuffle partitions) by a sample of 20 keys for each; a vectorised
    lookup gives every cell its range, and every request is sent to each range its interval touches.  Cells and requests then meet in one
    shuffle by range, sorted so that each range's requests precede its cells, and a streaming
    pass keeps each key's newest version and binary-searches the sorted keys for every
    request.  No side passes through the driver, and no range is loaded whole.
    """
    keyed = cells.select("family", "qualifier", "row_key", "version", "value")
    bounds = _bucket_bounds(keyed, ranges or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bucket = _bucket_of(bounds)
    ck = _composite(F.col("family"), F.col("qualifier"), F.col("row_key"))
    spread = keyed.select(
        bucket(F.col("family"), F.col("qualifier"), F.col("row_key")).alias("_bucket"),
        F.lit(1).alias("_kind"), ck.alias("_ck"), "row_key", "version", "value",
        F.lit(None).cast("binary").alias("_cs"), F.lit(None).cast("binary").alias("_ce"),
        F.lit(None).cast("long").alias("request_id"),
    )
    routed = requests.select(
        F.explode(
            F.sequence(bucket(F.col("family"), F.col("qualifier"), F.col("start")), bucket(F.col("family"), F.col("qualifier"), F.col("stop")))
        ).alias("_bucket"),
        F.lit(0).alias("_kind"), F.lit(None).cast("binary").alias("_ck"),
        F.lit(None).cast("binary").alias("row_key"), F.lit(None).cast("long").alias("version"),
        F.lit(None).cast("binary").alias("value"),
        _composite(F.col("family"), F.col("qualifier"), F.col("start")).alias("_cs"),
        _composite(F.col("family"), F.col("qualifier"), F.col("stop")).alias("_ce"),
        F.col("request_id").cast("long"),
    )
    merged = (
        spread.unionByName(routed)
        .repartition(len(bounds) + 1, "_bucket")
        .sortWithinPartitions("_bucket", "_kind", "_ck", F.col("version").desc())
    )
    return merged.mapInPandas(_sweep(), "request_id long, row_key binary, value binary")


def scan_requests(scans: DataFrame) -> DataFrame:
    """Scan requests with a non-empty range, as ``request_id, start, stop, family, qualifier``."""
    return scans.where(F.col("stop_key") > F.col("row_key")).select(
        "request_id", F.col("row_key").alias("start"), F.col("stop_key").alias("stop"), "family", "qualifier"
    )


def scan_cells(cells: DataFrame, scans: DataFrame, ranges: int | None = None) -> DataFrame:
    """Answer ``scans(request_id, row_key, stop_key, family, qualifier)``: for every row key
    ``row_key <= K < stop_key`` holding the column, the newest value as text.

    Cells are first narrowed to the requested columns; the newest version is picked inside
    the range join's sorted sweep, so the cells are shuffled once.
    """
    valid = scan_requests(scans)
    columns = valid.select("family", "qualifier").distinct()
    candidates = cells.join(columns, ["family", "qualifier"], "left_semi")
    matched = range_match(candidates, valid, ranges)
    return matched.select("request_id", "row_key", decode_utf8("value").alias("value"))


def delete_targets(deletes: DataFrame) -> DataFrame:
    """Distinct delete targets with the smallest ``max_versions`` asked for each."""
    return deletes.groupBy(*CELL).agg(F.min("max_versions").alias("max_versions"))


def apply_deletes(cells: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the newest version of each target cell after trimming it to ``max_versions``.

    Returns ``(new_cells, touched)``: the whole new cell table, and its rows for the targeted
    cells only.  A NULL ``max_versions`` keeps every version before the newest is removed.
    """
    hit = distinct_versions(cells.join(targets.select(*CELL), CELL, "left_semi")).join(targets, CELL)
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    ranked = hit.withColumn("_r", F.row_number().over(w))
    keep = (F.col("_r") > 1) & (F.col("max_versions").isNull() | (F.col("_r") <= F.col("max_versions")))
    touched = ranked.where(keep).select(*VERSION_KEY, "value")
    untouched = cells.join(targets.select(*CELL), CELL, "left_anti")
    return untouched.unionByName(touched), touched


def deletion_report(targets: DataFrame, touched: DataFrame) -> DataFrame:
    """Per target: the newest remaining value as text, NULL when nothing remains."""
    newest = latest(touched)
    return targets.join(newest, CELL, "left").select(*CELL, decode_utf8("value").alias("value_after"))


def replay_requests(cells: DataFrame, requests: DataFrame, ranges: int | None = None) -> DataFrame:
    """Replay gets, scans and deletes in ``(requested_at, request_id)`` order; each read sees
    the deletes made before it.

    Returns ``request_id, op, requested_at, row_key, family, qualifier, value``: a get gives one
    row (value NULL when nothing is visible), a scan one row per key in range whose column
    still has a visible version, a delete one row with the value it removed (NULL when none).

    No request is applied one at a time.  Per cell, delete ``i`` (1-based, in time order) with
    ``max_versions = m_i`` trims the cell and removes its newest version, so after ``k``
    deletes the visible version is the ``(k + 1)``-th newest original version, provided
    ``k + 1 <= min_{i <= k}(i + m_i - 1)``.  One running window per cell over its reads and
    deletes, cut into hours that run in parallel, yields ``k`` and that minimum for every request;
    the version of the resulting rank is then looked up by a join.
    """
    deletes = requests.where(F.col("op") == "delete").select("request_id", "op", "requested_at", *CELL, "max_versions")
    gets = requests.where(F.col("op") == "get").select("request_id", "op", "requested_at", *CELL)
    keys = cells.select(*CELL).distinct().select(*CELL, F.lit(0).cast("long").alias("version"), F.lit(b"").alias("value"))
    scans = scan_requests(requests.where(F.col("op") == "scan"))
    scan_meta = requests.where(F.col("op") == "scan").select("request_id", "op", "requested_at", "family", "qualifier")
    scanned = range_match(keys, scans, ranges).select("request_id", "row_key").join(scan_meta, "request_id")
    reads = gets.unionByName(scanned.select("request_id", "op", "requested_at", *CELL))
    timeline = reads.withColumn("max_versions", F.lit(None).cast("int")).unionByName(deletes)
    is_delete = F.col("op") == "delete"
    in_order = {"group": CELL, "block": utc_trunc("requested_at", "hour"), "order": ["requested_at", "request_id"]}
    counted = running(timeline, value=is_delete.cast("long"), name="_d", **in_order)
    # A delete without a limit has a NULL bound, which leaves the minimum as it is.
    bound = F.when(is_delete, F.col("_d") + F.col("max_versions") - 1)
    bounded = running(counted, value=bound, name="b", least=True, **in_order)
    wanted = bounded.select(
        "request_id", "op", "requested_at", *CELL,
        F.when(is_delete, F.col("_d")).otherwise(F.col("_d") + 1).alias("rank"),
        "b",
    )
    ranked = (
        distinct_versions(cells.join(wanted.select(*CELL).distinct(), CELL, "left_semi"))
        .withColumn("rank", F.row_number().over(Window.partitionBy(*CELL).orderBy(F.col("version").desc())))
        .select(*CELL, "rank", "value")
    )
    visible = F.col("b").isNull() | (F.col("rank") <= F.col("b"))
    answered = wanted.join(ranked, [*CELL, "rank"], "left").select(
        "request_id", "op", "requested_at", *CELL, F.when(visible, decode_utf8("value")).alias("value")
    )
    return answered.where((F.col("op") != "scan") | F.col("value").isNotNull())


def region_splits(cells: DataFrame, regions: int) -> DataFrame:
    """Cut the distinct row keys into ``regions`` contiguous key ranges of near-equal size:
    ``region, start_key, stop_key, row_keys`` (``stop_key`` is the next region's start, NULL
    for the last).  Region ``r`` holds the keys of zero-based rank ``i`` with
    ``((i + 1) * regions - 1) div N == r``, so sizes differ by at most one.

    Ranks are exact and computed without a global sort in one task.
    """
    ranked = global_positions(cells.select("row_key").distinct(), [F.col("row_key")], "pos")
    region = F.floor((F.col("pos") * F.lit(regions) - 1) / F.col("_total")).cast("int")
    per_region = ranked.groupBy(region.alias("region")).agg(
        F.min("row_key").alias("start_key"), F.count(F.lit(1)).alias("row_keys")
    )
    return per_region.select(
        "region", "start_key", F.lead("start_key").over(Window.orderBy("region")).alias("stop_key"), "row_keys"
    )
