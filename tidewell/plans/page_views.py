"""Queries over the page-view log ``page_views`` and the site table ``site_catalog``.

Rows with the same ``view_id`` are identical loads of one view, so a whole-row ``distinct``
over columns that include ``view_id`` removes repeated loads (as a hash aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec, functions as F

from tidewell.functions.timeutil import utc_date
from tidewell.operators.aggregates import BUSY_TIME, register_aggregate
from tidewell.operators.joins import join_dimension
from tidewell.operators.ranking import top_k_rows
from tidewell.session import unique_name
from tidewell.sources.catalog import save_bucketed, sql_view
from tidewell.sources.tables import read_table

PAGE_VIEW_COLUMNS = [
    "view_id", "site_id", "visitor_id", "server_time", "url", "referrer", "action_type", "time_spent_ms", "dt",
]


def _views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


def page_views_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per view."""
    return _views(spark, folder).select(*PAGE_VIEW_COLUMNS).distinct()


PAGE_VIEWS_DEDUP_SQL = f"SELECT DISTINCT {', '.join(PAGE_VIEW_COLUMNS)} FROM page_views"


def site_page_view_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views, visitors and time spent per site, with the site's name."""
    views = _views(spark, folder).select("view_id", "site_id", "visitor_id", "server_time", "time_spent_ms").distinct()
    daily = views.groupBy("site_id", utc_date("server_time").alias("day")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.sum("time_spent_ms").cast("bigint").alias("time_spent_ms"),
    )
    sites = read_table(spark, folder, "site_catalog").select("site_id", F.col("name").alias("site_name"))
    return join_dimension(daily, sites, "site_id").select(
        "site_id", "day", "site_name", "views", "visitors", "time_spent_ms"
    )


SITE_PAGE_VIEW_STATS_SQL = """
SELECT v.site_id, v.day, s.name AS site_name, count(*)::BIGINT AS views, count(DISTINCT visitor_id)::BIGINT AS visitors,
       sum(time_spent_ms)::BIGINT AS time_spent_ms
FROM (SELECT DISTINCT *, (server_time AT TIME ZONE 'UTC')::DATE AS day FROM page_views) v
LEFT JOIN site_catalog s ON s.site_id = v.site_id
GROUP BY v.site_id, v.day, s.name
"""


def late_partition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Views stored in a load partition other than their UTC date, and by how many days."""
    server_date = F.date_format(utc_date("server_time"), "yyyy-MM-dd")
    late = _views(spark, folder).where(F.col("dt") != server_date)
    return late.select(
        "view_id", "dt",
        server_date.alias("server_date"),
        F.datediff(F.to_date("dt"), utc_date("server_time")).alias("days_late"),
    ).distinct()


LATE_PARTITION_ROWS_SQL = """
SELECT DISTINCT view_id, dt, strftime((server_time AT TIME ZONE 'UTC')::DATE, '%Y-%m-%d') AS server_date,
       (dt::DATE - (server_time AT TIME ZONE 'UTC')::DATE)::INT AS days_late
FROM page_views WHERE dt <> strftime((server_time AT TIME ZONE 'UTC')::DATE, '%Y-%m-%d')
"""


def visitor_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three visitors with the most views.

    Views are counted as distinct ``view_id`` per visitor; Spark plans this as a partial
    aggregation on ``(visitor, view_id)`` followed by a count, so no separate de-duplication
    pass over the whole table is needed.
    """
    per_visitor = _views(spark, folder).groupBy("visitor_id").agg(F.count_distinct("view_id").alias("views"))
    top = top_k_rows(per_visitor, [F.desc("views"), F.asc("visitor_id")], 3)
    return top.select("rank", "visitor_id", "views")


VISITOR_HOT_KEYS_SQL = """
SELECT (row_number() OVER (ORDER BY views DESC, visitor_id))::INT AS rank, visitor_id, views FROM (
  SELECT visitor_id, count(DISTINCT view_id)::BIGINT AS views FROM page_views GROUP BY visitor_id) c
ORDER BY views DESC, visitor_id LIMIT 3
"""


def page_view_preview(spark: SparkSession, folder: str) -> DataFrame:
    """All columns of the page-view table registered in the session catalog, first ten rows."""
    _views(spark, folder).createOrReplaceTempView("page_views")
    return spark.table("page_views").limit(10)


#: Seconds without a view that end a visit.
VISIT_GAP = 30 * 60


def site_daily_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per site and UTC day of the visit's first view.

    A visit is a run of one visitor's views of one site with no gap of 30 minutes or more.
    Returns ``visits``, ``bounces`` (visits of a single view) and ``views`` per site and day.

    Ordering by (site, visitor) alone would sort a very active visitor's views in one task.
    Views are first cut into pieces of visits inside each (site, visitor, hour) in parallel; the
    pieces, two an hour at most, are then joined by the same rule.
    """
    views = _views(spark, folder).select("view_id", "site_id", "visitor_id", "server_time").distinct()
    keys = ["site_id", "visitor_id"]

    def starts(time: str, last: str, window: WindowSpec) -> Column:
        """1 where a view comes the whole gap or more after the last one."""
        gap = F.unix_micros(time) - F.unix_micros(F.lag(last).over(window))
        return F.when(gap < VISIT_GAP * 1_000_000, 0).otherwise(1)

    def so_far(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, 0)

    views = views.withColumn("hour", F.floor(F.unix_seconds("server_time") / 3600))
    within = Window.partitionBy(*keys, "hour").orderBy("server_time", "view_id")
    views = views.withColumn("first", starts("server_time", "server_time", within))
    pieces = views.withColumn("piece", F.sum("first").over(so_far(within))).groupBy(*keys, "hour", "piece").agg(
        F.min("server_time").alias("start"), F.max("server_time").alias("last"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy(*keys).orderBy("start")
    stitched = pieces.withColumn("first", starts("start", "last", w)).withColumn("visit", F.sum("first").over(so_far(w)))
    visits = stitched.groupBy(*keys, "visit").agg(F.min("start").alias("start"), F.sum("n").alias("n"))
    return visits.groupBy("site_id", utc_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("n") == 1).alias("bounces"),
        F.sum("n").cast("bigint").alias("views"),
    )


SITE_DAILY_VISITS_SQL = """
WITH v AS (SELECT DISTINCT view_id, site_id, visitor_id, server_time FROM page_views),
     g AS (SELECT *, CASE WHEN lag(server_time) OVER w IS NULL
                           OR server_time - lag(server_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_visit
           FROM v WINDOW w AS (PARTITION BY site_id, visitor_id ORDER BY server_time, view_id)),
     s AS (SELECT *, sum(new_visit) OVER (PARTITION BY site_id, visitor_id ORDER BY server_time, view_id
                                          ROWS UNBOUNDED PRECEDING) AS visit FROM g),
     t AS (SELECT site_id, visitor_id, visit, min(server_time) AS start, count(*) AS n FROM s GROUP BY ALL)
SELECT site_id, (start AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS visits,
       count(*) FILTER (WHERE n = 1)::BIGINT AS bounces, sum(n)::BIGINT AS views
FROM t GROUP BY 1, 2
"""


def site_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many visitors every two sites share, and their share of both audiences together.

    Pairs are made per visitor and counted inside each task before they are shuffled, so a visitor
    of many sites adds counts, not rows to one group.
    """
    seen = _views(spark, folder).where("site_id IS NOT NULL").select("site_id", "visitor_id").distinct()
    sizes = seen.groupBy("site_id").agg(F.count(F.lit(1)).alias("visitors"))
    a, b = seen.withColumnRenamed("site_id", "site_a"), seen.withColumnRenamed("site_id", "site_b")
    pairs = a.join(b, "visitor_id").where("site_a < site_b").groupBy("site_a", "site_b").agg(F.count(F.lit(1)).alias("shared"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.toDF(f"site_{side}", f"visitors_{side}"), f"site_{side}")
    together = F.col("visitors_a") + F.col("visitors_b") - F.col("shared")
    return pairs.select(
        "site_a", "site_b", "visitors_a", "visitors_b", "shared", (F.col("shared") / together).alias("similarity")
    )


SITE_AUDIENCE_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT site_id, visitor_id FROM page_views WHERE site_id IS NOT NULL),
     n AS (SELECT site_id, count(*)::BIGINT AS n FROM s GROUP BY 1),
     p AS (SELECT a.site_id AS site_a, b.site_id AS site_b, count(*)::BIGINT AS shared
           FROM s a JOIN s b ON a.visitor_id = b.visitor_id AND a.site_id < b.site_id GROUP BY 1, 2)
SELECT site_a, site_b, x.n AS visitors_a, y.n AS visitors_b, shared, shared / (x.n + y.n - shared) AS similarity
FROM p JOIN n x ON x.site_id = site_a JOIN n y ON y.site_id = site_b
"""


def visitor_return_days(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors first seen at a site on a day, how many come back each number of days later."""
    day = utc_date("server_time").alias("day")
    days = _views(spark, folder).select("site_id", "visitor_id", day).distinct()
    first = F.min("day").over(Window.partitionBy("site_id", "visitor_id")).alias("first_day")
    later = days.select("site_id", first, "day").withColumn("days_after", F.datediff("day", "first_day"))
    counts = later.groupBy("site_id", "first_day", "days_after").agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("site_id", "first_day"))
    return counts.withColumn("cohort_size", cohort)


VISITOR_RETURN_DAYS_SQL = """
WITH d AS (SELECT DISTINCT site_id, visitor_id, (server_time AT TIME ZONE 'UTC')::DATE AS day FROM page_views),
     f AS (SELECT *, min(day) OVER (PARTITION BY site_id, visitor_id) AS first_day FROM d)
SELECT x.site_id, x.first_day, (x.day - x.first_day)::INT AS days_after, count(*)::BIGINT AS visitors,
       (SELECT count(DISTINCT visitor_id) FROM f WHERE f.site_id IS NOT DISTINCT FROM x.site_id
                                                   AND f.first_day = x.first_day)::BIGINT AS cohort_size
FROM f x GROUP BY 1, 2, 3
"""


#: Parts into which a site's views are cut, so that a very busy site is not one task's work.
BUSY_PARTS = 16

BUSY_REPORT_SQL = """
SELECT site_id, busy[0] AS busy_us, busy[1] AS periods, busy[2] AS longest_idle_us
FROM (SELECT site_id, busy_time(state) AS busy
      FROM (SELECT site_id, busy_time_part(start_us, end_us) AS state FROM stays GROUP BY site_id, part) p
      GROUP BY site_id) b
"""


def site_busy_periods(spark: SparkSession, folder: str) -> DataFrame:
    """How long each site had visitors on it, in how many periods, and its longest time without any.

    The report is SQL over an aggregate registered by its start, update, merge and finish steps.
    """
    register_aggregate(spark, "busy_time", BUSY_TIME)
    views = _views(spark, folder).where("time_spent_ms > 0").select("view_id", "site_id", "server_time", "time_spent_ms").distinct()
    start = F.unix_micros("server_time")
    stays = views.select(
        "site_id",
        start.alias("start_us"),
        (start + F.col("time_spent_ms") * 1000).alias("end_us"),
        F.pmod(F.xxhash64("view_id"), F.lit(BUSY_PARTS)).alias("part"),
    )
    return sql_view(spark, BUSY_REPORT_SQL, stays=stays)


SITE_BUSY_PERIODS_SQL = """
WITH v AS (SELECT DISTINCT view_id, site_id, epoch_us(server_time) AS s, epoch_us(server_time) + time_spent_ms * 1000 AS e
           FROM page_views WHERE time_spent_ms > 0),
     r AS (SELECT *, max(e) OVER (PARTITION BY site_id ORDER BY s, e, view_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     AS reach FROM v),
     n AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                     OVER (PARTITION BY site_id ORDER BY s, e, view_id ROWS UNBOUNDED PRECEDING) AS period FROM r),
     p AS (SELECT site_id, period, min(s) AS s, max(e) AS e FROM n GROUP BY ALL),
     g AS (SELECT *, s - lag(e) OVER (PARTITION BY site_id ORDER BY s) AS idle FROM p)
SELECT site_id, sum(e - s)::BIGINT AS busy_us, count(*)::BIGINT AS periods, max(idle)::BIGINT AS longest_idle_us
FROM g GROUP BY site_id
"""


def site_page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How often each page of a site leads to which other page, or ends the visit.

    The next view counts if it comes within 30 minutes, so it lies in the same half hour or the one
    after.  Views are ordered by visitor and half hour, each together with what follows it; a very
    active visitor is so spread over many tasks.
    """
    views = _views(spark, folder).where(F.lower("action_type") == "view")
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1).alias("page")
    views = views.select("view_id", "site_id", "visitor_id", "server_time", page).distinct()
    slot = F.floor(F.unix_seconds("server_time") / VISIT_GAP)
    both = F.explode(F.array(slot, slot - 1)).alias("slot")
    placed = views.select("*", slot.alias("own"), both)
    w = Window.partitionBy("site_id", "visitor_id", "slot").orderBy("server_time", "view_id")
    later = F.lead(F.struct("server_time", "page")).over(w).alias("later")
    moves = placed.select("site_id", "page", "server_time", "slot", "own", later).where("slot = own")
    near = F.unix_micros("later.server_time") - F.unix_micros("server_time") < VISIT_GAP * 1_000_000
    moves = moves.groupBy("site_id", "page", F.when(near, F.col("later.page")).alias("next_page")).agg(F.count(F.lit(1)).alias("moves"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("site_id", "page"))
    return moves.withColumn("share", share)


SITE_PAGE_FLOW_SQL = """
WITH v AS (SELECT DISTINCT view_id, site_id, visitor_id, server_time, regexp_replace(url, '[?#].*', '', 's') AS page
           FROM page_views WHERE lower(action_type) = 'view'),
     n AS (SELECT *, lead(page) OVER w AS later, lead(server_time) OVER w - server_time < INTERVAL 30 MINUTE AS near
           FROM v WINDOW w AS (PARTITION BY site_id, visitor_id ORDER BY server_time, view_id)),
     m AS (SELECT site_id, page, CASE WHEN near THEN later END AS next_page, count(*)::BIGINT AS moves FROM n GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY site_id, page) AS share FROM m
"""


def campaign_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads credited to the campaign that last brought the visitor to the site.

    The last campaign is sought within each hour of a visitor's views, and carried over from the hours
    before; so a very active visitor is spread over many tasks.
    """
    query = F.regexp_extract(F.substring_index("url", "#", 1), r"(?s)^[^?]*\?(.*)$", 1)
    source = F.filter(F.split(query, "&"), lambda part: part.startswith("utm_source="))
    campaign = F.nullif(F.substring(F.get(source, 0), F.lit(len("utm_source=") + 1), F.length("url")), F.lit(""))
    download = (F.lower("action_type") == "download").alias("download")
    views = _views(spark, folder).select("view_id", "site_id", "visitor_id", "server_time", download, campaign.alias("campaign")).distinct()
    keys = ["site_id", "visitor_id"]
    views = views.withColumn("hour", F.floor(F.unix_seconds("server_time") / 3600)).where("download or campaign is not null")
    within = Window.partitionBy(*keys, "hour").orderBy("server_time", "view_id").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max_by("campaign", F.when(F.col("campaign").isNotNull(), F.struct("server_time", "view_id"))).alias("latest")
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = views.groupBy(*keys, "hour").agg(latest).select(*keys, "hour", F.last("latest", True).over(earlier).alias("before"))
    credited = views.withColumn("last", F.last("campaign", True).over(within)).where("download").alias("v").join(
        hours.alias("h"), [F.col(f"v.{k}").eqNullSafe(F.col(f"h.{k}")) for k in (*keys, "hour")]
    )
    downloads = credited.groupBy("v.site_id", F.coalesce("last", "before").alias("campaign")).agg(F.count(F.lit(1)).alias("downloads"))
    seen = views.where("campaign is not null").groupBy("site_id", "campaign").agg(F.count_distinct("visitor_id").alias("visitors"))
    counts = downloads.withColumn("visitors", F.lit(None).cast("bigint")).unionByName(seen.withColumn("downloads", F.lit(0).cast("bigint")))
    return counts.groupBy("site_id", "campaign").agg(F.max("visitors").alias("visitors"), F.sum("downloads").alias("downloads"))


CAMPAIGN_DOWNLOADS_SQL = r"""
WITH u AS (SELECT DISTINCT view_id, site_id, visitor_id, server_time, lower(action_type) = 'download' AS download,
                  string_split(regexp_extract(string_split(url, '#')[1], '^[^?]*\?(.*)$', 1, 's'), '&') AS parts FROM page_views),
     v AS (SELECT *, nullif(substr(list_filter(parts, lambda p: starts_with(p, 'utm_source='))[1], 12), '') AS campaign FROM u),
     c AS (SELECT *, last_value(campaign IGNORE NULLS) OVER (PARTITION BY site_id, visitor_id ORDER BY server_time, view_id
                                                             ROWS UNBOUNDED PRECEDING) AS credit FROM v),
     d AS (SELECT site_id, credit AS campaign, NULL::BIGINT AS visitors, count(*) AS downloads FROM c WHERE download GROUP BY ALL
           UNION ALL
           SELECT site_id, campaign, count(DISTINCT visitor_id), 0 FROM v WHERE campaign IS NOT NULL GROUP BY ALL)
SELECT site_id, campaign, max(visitors)::BIGINT AS visitors, sum(downloads)::BIGINT AS downloads FROM d GROUP BY ALL
"""


def views_before_download(spark: SparkSession, folder: str, buckets: int = 32) -> DataFrame:
    """How many pages each visitor saw before the first download, and over what time.

    The views are saved in buckets by visitor.  Finding the first downloads, joining them back
    and counting then need no further shuffle.  ``buckets`` should give files of some 250 MB.
    """
    views = _views(spark, folder).select("view_id", "visitor_id", "server_time", F.lower("action_type").alias("action")).distinct()
    name = unique_name("views_by_visitor")
    save_bucketed(views, name, "visitor_id", buckets)
    return before_download(spark.table(name))


def before_download(views: DataFrame) -> DataFrame:
    """:func:`views_before_download` of a saved table ``views(visitor_id, server_time, action)``."""
    first = views.where("action = 'download'").groupBy("visitor_id").agg(F.min("server_time").alias("first_download"))
    seen = F.when((F.col("action") == "view") & (F.col("server_time") < F.col("first_download")), F.col("server_time"))
    return views.join(first, "visitor_id").groupBy("visitor_id").agg(
        F.min("first_download").alias("first_download"), F.count(seen).alias("views_before"), F.min(seen).alias("first_view")
    )


VIEWS_BEFORE_DOWNLOAD_SQL = """
WITH v AS (SELECT DISTINCT view_id, visitor_id, server_time, lower(action_type) AS action FROM page_views),
     d AS (SELECT visitor_id, min(server_time) AS first_download FROM v WHERE action = 'download' GROUP BY visitor_id)
SELECT visitor_id, first_download, count(server_time) FILTER (WHERE action = 'view' AND server_time < first_download)::BIGINT AS views_before,
       min(server_time) FILTER (WHERE action = 'view' AND server_time < first_download) AS first_view
FROM v JOIN d USING (visitor_id) GROUP BY visitor_id, first_download
"""
