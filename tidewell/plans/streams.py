"""Streaming queries over the landed message log, replayed as a file stream.

Each query starts a fresh run (new output and checkpoint folders under the session's
shared scratch folder), processes the whole log from its earliest offset and returns the
job's result.  Rerunning a job on its checkpoint continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewell.operators.keyed import hot_keys
from tidewell.plans.messages import LINES_TOPIC, REPLAY_CONSUMER_ID, REPLAY_GROUP_ID
from tidewell.plans.words import SLIDING_WORD_COUNTS_SQL
from tidewell.session import new_scratch
from tidewell.sources.tables import read_table
from tidewell.sources.topics import message_stream
from tidewell.streaming import jobs, sliding_state

#: Topics the subscription query listens to.
SUBSCRIBED_TOPICS = "lines.raw,people.json"
#: As a pattern this matches the table whether it is one file or a folder of part files; a
#: stream would refuse the plain name of a single file.
LOG_PATTERN = "topic_messages.parque[t]"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return message_stream(spark, f"{folder.rstrip('/')}/{LOG_PATTERN}")


def _run(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_scratch(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def sliding_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines topic and count words over 20 s windows sliding every 2 s."""
    out, ckpt = _run(spark, "sliding_word_count")
    return jobs.sliding_word_count(_stream(spark, folder), out, ckpt, LINES_TOPIC)


def sliding_word_count_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding word count kept as 2 s pane counts added into each window."""
    out, ckpt = _run(spark, "sliding_word_count_panes")
    return jobs.sliding_word_count_incremental(_stream(spark, folder), out, ckpt, LINES_TOPIC)


def late_tolerant_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding word count emitting closed windows behind a 10-minute watermark."""
    out, ckpt = _run(spark, "late_tolerant_word_count")
    return jobs.late_tolerant_word_count(_stream(spark, folder), out, ckpt, LINES_TOPIC)


def closed_window_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding word counts from one running total for each word, each window written as it closes."""
    out, ckpt = _run(spark, "closed_window_word_counts")
    sliding_state.start_closed_window_counts(_stream(spark, folder), out, ckpt, LINES_TOPIC).awaitTermination()
    return spark.read.parquet(out)


def streaming_hot_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest message keys of every one-minute window."""
    out, ckpt = _run(spark, "hot_message_keys")
    return jobs.hot_keys_per_window(_stream(spark, folder), out, ckpt)


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and payload bytes per topic per minute."""
    out, ckpt = _run(spark, "topic_throughput")
    return jobs.topic_throughput(_stream(spark, folder), out, ckpt)


def topic_subscribe_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The lines and people topics delivered with text keys and values."""
    out, ckpt = _run(spark, "topic_subscribe")
    return jobs.subscribe_decoded(_stream(spark, folder), out, ckpt, SUBSCRIBED_TOPICS)


def topic_resume_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the message stream to a sink through a checkpoint."""
    out, ckpt = _run(spark, "topic_copy")
    return jobs.copy_exactly_once(_stream(spark, folder), f"{out}/copy", ckpt)


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Land the stream once per log position, partitioned by day."""
    out, ckpt = _run(spark, "topic_archive")
    return jobs.archive_messages(_stream(spark, folder), f"{out}/archive", ckpt).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "day"
    )


def topic_replay_console(spark: SparkSession, folder: str) -> DataFrame:
    """The lines topic replayed from its earliest offset as labelled console lines."""
    out, ckpt = _run(spark, "console_replay")
    return jobs.console_replay(_stream(spark, folder), out, ckpt, LINES_TOPIC, REPLAY_GROUP_ID, REPLAY_CONSUMER_ID)


def people_topic_name_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name length and record counts of the people topic, rejects set aside."""
    out, ckpt = _run(spark, "people_topic")
    return jobs.people_topic_name_stats(_stream(spark, folder), out, ckpt)


def page_view_topic_load(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view messages loaded into a typed table with site names, others set aside."""
    out, ckpt = _run(spark, "page_view_load")
    sites = read_table(spark, folder, "site_catalog")
    jobs.start_page_view_load(_stream(spark, folder), sites, out, ckpt).awaitTermination()
    return jobs.read_page_views(spark, out)


def topic_to_cell_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest message of each key and topic, kept as a cell table."""
    out, ckpt = _run(spark, "topic_cells")
    jobs.start_cell_writes(_stream(spark, folder), out, ckpt).awaitTermination()
    return jobs.read_written_cells(spark, out)


def hot_key_cells(spark: SparkSession, folder: str) -> DataFrame:
    """What each topic last said under the three busiest message keys, looked up in the cell table."""
    out, ckpt = _run(spark, "topic_cells")
    jobs.start_cell_writes(_stream(spark, folder), out, ckpt).awaitTermination()
    keys = read_table(spark, folder, "topic_messages").select("key").where(F.octet_length("key") > 0)
    busiest = [bytes(row.key) for row in hot_keys(keys, "key", k=3).collect()]
    return jobs.read_written_cells(spark, out, busiest)


def topic_read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each batch of a copy job had read each topic partition."""
    out, ckpt = _run(spark, "read_progress")
    jobs.start_logged_copy(_stream(spark, folder), out, ckpt).awaitTermination()
    return jobs.read_progress(spark, out)


def trailing_day_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest message keys of the last 24 hours, at the end of every hour, from hourly summaries."""
    out, ckpt = _run(spark, "key_summaries")
    jobs.start_key_summaries(_stream(spark, folder), out, ckpt).awaitTermination()
    return jobs.read_hot_keys(spark, out)


def people_age_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which age the people topic had on record for each name, from when to when."""
    out, ckpt = _run(spark, "age_history")
    jobs.start_age_history(_stream(spark, folder), out, ckpt).awaitTermination()
    return jobs.read_age_history(spark, out)


SLIDING_WORD_COUNT_JOB_SQL = SLIDING_WORD_COUNTS_SQL
SLIDING_WORD_COUNT_INCREMENTAL_SQL = SLIDING_WORD_COUNTS_SQL

STREAMING_HOT_MESSAGE_KEYS_SQL = """
SELECT window_start, rank, key, rows FROM (
  SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY rows DESC, key))::INT AS rank FROM (
    SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start, key, count(*)::BIGINT AS rows
    FROM topic_messages WHERE key IS NOT NULL GROUP BY 1, 2) c) r
WHERE rank <= 3
"""

TOPIC_THROUGHPUT_SQL = """
SELECT topic, to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute, count(*)::BIGINT AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes, count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones
FROM topic_messages GROUP BY 1, 2
"""

TOPIC_SUBSCRIBE_FILTER_SQL = """
SELECT topic, partition, "offset", utf8_replace(key) AS key, utf8_replace(value) AS value, "timestamp"
FROM topic_messages WHERE topic IN ('lines.raw', 'people.json')
"""

TOPIC_RESUME_EXACTLY_ONCE_SQL = """
SELECT topic, partition, "offset", key, value, "timestamp" FROM topic_messages
"""

TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, "timestamp", ("timestamp" AT TIME ZONE 'UTC')::DATE AS day
FROM topic_messages
"""

PEOPLE_TOPIC_NAME_STATS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", utf8_replace(value) AS line FROM topic_messages
           WHERE topic = 'people.json'),
     l AS (SELECT line FROM m WHERE line IS NOT NULL AND trim(line) <> ''),
     c AS (SELECT *, json_type(CASE WHEN json_valid(line) THEN line ELSE '0' END) = 'OBJECT' AS obj FROM l),
     j AS (SELECT *, CASE WHEN obj THEN line ELSE '{}' END AS js FROM c),
     k AS (SELECT *, json_type(js, '$.name') AS nmt, json_type(js, '$.age') AS agt FROM j),
     o AS (SELECT *, obj AND (nmt IS NULL OR nmt IN ('VARCHAR', 'NULL'))
                     AND (agt IS NULL OR agt IN ('BIGINT', 'NULL')
                          OR (agt = 'UBIGINT' AND (js->>'$.age')::HUGEINT <= 9223372036854775807)) AS ok FROM k)
SELECT js->>'$.name' AS name,
       CASE WHEN js->>'$.name' IS NULL THEN NULL
            ELSE (length(js->>'$.name') + length(regexp_replace(js->>'$.name', '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))::INT
       END AS length,
       count(*)::BIGINT AS count
FROM o WHERE ok GROUP BY 1
"""

PAGE_VIEW_TOPIC_LOAD_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", string_split(utf8_replace(value), ',') AS f FROM topic_messages
           WHERE topic = 'pv.csv' AND value IS NOT NULL),
     v AS (SELECT partition, "offset", f[1]::BIGINT AS site_id, f[2] AS visitor_id, f[3] AS url,
                  make_timestamptz(f[4]::BIGINT * 1000) AS server_time FROM m
           WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,13}'))
SELECT partition, "offset", v.site_id, name AS site_name, visitor_id, url, server_time,
       strftime((server_time AT TIME ZONE 'UTC')::DATE, '%Y-%m-%d') AS dt
FROM v LEFT JOIN site_catalog s ON s.site_id = v.site_id
"""

TOPIC_TO_CELL_TABLE_SQL = """
SELECT row_key, 'c1' AS family, qualifier, version, value FROM (
  SELECT key AS row_key, topic AS qualifier, epoch_us("timestamp") // 1000 AS version, value,
         row_number() OVER (PARTITION BY key, topic ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS r
  FROM topic_messages WHERE octet_length(key) > 0) m
WHERE r = 1 AND value IS NOT NULL
"""

HOT_KEY_CELLS_SQL = f"""
SELECT * FROM ({TOPIC_TO_CELL_TABLE_SQL}) cells WHERE row_key IN (
  SELECT key FROM topic_messages WHERE octet_length(key) > 0 GROUP BY key ORDER BY count(*) DESC, key LIMIT 3)
"""

PEOPLE_AGE_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", "timestamp" AS t, utf8_replace(value) AS line FROM topic_messages
           WHERE topic = 'people.json' AND value IS NOT NULL),
     c AS (SELECT *, CASE WHEN json_type(CASE WHEN json_valid(line) THEN line ELSE '0' END) = 'OBJECT' THEN line END AS js FROM m),
     k AS (SELECT *, json_type(js, '$.name') AS nmt, json_type(js, '$.age') AS agt FROM c WHERE js IS NOT NULL),
     r AS (SELECT js->>'$.name' AS name, TRY_CAST(js->>'$.age' AS BIGINT) AS age, t, partition, "offset" FROM k
           WHERE nmt = 'VARCHAR' AND (agt IS NULL OR agt IN ('BIGINT', 'NULL')
                 OR (agt = 'UBIGINT' AND (js->>'$.age')::HUGEINT <= 9223372036854775807))),
     n AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY name, t ORDER BY partition DESC, "offset" DESC) = 1),
     s AS (SELECT * FROM n WINDOW w AS (PARTITION BY name ORDER BY t)
           QUALIFY row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w)
SELECT name, age, t AS valid_from, lead(t) OVER (PARTITION BY name ORDER BY t) AS valid_to FROM s
"""
