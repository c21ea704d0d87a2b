"""Staging and marts: clean plays, track history, charts, suggestions and retention.

The marts are built on the staging table of plays, which a job writes first
unless it is given one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import audiences
from cadence.operators import history as H
from cadence.operators import plays as P
from cadence.operators import recommend
from cadence.operators.events import has_id
from cadence.plans.common import PLAY_EVENTS_SQL
from cadence.session import new_run_dir, use_utc
from cadence.sources.sinks import attempt_stamp, read_upserted, read_written, upsert_table
from cadence.sources.tables import read_catalog_entries, read_landed, read_messages

VERSION_KEYS = ["track_id", "valid_from"]
RELEASE_SCHEMA = "release string"


def write_staging(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Builds the staging layer in a new folder and returns its plays.

    Topic and raw history are decoded once, into `decoded`; from there, clean
    plays go to `plays` and unreadable rows to `quarantine`.
    """
    use_utc(spark)
    decoded = P.decoded_sources(read_messages(spark, tables_dir), read_landed(spark, tables_dir))
    decoded.write.partitionBy("is_event").parquet(f"{root}/decoded")
    decoded = read_written(spark, f"{root}/decoded", decoded).withColumn("is_event", F.col("is_event").cast("boolean"))
    plays, unreadable = P.clean_plays(decoded), P.unreadable_rows(decoded)
    unreadable.write.parquet(f"{root}/quarantine")
    plays.write.parquet(f"{root}/plays")
    return read_written(spark, f"{root}/plays", plays)


def build_staging_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per play from topic and raw history; unreadable messages go to a quarantine table."""
    return write_staging(spark, tables_dir, new_run_dir(spark, "staging"))


def _mart(spark: SparkSession, tables_dir: str, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Writes a marts table built on fresh staging plays, and returns it."""
    run = new_run_dir(spark, name)
    table = build(write_staging(spark, tables_dir, f"{run}/staging"))
    table.write.parquet(f"{run}/marts/{name}")
    return read_written(spark, f"{run}/marts/{name}", table)


def daily_track_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's tracks with plays, listeners, rank, move since the day before and best rank so far."""
    return _mart(spark, tables_dir, "daily_track_charts", P.daily_track_charts)


def next_track_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each track the ten tracks that most often follow it, for autoplay queues."""
    return _mart(spark, tables_dir, "next_track_suggestions", P.next_track_suggestions)


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By the day of a listener's first play, the share still playing on each later day."""
    return _mart(spark, tables_dir, "listener_retention", P.listener_retention)


def peak_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people listen at the same moment: peak, its first moment and average per hour, for capacity planning."""
    return _mart(spark, tables_dir, "peak_listeners", P.peak_listeners)


def recommend_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A personal mix: for each listener, 20 tracks they haven't played yet but will probably like."""
    return _mart(spark, tables_dir, "recommend_tracks", recommend.recommend_tracks)


def similar_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each artist the ten others whose listeners overlap most with its own, for related-artist pages."""
    return _mart(spark, tables_dir, "similar_artists", audiences.similar_artists)


def build_track_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a track's names, artist and duration with its validity dates, from all catalog snapshots."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'history')}/track_history"
    upsert_table(spark, H.track_history(read_catalog_entries(spark, tables_dir)), path, VERSION_KEYS, "valid_from")
    return read_upserted(spark, path, VERSION_KEYS).select(*H.HISTORY_COLUMNS)


def add_snapshot(spark: SparkSession, history_path: str, entries: DataFrame) -> DataFrame:
    """Adds a newer catalog snapshot to a stored track history and returns the history.

    Only versions that end or begin with the snapshot are written. Adding the
    newest snapshot again changes nothing.
    """
    snapshot = H.snapshot_dates(entries).agg(F.max("snapshot")).first()[0]
    history = read_upserted(spark, history_path, VERSION_KEYS)
    upsert_table(spark, H.changed_versions(history, entries, snapshot), history_path, VERSION_KEYS, "valid_from")
    return read_upserted(spark, history_path, VERSION_KEYS).select(*H.HISTORY_COLUMNS)


# The tables of a refresh: layer, key columns, and whether a row's track has to be in the track history.
MODELS = {
    "build_staging_plays": ("staging", ["event_id"], True),
    "build_track_history": ("staging", VERSION_KEYS, True),
    "daily_track_charts": ("marts", ["play_date", "track_id"], True),
    "next_track_suggestions": ("marts", ["track_id", "position"], True),
    "listener_retention": ("marts", ["first_date", "days_later"], False),
}


def tested(table: DataFrame, model: str, history: DataFrame) -> DataFrame:
    """One row of findings on a table: its rows, those whose key is null or not their own, and those of unknown tracks.

    Plays may lack an id, so only repeated ids count for them.
    """
    layer, keys, has_track = MODELS[model]
    missing = F.greatest(*[F.col(key).isNull() for key in keys], F.lit(False))
    lawful = has_id(F.col("event_id")) if model == "build_staging_plays" else F.lit(True)
    groups = table.where(lawful).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    failures = groups.agg(F.coalesce(F.sum(F.when(missing | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("failures"))
    rows = table.agg(F.count(F.lit(1)).alias("rows"))
    found = rows.crossJoin(failures)
    if has_track:
        known = history.select("track_id").distinct()
        orphans = table.where("track_id IS NOT NULL").groupBy("track_id").agg(F.count(F.lit(1)).alias("n")).join(known, "track_id", "left_anti")
        found = found.crossJoin(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphans")))
    else:
        found = found.withColumn("orphans", F.lit(None).cast("long"))
    return found.select(F.lit(layer).alias("layer"), F.lit(model).alias("model"), "rows", "failures", "orphans")


def refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Builds all staging and marts tables in a new folder under `root`, tests them, and publishes them together.

    Readers use `published_table`, which follows the last entry of the list of
    releases. An entry is written only when all five tables are complete and
    none has failures, so readers see all new tables or all previous ones,
    also while a refresh runs and after one that failed.
    """
    use_utc(spark)
    release = f"{root}/releases/{attempt_stamp()}"
    plays = write_staging(spark, tables_dir, f"{release}/staging_work")
    history = H.track_history(read_catalog_entries(spark, tables_dir))
    tables = {"build_staging_plays": plays, "build_track_history": history, "daily_track_charts": P.daily_track_charts(plays),
              "next_track_suggestions": P.next_track_suggestions(plays), "listener_retention": P.listener_retention(plays)}
    findings = []
    for model, table in tables.items():
        table.write.parquet(f"{release}/{model}")
        tables[model] = read_written(spark, f"{release}/{model}", table)
        findings.append(tested(tables[model], model, tables["build_track_history"]))
    report = reduce(DataFrame.unionByName, findings).persist()
    passed = report.agg(F.sum("failures")).first()[0] == 0
    if passed:
        spark.createDataFrame([(release,)], RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return report.withColumn("published", F.lit(passed))


def published_table(spark: SparkSession, root: str, model: str) -> DataFrame:
    """A table of the release that readers see now."""
    release = spark.read.schema(RELEASE_SCHEMA).parquet(f"{root}/published").agg(F.max("release")).first()[0]
    return spark.read.parquet(f"{release}/{model}")


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run that builds every staging and marts table, tests them, and lets readers see them only all together."""
    return refresh(spark, tables_dir, new_run_dir(spark, "marts"))


# Reference SQL. Rows of the raw history join the messages as those of partition -1.
STAGED_SQL = PLAY_EVENTS_SQL.replace("""
  FROM play_messages
""", """
  FROM play_messages
  UNION ALL
  SELECT -1, 0, timezone('UTC', consumed_at), NULL, NULL, raw_data FROM landed_events
""") + """
, plays AS (
  SELECT event_id, user_id, track_id, track_name, artist_id, artist_name, duration_ms, played_ms, skipped,
    CASE WHEN lower(trim(device, ' ')) IN ('mobile', 'desktop', 'smart_tv', 'tablet') THEN lower(trim(device, ' ')) END AS device,
    CASE WHEN regexp_full_match(trim(country, ' '), '[A-Za-z]{2}') THEN upper(trim(country, ' ')) END AS country,
    source, completion_rate, event_time, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS play_date
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "partition" = -1, arrival_time, "partition", "offset", s) AS copy FROM events)
  WHERE copy = 1 OR coalesce(event_id, '') = '')
"""

BUILD_STAGING_PLAYS_SQL = STAGED_SQL + "SELECT * FROM plays"

DAILY_TRACK_CHARTS_SQL = STAGED_SQL + """
, chart AS (
  SELECT play_date, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
         CAST(rank() OVER (PARTITION BY play_date ORDER BY count(*) DESC) AS INTEGER) AS chart_rank
  FROM plays WHERE play_date IS NOT NULL AND track_id IS NOT NULL GROUP BY play_date, track_id)
SELECT c.*, p.chart_rank AS previous_rank, p.chart_rank - c.chart_rank AS rank_change,
       min(c.chart_rank) OVER (PARTITION BY c.track_id ORDER BY c.play_date) AS peak_rank
FROM chart c LEFT JOIN chart p ON p.track_id = c.track_id AND p.play_date = c.play_date - 1
"""

NEXT_TRACK_SUGGESTIONS_SQL = STAGED_SQL + """
, ordered AS (
  SELECT track_id, event_time, lead(track_id) OVER w AS next_track_id, lead(event_time) OVER w AS next_time
  FROM plays WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, track_id))
, counted AS (SELECT track_id, next_track_id, count(*) AS transitions FROM ordered
              WHERE next_track_id <> track_id AND next_time - event_time <= INTERVAL 30 MINUTE GROUP BY ALL)
SELECT * FROM (
  SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id) AS INTEGER) AS position,
         next_track_id, transitions, transitions / sum(transitions) OVER (PARTITION BY track_id) AS share FROM counted)
WHERE position <= 10
"""

LISTENER_RETENTION_SQL = STAGED_SQL + """
, days AS (SELECT DISTINCT user_id, play_date, min(play_date) OVER (PARTITION BY user_id) AS first_date
           FROM plays WHERE user_id IS NOT NULL AND play_date IS NOT NULL)
, sizes AS (SELECT first_date, count(DISTINCT user_id) AS cohort FROM days GROUP BY ALL)
, later AS (SELECT first_date, CAST(play_date - first_date AS INTEGER) AS days_later, count(*) AS returned FROM days GROUP BY ALL)
SELECT first_date, days_later, cohort, returned, returned / cohort AS retention FROM later JOIN sizes USING (first_date)
"""

PEAK_LISTENERS_SQL = STAGED_SQL + """
, spans AS (SELECT user_id, epoch_us(event_time) AS s, epoch_us(event_time) + 1000 * CAST(played_ms AS BIGINT) AS e FROM plays
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND played_ms > 0)
, cut AS (SELECT user_id, h, greatest(s, h) AS s, least(e, h + 3600000000) AS e
          FROM (SELECT *, unnest(range((s // 3600000000) * 3600000000, e, 3600000000)) AS h FROM spans))
, seen AS (SELECT *, max(e) OVER (PARTITION BY user_id, h ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS upto FROM cut)
, parts AS (SELECT h, greatest(s, coalesce(upto, s)) AS s, e FROM seen WHERE e > greatest(s, coalesce(upto, s)))
, moments AS (SELECT h, t, sum(d) AS d FROM (SELECT h, s AS t, 1 AS d FROM parts UNION ALL SELECT h, e, -1 FROM parts) GROUP BY h, t)
, present AS (SELECT h, t, sum(d) OVER (PARTITION BY h ORDER BY t) AS n FROM moments)
, peaks AS (SELECT h, max(n) AS peak FROM present GROUP BY h)
SELECT make_timestamp(h) AS hour_start, CAST(peak AS BIGINT) AS peak,
       (SELECT timezone('UTC', make_timestamp(min(t))) FROM present p WHERE p.h = peaks.h AND p.n = peaks.peak) AS peak_at,
       (SELECT sum(e - s) / 3600000000 FROM parts q WHERE q.h = peaks.h) AS average
FROM peaks
"""

SIMILAR_ARTISTS_SQL = STAGED_SQL + """
, heard AS (SELECT DISTINCT artist_id, user_id FROM plays WHERE artist_id IS NOT NULL AND user_id IS NOT NULL)
, sizes AS (SELECT artist_id, count(*) AS n FROM heard GROUP BY ALL)
, pairs AS (SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS common_listeners
            FROM heard a JOIN heard b USING (user_id) WHERE a.artist_id <> b.artist_id GROUP BY ALL)
, scored AS (SELECT p.*, common_listeners / (s.n + o.n - common_listeners) AS similarity
             FROM pairs p JOIN sizes s ON s.artist_id = p.artist_id JOIN sizes o ON o.artist_id = p.similar_artist_id)
SELECT * FROM (
  SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id) AS INTEGER) AS position,
         similar_artist_id, common_listeners, similarity FROM scored)
WHERE position <= 10
"""
