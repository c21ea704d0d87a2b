"""Catalog jobs: snapshot choice, chart flattening, normalisation, weights, draws and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import catalog as C
from cadence.operators import track_names
from cadence.operators.windows import artist_window_stats
from cadence.plans.common import PLAY_EVENTS_SQL, load_events, mean_rate_sql, half_up_sql
from cadence.session import new_run_dir, use_utc
from cadence.sources.sinks import write_dimension
from cadence.sources.tables import read_catalog_entries, read_chart_pages

SNAPSHOT_COLUMNS = ["path", "entry_no", "track_id", "track_name", "artist_id", "artist_name",
                    "duration_ms", "popularity", "id", "name"]


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_catalog_entries(spark, tables_dir)


def _current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.broadcast_if_small(C.current_catalog(_entries(spark, tables_dir)))


def latest_catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All entries of the newest track snapshot."""
    return C.latest_snapshot(_entries(spark, tables_dir)).select(*SNAPSHOT_COLUMNS)


def first_available_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised rows of the first catalog source that has tracks."""
    chosen = C.first_available_catalog(_entries(spark, tables_dir), read_chart_pages(spark, tables_dir))
    return chosen.select("source", "track_id", "track_name", "artist_name", "duration_ms")


def flatten_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows from the stored chart responses."""
    use_utc(spark)
    return C.flatten_chart(read_chart_pages(spark, tables_dir))


def normalize_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog entry with aliases resolved and defaults applied."""
    return C.normalize_entries(_entries(spark, tables_dir))


def popularity_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current entry's share of total popularity."""
    snapshot = C.latest_snapshot(_entries(spark, tables_dir))
    return C.popularity_weights(snapshot).select("entry_no", "popularity", "weight")


def enrich_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays with the current catalog's names and duration."""
    enriched = C.enrich_plays(load_events(spark, tables_dir), _current_catalog(spark, tables_dir))
    return enriched.select("partition", "offset", "track_id", "matched", "track_name", "artist_id",
                           "artist_name", "duration_ms")


def sample_tracks_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100,000 reproducible popularity-weighted draws (seed 42) from the current catalog."""
    snapshot = C.latest_snapshot(_entries(spark, tables_dir))
    return C.sample_by_weight(spark, snapshot, n=100_000, seed=42)


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: entries, alias use, repeated ids, missing durations and popularity."""
    return C.catalog_quality_report(_entries(spark, tables_dir))


def unmatched_track_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of track ids missing from the current catalog."""
    return C.unmatched_track_plays(load_events(spark, tables_dir), _current_catalog(spark, tables_dir))


def resolve_unknown_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog track meant by plays whose track id the catalog doesn't know, by artist and words of the name."""
    catalog = C.normalize_entries(C.latest_snapshot(_entries(spark, tables_dir))).where("NOT generated")
    return track_names.resolve_unknown_tracks(load_events(spark, tables_dir), catalog.select("track_id", "track_name", "artist_name"))


def build_track_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the catalog dimension from the first available source, unique on track_id, with weights."""
    chosen = C.first_available_catalog(_entries(spark, tables_dir), read_chart_pages(spark, tables_dir))
    return write_dimension(C.build_track_catalog(chosen), f"{new_run_dir(spark, 'catalog')}/dim_tracks", "track_id")


def catalog_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks added, removed and renamed between consecutive catalog snapshots."""
    return C.snapshot_diff(_entries(spark, tables_dir))


def catalog_artist_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist window statistics keyed by the catalog's artist, merging spelling variants."""
    enriched = C.enrich_plays(load_events(spark, tables_dir), _current_catalog(spark, tables_dir))
    return artist_window_stats(enriched)


_NORMALIZED_SQL = """
, norm AS (
  SELECT path, entry_no,
    coalesce(nullif(track_id, ''), nullif(id, '')) AS given_id,
    coalesce(nullif(track_name, ''), nullif(name, ''), 'Unknown Track') AS n_track_name,
    CASE WHEN artist_id <> '' THEN artist_id ELSE primary_artist_id END AS n_artist_id,
    coalesce(nullif(artist_name, ''), nullif(primary_artist_name, ''), nullif(artist, ''), 'Unknown Artist') AS n_artist_name,
    CAST(coalesce(nullif(duration_ms, 0), 210000) AS INTEGER) AS n_duration_ms, popularity
  FROM catalog_entries)
, chosen AS (SELECT coalesce(max(path) FILTER (WHERE regexp_full_match(path, 'tracks/[^/]+/tracks\\.json')),
                             max(path) FILTER (WHERE regexp_full_match(path, 'data/tracks/[^/]+/tracks\\.json'))) AS p
             FROM catalog_entries)
, cat AS (SELECT given_id AS track_id, n_track_name, n_artist_id, n_artist_name, n_duration_ms FROM (
            SELECT *, row_number() OVER (PARTITION BY given_id ORDER BY entry_no) AS rn
            FROM norm WHERE path = (SELECT p FROM chosen) AND given_id IS NOT NULL) WHERE rn = 1)
"""

LATEST_CATALOG_SNAPSHOT_SQL = """
WITH chosen AS (SELECT coalesce(max(path) FILTER (WHERE regexp_full_match(path, 'tracks/[^/]+/tracks\\.json')),
                                max(path) FILTER (WHERE regexp_full_match(path, 'data/tracks/[^/]+/tracks\\.json'))) AS p
                FROM catalog_entries)
SELECT path, entry_no, track_id, track_name, artist_id, artist_name, duration_ms, popularity, id, name
FROM catalog_entries WHERE path = (SELECT p FROM chosen)
"""

POPULARITY_WEIGHTS_SQL = """
WITH chosen AS (SELECT coalesce(max(path) FILTER (WHERE regexp_full_match(path, 'tracks/[^/]+/tracks\\.json')),
                                max(path) FILTER (WHERE regexp_full_match(path, 'data/tracks/[^/]+/tracks\\.json'))) AS p
                FROM catalog_entries)
, s AS (SELECT entry_no, popularity, coalesce(nullif(popularity, 0), 1) AS p FROM catalog_entries
        WHERE path = (SELECT p FROM chosen))
SELECT entry_no, popularity, p / sum(p) OVER () AS weight FROM s
"""

ENRICH_PLAYS_SQL = PLAY_EVENTS_SQL + _NORMALIZED_SQL + """
SELECT e."partition", e."offset", e.track_id, c.track_id IS NOT NULL AS matched,
  coalesce(c.n_track_name, 'Unknown Track') AS track_name, c.n_artist_id AS artist_id,
  coalesce(c.n_artist_name, 'Unknown Artist') AS artist_name, coalesce(c.n_duration_ms, 210000) AS duration_ms
FROM events e LEFT JOIN cat c ON e.track_id = c.track_id
"""

UNMATCHED_TRACK_PLAYS_SQL = PLAY_EVENTS_SQL + _NORMALIZED_SQL + """
SELECT e.track_id, count(*) AS plays, count(DISTINCT e.user_id) AS users, min(e.track_name) AS any_name
FROM events e WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.track_id = e.track_id)
GROUP BY e.track_id
"""

RESOLVE_UNKNOWN_TRACKS_SQL = PLAY_EVENTS_SQL + _NORMALIZED_SQL + r"""
, named AS (
  SELECT given_id, lower(strip_accents(trim(n_artist_name))) AS artist,
         list_distinct(regexp_extract_all(lower(strip_accents(n_track_name)), '[\p{L}\p{Nd}]+')) AS words
  FROM norm WHERE path = (SELECT p FROM chosen) AND given_id IS NOT NULL)
, unknown AS (
  SELECT track_id, track_name, artist_name, count(*) AS plays, lower(strip_accents(trim(artist_name))) AS artist,
         list_distinct(regexp_extract_all(lower(strip_accents(track_name)), '[\p{L}\p{Nd}]+')) AS words
  FROM events e WHERE track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM named n WHERE n.given_id = e.track_id) GROUP BY ALL)
, pairs AS (
  SELECT u.track_id, u.track_name, u.artist_name, n.given_id,
         len(list_intersect(u.words, n.words)) / len(list_distinct(list_concat(u.words, n.words))) AS similarity
  FROM unknown u JOIN named n ON n.artist = u.artist WHERE len(u.words) > 0)
, best AS (SELECT *, row_number() OVER (PARTITION BY track_id, track_name, artist_name ORDER BY similarity DESC, given_id) AS place
           FROM pairs WHERE similarity >= 0.5)
SELECT u.track_id, u.track_name, u.artist_name, u.plays, b.given_id AS matched_track_id, b.similarity
FROM unknown u LEFT JOIN best b ON b.place = 1 AND b.track_id = u.track_id
  AND b.track_name IS NOT DISTINCT FROM u.track_name AND b.artist_name IS NOT DISTINCT FROM u.artist_name
"""

CATALOG_ARTIST_WINDOW_STATS_SQL = PLAY_EVENTS_SQL + _NORMALIZED_SQL + f"""
, en AS (SELECT w.*, c.track_id IS NOT NULL AS hit, c.n_artist_id, c.n_artist_name
         FROM windowed w LEFT JOIN cat c ON w.track_id = c.track_id)
SELECT window_start, window_end, n_artist_id AS artist_id, coalesce(n_artist_name, 'Unknown Artist') AS artist_name,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_listeners,
       {mean_rate_sql()} AS avg_completion_rate,
       count(*) FILTER (WHERE skipped) AS skip_count,
       {half_up_sql("count(*) FILTER (WHERE skipped)", "count(*)")} AS skip_rate
FROM en GROUP BY ALL
"""

CATALOG_QUALITY_REPORT_SQL = "WITH x AS (SELECT 1)" + _NORMALIZED_SQL + """
, dup AS (SELECT path, count(*) FILTER (WHERE n > 1) AS duplicate_ids FROM (
            SELECT path, coalesce(given_id, 'gen-' || n_artist_name || chr(0) || n_track_name) AS tid, count(*) AS n
            FROM norm GROUP BY ALL) GROUP BY path)
SELECT c.path, count(*) AS entries,
  count(*) FILTER (WHERE (coalesce(track_id, '') = '' OR coalesce(track_name, '') = '')
                         AND (coalesce(id, '') <> '' OR coalesce(name, '') <> '')) AS aliased,
  any_value(d.duplicate_ids) AS duplicate_ids,
  count(*) FILTER (WHERE coalesce(duration_ms, 0) = 0) AS no_duration,
  count(*) FILTER (WHERE coalesce(popularity, 0) = 0) AS no_popularity
FROM catalog_entries c JOIN dup d USING (path) GROUP BY c.path
"""

FLATTEN_CHART_SQL = """
WITH p AS (SELECT fetched_at, page, body FROM chart_pages WHERE status = 200 AND json_valid(body)),
e AS (SELECT fetched_at, page, CAST(u.pos - 1 AS INTEGER) AS position, u.t AS t
      FROM p, LATERAL (SELECT unnest(json_extract(p.body, '$.tracks.track[*]')) AS t,
                              generate_subscripts(json_extract(p.body, '$.tracks.track[*]'), 1) AS pos) u)
SELECT fetched_at, page, position,
  coalesce(nullif(json_extract_string(t, '$.mbid'), ''), 'lfm:' || lower(coalesce(json_extract_string(t, '$.name'), ''))) AS track_id,
  coalesce(json_extract_string(t, '$.name'), 'Unknown') AS track_name,
  coalesce(nullif(json_extract_string(t, '$.artist.mbid'), ''), 'lfm:' || lower(coalesce(json_extract_string(t, '$.artist.name'), ''))) AS artist_id,
  coalesce(json_extract_string(t, '$.artist.name'), 'Unknown') AS artist_name,
  coalesce(try_cast(json_extract_string(t, '$.duration') AS BIGINT), 210) * 1000 AS duration_ms,
  coalesce(try_cast(json_extract_string(t, '$.playcount') AS BIGINT), 0) AS popularity
FROM e
"""

CATALOG_SNAPSHOT_DIFF_SQL = "WITH x AS (SELECT 1)" + _NORMALIZED_SQL + """
, firsts AS (SELECT path, given_id AS track_id, n_track_name AS track_name FROM (
    SELECT *, row_number() OVER (PARTITION BY path, given_id ORDER BY entry_no) AS rn FROM norm WHERE given_id IS NOT NULL)
  WHERE rn = 1)
, paths AS (SELECT DISTINCT path, regexp_extract(path, '^(.*)/[^/]+/tracks\\.json$', 1) AS dir FROM catalog_entries)
, pairs AS (SELECT path, lag(path) OVER (PARTITION BY dir ORDER BY path) AS previous_path FROM paths WHERE dir <> '')
, p AS (SELECT * FROM pairs WHERE previous_path IS NOT NULL)
, new AS (SELECT p.path, p.previous_path, f.track_id, f.track_name FROM p JOIN firsts f ON f.path = p.path)
, old AS (SELECT p.path, p.previous_path, f.track_id, f.track_name AS old_name FROM p JOIN firsts f ON f.path = p.previous_path)
SELECT coalesce(new.path, old.path) AS path, coalesce(new.previous_path, old.previous_path) AS previous_path,
       coalesce(new.track_id, old.track_id) AS track_id,
       CASE WHEN old.old_name IS NULL THEN 'added' WHEN new.track_name IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       old.old_name, new.track_name AS new_name
FROM new FULL JOIN old ON new.path = old.path AND new.previous_path = old.previous_path AND new.track_id = old.track_id
WHERE old.old_name IS NULL OR new.track_name IS NULL OR new.track_name <> old.old_name
"""
