"""Video metadata steps: stream choice, file titles, folder slugs, the download plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions import text as tx
from pumpwatch.operators import worklist


def quality_label_height(formats: DataFrame) -> DataFrame:
    """``video_url, list_pos, height`` with height read from the quality label."""
    return formats.select("video_url", "list_pos", tx.label_height("quality_label").alias("height"))


def best_stream_under_cap(formats: DataFrame, cap: int = 1080) -> DataFrame:
    """Per video the progressive MP4 stream of greatest height <= cap (ties: lowest list_pos)."""
    cand = (formats.withColumn("height", tx.label_height("quality_label"))
            .where(F.col("progressive") & F.col("mime_type").contains("video/mp4;")
                   & F.col("stream_url").isNotNull() & (F.col("height") <= cap)))
    best = cand.groupBy("video_url").agg(F.min_by(
        F.struct("list_pos", "itag", "height", "stream_url"),
        F.struct((-F.col("height")).alias("h"), F.col("list_pos").alias("p"))).alias("_b"))
    return best.select("video_url", "_b.list_pos", "_b.itag", "_b.height", "_b.stream_url")


def normalise_punctuation(videos: DataFrame) -> DataFrame:
    return videos.select("video_url", tx.punctuation_to_hyphen("title").alias("title_p"))


def normalise_digits(videos: DataFrame) -> DataFrame:
    return videos.select("video_url", tx.persian_digits_to_ascii("title").alias("title_d"))


def title_clean(videos: DataFrame) -> DataFrame:
    return videos.select("video_url", tx.file_title("title").alias("clean_title"))


def slugify(videos: DataFrame) -> DataFrame:
    """Slug of each non-null description."""
    return (videos.where(F.col("description").isNotNull())
            .select("video_url", tx.slug("description").alias("slug")))


def folder_slug(playlists: DataFrame, videos: DataFrame) -> DataFrame:
    """Folder name of each playlist (title_owner) and video (title_author)."""
    def name(a, b):
        return F.concat(F.coalesce(F.col(a), F.lit("")), F.lit("_"), F.coalesce(F.col(b), F.lit("")))
    lists = playlists.select(F.col("playlist_url").alias("url"), F.lit("playlist").alias("kind"),
                             tx.slug(name("title", "owner")).alias("slug"))
    vids = videos.select(F.col("video_url").alias("url"), F.lit("video").alias("kind"),
                         tx.slug(name("title", "author")).alias("slug"))
    return lists.unionByName(vids)


def request_folders(requests: DataFrame, playlists: DataFrame, videos: DataFrame) -> DataFrame:
    """``req_id, folder`` of each accepted request; NULL if no title is known for its URL."""
    kinds = worklist.work_list_parse(requests).select("req_id", "url")
    folders = folder_slug(playlists, videos)
    list_folders = folders.where(F.col("kind") == "playlist").select(
        worklist.playlist_key(F.col("url")).alias("_key"), F.col("slug").alias("_list_slug"))
    video_folders = folders.where(F.col("kind") == "video").select(
        F.col("url").alias("_vurl"), F.col("slug").alias("_video_slug"))
    return (kinds.withColumn("_key", F.when(worklist.is_playlist(F.col("url")), worklist.playlist_key(F.col("url"))))
            .join(list_folders, "_key", "left")
            .join(video_folders, F.col("url") == F.col("_vurl"), "left")
            .select("req_id", F.when(worklist.is_playlist(F.col("url")), F.col("_list_slug"))
                    .otherwise(F.col("_video_slug")).alias("folder")))


def download_plan(requests: DataFrame, seen_urls: DataFrame, playlists: DataFrame,
                  entries: DataFrame, videos: DataFrame, formats: DataFrame,
                  cap: int = 1080) -> DataFrame:
    """One row per expanded video that has a stream: folder, file name and stream."""
    expanded = worklist.playlist_expand(requests, seen_urls, entries, videos)
    req = request_folders(requests, playlists, videos)
    titles = title_clean(videos)
    streams = best_stream_under_cap(formats, cap).select("video_url", "itag", "height", "stream_url")
    plan = (expanded.join(streams, "video_url")
            .join(titles, "video_url", "left")
            .join(req, "req_id", "left"))
    return plan.select(
        "req_id", "position", "video_url", "folder",
        F.concat(F.col("ordinal"), F.lit("_"), F.coalesce(F.col("clean_title"), F.lit("")), F.lit(".mp4")
                 ).alias("file_name"),
        "itag", "height", "stream_url")


def fetch_manifest(plan: DataFrame) -> DataFrame:
    """The files of a plan, each once, as its first request asks for it; ``plan_rows`` counts all that do."""
    first = ["req_id", "position", "video_url", "itag", "height", "stream_url"]
    files = plan.where(F.col("folder").isNotNull()).groupBy("folder", "file_name").agg(
        F.min_by(F.struct(*first), F.struct("req_id", "position")).alias("_first"), F.count(F.lit(1)).alias("plan_rows"))
    return files.select("folder", "file_name", *[F.col(f"_first.{c}").alias(c) for c in first], "plan_rows")


def folder_sources(log: DataFrame, folders: DataFrame) -> DataFrame:
    """``folder, url``: the URL that was last requested into each folder, of requests with something known."""
    known = log.where(F.col("outcome").isin("nothing_left", "no_stream", "planned")).join(folders, "req_id")
    return known.where(F.col("folder").isNotNull()).groupBy("folder").agg(F.max_by("url", "req_id").alias("url"))


def download_folders(sources: DataFrame, manifest: DataFrame, videos: DataFrame, formats: DataFrame, cap: int = 1080) -> DataFrame:
    """``folder, url, files, seconds, bytes``: what each folder will hold, by playing time and bit rate."""
    streams = best_stream_under_cap(formats, cap).join(formats.select("video_url", "list_pos", "bitrate"), ["video_url", "list_pos"])
    size = F.expr("bitrate * length_s div 8")
    files = (manifest.select("folder", "video_url").join(videos.select("video_url", F.col("length_s").cast("long").alias("length_s")), "video_url", "left")
             .join(streams.select("video_url", "bitrate"), "video_url", "left")
             .groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.sum("length_s").alias("seconds"), F.sum(size).alias("bytes")))
    return sources.join(files, "folder", "left").select("folder", "url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files", "seconds", "bytes")])


def caption_targets(plan: DataFrame, videos: DataFrame, lang: str = "en") -> DataFrame:
    """Subtitle and description files for planned videos that offer captions in ``lang``."""
    offered = videos.where(F.array_contains(F.col("caption_langs"), lang)).select("video_url", "description")
    joined = plan.join(offered, "video_url")
    stem = F.regexp_replace(F.col("file_name"), r"\.mp4$", "")
    return joined.select(
        "req_id", "position",
        F.concat(stem, F.lit(".srt")).alias("srt_name"),
        F.when(F.col("description").isNotNull(), F.concat(stem, F.lit(".description"))).alias("description_name"),
        "description")


# ---------------------------------------------------------------- reference SQL (DuckDB)
_PUNCT_SQL = "translate({c}, '!\"#$%&''()*+,-./:;<=>?@[\\]^_`{{|}}~', '--------------------------------')"
_DIGITS_SQL = "translate({c}, '۰۱۲۳۴۵۶۷۸۹', '0123456789')"
_HEIGHT_SQL = ("CASE WHEN contains(quality_label, 'p') AND regexp_full_match(split_part(quality_label, 'p', 1), '[0-9]+') "
               "THEN TRY_CAST(split_part(quality_label, 'p', 1) AS INTEGER) END")
_SLUG_SQL = ("regexp_replace(regexp_replace(regexp_replace({c}, '[^\\p{{L}}\\p{{N}}_\\s-]', '', 'g'), "
             "'^\\s+|\\s+$', '', 'g'), '[-\\s]+', '-', 'g')")

NORMALISE_PUNCTUATION_SQL = f"SELECT video_url, {_PUNCT_SQL.format(c='title')} AS title_p FROM videos"
NORMALISE_DIGITS_SQL = f"SELECT video_url, {_DIGITS_SQL.format(c='title')} AS title_d FROM videos"
TITLE_CLEAN_SQL = f"SELECT video_url, {_DIGITS_SQL.format(c=_PUNCT_SQL.format(c='title'))} AS clean_title FROM videos"
QUALITY_LABEL_HEIGHT_SQL = f"SELECT video_url, list_pos, {_HEIGHT_SQL} AS height FROM video_formats"
BEST_STREAM_UNDER_CAP_SQL = f"""
WITH c AS (SELECT *, {_HEIGHT_SQL} AS height FROM video_formats
           WHERE progressive AND contains(mime_type, 'video/mp4;') AND stream_url IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY video_url ORDER BY height DESC, list_pos) AS rn
      FROM c WHERE height <= 1080)
SELECT video_url, list_pos, itag, height, stream_url FROM r WHERE rn = 1
"""
SLUGIFY_SQL = f"SELECT video_url, {_SLUG_SQL.format(c='description')} AS slug FROM videos WHERE description IS NOT NULL"
FOLDER_SLUG_SQL = f"""
SELECT playlist_url AS url, 'playlist' AS kind,
       {_SLUG_SQL.format(c="coalesce(title, '') || '_' || coalesce(owner, '')")} AS slug FROM playlists
UNION ALL
SELECT video_url, 'video', {_SLUG_SQL.format(c="coalesce(title, '') || '_' || coalesce(author, '')")} FROM videos
"""
