"""Video work-list jobs over a folder of tables (url_requests, seen_urls,
playlists, playlist_entries, videos, video_formats)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators import videos as vid
from pumpwatch.operators import worklist as wl
from pumpwatch.plans.worklist_run import WorkListRun
from pumpwatch.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def work_list_parse(spark, folder):
    """Accepted entries; :func:`work_list_rejects` lists the others."""
    return wl.work_list_parse(_t(spark, folder, "url_requests"))


def work_list_rejects(spark, folder):
    return wl.work_list_rejects(_t(spark, folder, "url_requests"))


def url_kind(spark, folder):
    return wl.url_kind(_t(spark, folder, "url_requests"))


def registry_seen(spark, folder):
    return wl.registry_seen(_t(spark, folder, "url_requests"), _t(spark, folder, "seen_urls"))


def url_registry_new(spark, folder, root=None, run="1"):
    """The URLs that a run adds to the registry kept under ``root``."""
    return WorkListRun(spark, folder, root, run).new_lines().select("req_id", "url")


def registry_after(spark, folder, root=None, run="1"):
    """The registry after a run: earlier lines as they were, then the new ones."""
    return WorkListRun(spark, folder, root, run).registry()


def playlist_expand(spark, folder):
    return wl.playlist_expand(_t(spark, folder, "url_requests"), _t(spark, folder, "seen_urls"),
                              _t(spark, folder, "playlist_entries"), _t(spark, folder, "videos"))


def resume_ordinals(spark, folder, start: int = 1):
    return wl.resume_ordinals(_t(spark, folder, "playlist_entries"), start)


def quality_label_height(spark, folder):
    return vid.quality_label_height(_t(spark, folder, "video_formats"))


def best_stream_under_cap(spark, folder, cap: int = 1080):
    return vid.best_stream_under_cap(_t(spark, folder, "video_formats"), cap)


def normalise_punctuation(spark, folder):
    return vid.normalise_punctuation(_t(spark, folder, "videos"))


def normalise_digits(spark, folder):
    return vid.normalise_digits(_t(spark, folder, "videos"))


def title_clean(spark, folder):
    return vid.title_clean(_t(spark, folder, "videos"))


def folder_slug(spark, folder):
    return vid.folder_slug(_t(spark, folder, "playlists"), _t(spark, folder, "videos"))


def slugify(spark, folder):
    return vid.slugify(_t(spark, folder, "videos"))


def download_plan(spark, folder, cap: int = 1080, root=None, run="1"):
    """Do a whole run of the work list; returns the files planned for each request."""
    job = WorkListRun(spark, folder, root, run, cap)
    job.log()
    return job.plan()


def worklist_run_log(spark, folder, root=None, run="1"):
    """Do a whole run of the work list; returns what became of each request."""
    return WorkListRun(spark, folder, root, run).log()


def fetch_manifest(spark, folder, root=None, run="1"):
    """The files that a run has still to fetch, each once."""
    return WorkListRun(spark, folder, root, run).manifest()


def download_folders(spark, folder, root=None, run="1"):
    """Per download folder of a run: its source URL, files, playing time and expected size."""
    return WorkListRun(spark, folder, root, run).folders()


def caption_targets(spark, folder, lang: str = "en"):
    plan = download_plan(spark, folder)
    return vid.caption_targets(plan, _t(spark, folder, "videos"), lang)
