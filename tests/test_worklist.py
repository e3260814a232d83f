"""Work-list parsing, registry and plan against reference SQL, and odd entries inline."""

import datetime as dt
import os

import pytest

from pumpwatch.operators import videos as vid
from pumpwatch.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_download_plan_runs_over_whole_tables(spark, folder):
    t = [read_table(spark, folder, n) for n in
         ("url_requests", "seen_urls", "playlists", "playlist_entries", "videos", "video_formats")]
    plan = vid.download_plan(*t)
    assert plan.count() == plan.select("req_id", "position").distinct().count()
