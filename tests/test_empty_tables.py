"""Jobs over empty tables give empty results, not errors."""

import pytest

from placecraft.plans import jobs
from placecraft.sources.tables import read_table

from helpers import TABLES


@pytest.fixture(scope="module", params=["ratings", "listings"])
def folder(spark, sf001, tmp_path_factory, request):
    path = str(tmp_path_factory.mktemp(request.param))
    for name in TABLES:
        table = read_table(spark, sf001, name)
        (table.where("false") if name == request.param else table).write.parquet(f"{path}/{name}.parquet")
    return request.param, path


@pytest.mark.parametrize(
    "job, needs",
    [
        (jobs.train_als, "ratings"), (jobs.recommend_top_n, "ratings"), (jobs.recommend_places, "ratings"),
        (jobs.rekey_ratings, "ratings listings"), (jobs.cluster_districts, "listings"), (jobs.match_places, "listings"),
        (jobs.ratings_with_place_version, "ratings"), (jobs.rating_shifts, "ratings"), (jobs.trusted_raters, "ratings"),
        (jobs.delivery_delay_quantiles, "ratings"), (jobs.live_rating_sessions, "ratings"),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_no_rows(spark, folder, job, needs):
    empty, path = folder
    result = job(spark, path)
    assert (result.count() == 0) == (empty in needs)


def test_reports_without_places(spark, folder):
    empty, path = folder
    rows = jobs.analytics_report(spark, path).where("section = 'n_places'").collect()
    assert (rows[0].value == 0) == (empty == "listings")
    assert jobs.refresh_district_summary(spark, path).count() > 0
