"""Searches of many terms and stored pages against their one-at-a-time counterparts."""

import pytest

from staffgrid.operators import listing, pages, search
from staffgrid.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_of_all_applicants(spark, folder):
    assert_same_rows(search.run_applicant_search(spark, data_dir(folder)), duck(data_dir(folder)), search.APPLICANT_SEARCH_SQL)


def test_all_terms_find_what_each_finds_alone(spark):
    people = ["Ann Lee", "ann_lee", "Ána", "a\\b", "Bo", "O", "", None, "100%", "ßtrauß", "Łuk", "Ann Lee"]
    users = spark.createDataFrame([(f"u{i}", f"{n}@x.test" if i % 3 else None, n, n, n, True, None, None) for i, n in enumerate(people)],
                                  "users_id string, email string, username string, first_name string, last_name string, "
                                  "is_active boolean, created_at timestamp, updated_at timestamp")
    terms = ["ann", "ANN", "a", "o", "%", "_", "n%l", "nn_", "a_a", "\\", "a\\b", "zzz", "ann lee@x", "ß", " ", "łuk", "%%_", "", None]
    got = search.search_all(spark.createDataFrame([(t,) for t in terms * 2], "term string"), users, search.piece_index(users))
    want = [(t, r.users_id) for t in terms if t for r in listing.user_search(users, t).collect()]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert search.search_all(spark.createDataFrame([], "term string"), users, search.piece_index(users)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positions_of_the_whole_listing(spark, folder):
    assert_same_rows(pages.run_listing_pages(spark, data_dir(folder)), duck(data_dir(folder)), pages.LISTING_PAGES_SQL)


def test_stored_pages_equal_sorted_ones(spark):
    t = Tables(spark, data_dir("odd"))
    run = pages.publish_pages(t, 1000)
    summary = spark.read.parquet(run.table_path("summary")).first()
    assert summary.page_size == 100 and summary.total_pages == -(-summary.total // 100)
    for page in (1, 2, summary.total_pages - 1, summary.total_pages, summary.total_pages + 1):
        want = listing.list_time_entries(t.timesheet_entries, t.users, t.projects, start_date=None, end_date=None, page=page, page_size=100)
        assert rows_of_spark(pages.read_page(spark, run.path, page, 100)) == rows_of_spark(want.drop("total"))
    with pytest.raises(listing.PagingError):
        pages.read_page(spark, run.path, 0)
