"""Listing, search, facet and change cases on the small catalogue."""

import datetime as dt

import pytest

from estante.plans import catalog, changes, search
from estante.sources import schemas
from estante.sources.catalog import read_catalog
from tests.small_catalog import write_catalog


@pytest.fixture(scope="module")
def cat(spark):
    return read_catalog(spark, write_catalog(spark))


def ids(df):
    return [r.id for r in df.orderBy("position").collect()]


def test_listing_defaults_newest_first_with_total(cat):
    rows = catalog.list_books(cat).orderBy("position").collect()
    assert [r.id for r in rows] == [5, 4, 3, 2, 1]
    assert {r.total_records for r in rows} == {5}


def test_tag_filter_needs_every_tag_exactly(cat):
    assert ids(catalog.list_books(cat, tags=("historia", "ensayo"))) == [5, 1]
    assert ids(catalog.list_books(cat, tags=("poesia",))) == []


def test_author_filter_matches_second_author(cat):
    assert ids(catalog.list_books(cat, authslug="de-la-cruz-oscar")) == [2]


def test_sort_by_tags_compares_arrays_element_by_element(cat):
    assert ids(catalog.list_books(cat, sort="tags")) == [4, 5, 2, 1, 3]


def test_pages_and_past_the_end(cat):
    page3 = catalog.list_books(cat, page=3, page_size=2).collect()
    assert [r.id for r in page3] == [1] and page3[0].total_records == 5
    assert catalog.list_books(cat, page=4, page_size=2).count() == 0


def test_deep_page_path_equals_top_k_path(cat, monkeypatch):
    from estante.operators import paging

    shallow = [tuple(r) for r in catalog.list_books(cat, page=2, page_size=2, sort="title").collect()]
    monkeypatch.setattr(paging, "TOP_K_ROWS", 0)
    deep = [tuple(r) for r in catalog.list_books(cat, page=2, page_size=2, sort="title").collect()]
    assert sorted(shallow) == sorted(deep)


def test_bad_page_arguments_are_errors(cat):
    from estante.operators.paging import PageError

    for kw in ({"page": 0}, {"page_size": 101}, {"sort": "random"}, {"sort": "-pages"}):
        with pytest.raises(PageError):
            catalog.list_books(cat, **kw)


def test_spanish_search(cat):
    assert ids(search.search_books(cat, title="guerras historia")) == [2, 1]
    assert ids(search.search_books(cat, title="ILIADA")) == [3]
    assert ids(search.search_books(cat, title="de la")) == []
    assert ids(search.search_books(cat, title=" ")) == []
    assert ids(search.search_books(cat, title="")) == [5, 4, 3, 2, 1]


def test_author_name_search(cat):
    got = catalog.list_authors(cat, name="marquez gabriel").collect()
    assert [r.id for r in got] == [1]
    assert catalog.list_authors(cat, name="gabr").count() == 0


def test_author_counts_both_roles_but_page_lists_first_only(cat):
    counts = {r.author_id: (r.book_count, r.first_count)
              for r in catalog.author_book_counts_query(cat.spark, cat.root).collect()}
    assert counts == {1: (3, 2), 2: (1, 1), 3: (2, 2), 4: (1, 0), 5: (0, 0)}
    assert catalog.author_books(cat, author_id=4).count() == 0


def test_tag_counts(cat):
    got = {r.name: r.book_count for r in catalog.list_tags(cat).collect()}
    assert got == {"arte": 1, "clásico": 1, "ensayo": 3, "historia": 3, "poesía": 1}


def _feed(spark, rows):
    base = dt.datetime(2024, 2, 1)
    full = [(seq, base + dt.timedelta(minutes=seq), e, a, t, v, p) for seq, e, a, t, v, p in rows]
    return full


def test_guarded_author_deletes(spark):
    feed = _feed(spark, [(1, "author", "delete", 4, None, None), (2, "author", "delete", 5, None, None),
                         (3, "author", "delete", 99, None, None), (4, "author", "delete", 5, None, None)])
    cat = read_catalog(spark, write_catalog(spark, {"change_feed": feed}))
    outcomes, tables = changes.delete_authors(cat)
    got = {r.seq: (r.outcome, r.blocking_books) for r in outcomes.collect()}
    assert got == {1: ("referenced", 1), 2: ("applied", 0), 3: ("not_found", 0), 4: ("not_found", 0)}
    assert sorted(r.id for r in tables["authors"].collect()) == [1, 2, 3, 4]


def test_versioned_patches_one_wins(spark):
    feed = _feed(spark, [(1, "book", "patch", 2, 1, '{"year": 1990}'), (2, "book", "patch", 2, 1, '{"year": 1991}')])
    cat = read_catalog(spark, write_catalog(spark, {"change_feed": feed}))
    outcomes, tables = changes.patch_books(cat)
    got = {r.seq: (r.outcome, r.version) for r in outcomes.collect()}
    assert got == {1: ("applied", 2), 2: ("edit_conflict", 2)}
    book2 = [r for r in tables["books"].collect() if r.id == 2][0]
    assert (book2.year, book2.version, book2.auth2_id, book2.slug) == (1990, 2, 4, "garcia-marquez-gabriel-la-guerra-1")


def test_schema_of_listing(cat):
    assert catalog.list_books(cat).columns == catalog.LIST_COLUMNS
    assert schemas.BOOKS.fieldNames()[0] == "id"


def test_page_metadata(cat):
    from estante.operators.paging import page_metadata

    meta = page_metadata(catalog.list_books(cat, page=3, page_size=2), 3, 2).collect()
    assert [tuple(m) for m in meta] == [(3, 2, 1, 3, 5)]
    assert page_metadata(catalog.list_books(cat, page=4, page_size=2), 4, 2).count() == 0
