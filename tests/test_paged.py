"""The paged feed reader against pages served from local files (file:// URLs)."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from roadlake import schemas
from roadlake.sources.paged import find_end, parse_page, read_paged_feed


def _serve_pages(rows, header, folder, page_size):
    os.makedirs(folder, exist_ok=True)
    for start in range(0, max(len(rows), 1), page_size):
        chunk = rows[start:start + page_size]
        if not chunk and start > 0:
            break
        with open(os.path.join(folder, f"page-{start}.csv"), "w") as fh:
            fh.write(",".join(header) + "\n")
            for r in chunk:
                fh.write(",".join("" if v is None else str(v) for v in r) + "\n")
    return "file://" + os.path.join(folder, "page-{offset}.csv") + "?limit={limit}&where={where}&order={order}"


@pytest.fixture()
def lanes(spark, small_folder):
    df = spark.read.parquet(os.path.join(small_folder, "lane_counts.parquet")).orderBy("unnamed_column", "station_id")
    return [tuple(r) for r in df.collect()[:1000]]


@pytest.mark.parametrize("page_size", [100, 250, 1000])
def test_pages_read_in_parallel_without_loss(spark, lanes, scratch_dir, page_size):
    header = schemas.LANE_COUNTS.fieldNames()
    # Columns are served in a different order; the reader binds them by header name.
    served = header[::-1]
    url = _serve_pages([r[::-1] for r in lanes], served, os.path.join(scratch_dir, "p"), page_size)
    url = url.replace("?limit={limit}&where={where}&order={order}", "")
    df = read_paged_feed(spark, url, schemas.LANE_COUNTS, rows=len(lanes), order="unnamed_column",
                         page_size=page_size)
    assert df.rdd.getNumPartitions() == -(-len(lanes) // page_size)
    got = sorted([tuple(r) for r in df.collect()], key=str)
    assert got == sorted(lanes, key=str)


def test_missing_middle_page_fails(spark, lanes, scratch_dir):
    folder = os.path.join(scratch_dir, "p")
    url = _serve_pages(lanes, schemas.LANE_COUNTS.fieldNames(), folder, 300).split("?")[0]
    os.remove(os.path.join(folder, "page-300.csv"))
    with pytest.raises(Exception):
        read_paged_feed(spark, url, schemas.LANE_COUNTS, rows=len(lanes), order="x", page_size=300).collect()


def test_empty_feed_is_an_empty_typed_table(spark, scratch_dir):
    df = read_paged_feed(spark, "file:///nonexistent/page-{offset}.csv", schemas.LANE_COUNTS, rows=0, order="x")
    assert df.count() == 0 and df.schema == schemas.LANE_COUNTS


def test_incident_pages_pass_the_date_range_to_the_server(spark, scratch_dir):
    from roadlake.sources.paged import read_incident_pages

    folder = os.path.join(scratch_dir, "c")
    os.makedirs(folder)
    # Made-up single-page feed; the page file name carries the predicate the reader sends.
    with open(os.path.join(folder, "page-0.csv"), "w") as fh:
        fh.write("collision_id,crash_date,crash_time\n1,2020-12-31T23:10:00.000,23:10\n")
    where = "crash_date between '2020-01-01T00:00:00.000' and '2020-12-31T23:59:59.999'"
    os.rename(os.path.join(folder, "page-0.csv"), os.path.join(folder, f"page-0-{where}.csv"))
    url = "file://" + folder + "/page-{offset}-{where}.csv"
    rows = read_incident_pages(spark, url, rows=1).collect()
    assert [(r["collision_id"], r["crash_time"]) for r in rows] == [(1, "23:10")]


def test_the_feed_is_asked_for_its_row_count(spark, scratch_dir):
    from roadlake.sources.paged import read_traffic_pages

    # Made-up pages in which equal rows meet a page border; the count stands where the feed would answer.
    rows = [(1, 36, 5), (1, 36, 5), (1, 36, 5), (2, 36, 7), (2, 36, 8)]
    folder = os.path.join(scratch_dir, "p")
    url = _serve_pages(rows, ["station_id", "state_cd", "veh_count"], folder, 2).split("?")[0]
    with open(os.path.join(folder, "count-state_cd=36.csv"), "w") as fh:
        fh.write("count\n5\n")
    pages = read_traffic_pages(spark, url, page_size=2, count_url=f"file://{folder}/count-{{where}}.csv")
    assert sorted(tuple(r) for r in pages.select("station_id", "state_cd", "veh_count").collect()) == rows


def test_end_of_a_feed_is_found_with_few_requests():
    for rows in (0, 1, 2, 99, 100, 101, 12_345, 1_000_000):
        for step in (1, 100, 50_000):
            asked = []
            assert find_end(lambda offset, rows=rows: asked.append(offset) or offset < rows, step) == rows
            assert len(asked) < 45


def test_missing_and_empty_texts_stay_apart():
    schema = pa.schema([("a", pa.string()), ("n", pa.int64()), ("absent", pa.string()), ("x", pa.float64())])
    page = parse_page('N,A,x\n1,,0.5\n"","",\n"3","a ""quoted"", text\nover lines",7\n', schema)
    assert page.schema == schema and page.to_pydict() == {
        "a": [None, "", 'a "quoted", text\nover lines'], "n": [1, None, 3], "absent": [None] * 3, "x": [0.5, None, 7.0]}
    assert parse_page("", schema).num_rows == parse_page("N,A\n", schema).num_rows == 0
