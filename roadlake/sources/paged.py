"""A reader for limit/offset-paged CSV feeds, as Spark's Python Data Source ``paged_csv_feed``.

The remote feed serves pages of ``page_size`` rows at a URL built from a
template with ``{limit}``, ``{offset}``, ``{where}`` and ``{order}``.  The
reader plans one input partition per page, so all pages are fetched in
parallel on the executors and none is skipped or read twice; an ordering key
is required so pages do not overlap.  It needs to know where the feed ends:
that is given as ``rows``, asked from the feed at ``count_url``, or else found
with a few single-row requests.  A page that cannot be fetched or parsed, or
that is shorter than planned, fails the read instead of leaving a partial
feed, and a feed of zero rows is an empty table with the declared schema.  The
filter travels as a URL parameter, so it is applied by the feed's server and
works in any session.

In string columns an empty field is NULL and a quoted empty one an empty text.

    spark.dataSource.register(PagedCsvFeed)
    df = (spark.read.format("paged_csv_feed").schema(schemas.LANE_COUNTS)
          .option("url", "https://host/feed.csv?$limit={limit}&$offset={offset}&$where={where}&$order={order}")
          .option("order", "station_id,year,month,day,hours").option("where", "state_cd=36")
          .load())
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from roadlake.schemas import COLLISIONS, LANE_COUNTS

DEFAULT_PAGE_SIZE = 50_000


class PageRange(InputPartition):
    """One page: its offset and the number of rows it must hold."""

    def __init__(self, offset: int, rows: int):
        super().__init__((offset, rows))
        self.offset = offset
        self.rows = rows


def find_end(has_row: Callable[[int], bool], step: int) -> int:
    """The number of rows of a feed that only tells whether it has a row at an offset.

    The offset doubles from ``step`` until there is none, then the gap between
    the last row found and that offset is halved until it closes.
    """
    if not has_row(0):
        return 0
    last, beyond = 0, step
    while has_row(beyond):
        last, beyond = beyond, 2 * beyond
    while beyond - last > 1:
        middle = (last + beyond) // 2
        last, beyond = (middle, beyond) if has_row(middle) else (last, middle)
    return beyond


def parse_page(text: str, schema: pa.Schema) -> pa.Table:
    """A CSV page as a table of ``schema``, its columns found by name in any case; missing ones are NULL."""
    if not text.strip():
        return schema.empty_table()
    header = next(csv.reader(io.StringIO(text)))
    strings = pyarrow.csv.read_csv(
        io.BytesIO(text.encode()),
        parse_options=pyarrow.csv.ParseOptions(newlines_in_values=True),
        convert_options=pyarrow.csv.ConvertOptions(
            column_types={name: pa.string() for name in header}, null_values=[""], strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    served = {name.strip().lower(): i for i, name in enumerate(header)}
    columns = []
    for column in schema:
        at = served.get(column.name.lower())
        values = pa.nulls(strings.num_rows, pa.string()) if at is None else strings.column(at)
        if not pa.types.is_string(column.type):
            values = pc.if_else(pc.equal(values, ""), None, values)
            if pa.types.is_date(column.type):
                values = pc.utf8_slice_codeunits(values, 0, 10)
        columns.append(values.cast(column.type))
    return pa.Table.from_arrays(columns, schema=schema)


class PagedCsvFeedReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.template = options["url"]
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        if "order" not in options:
            raise ValueError("paged_csv_feed needs an 'order' option so that pages do not overlap")
        self.order = options["order"]
        self.where = options.get("where", "")
        self.timeout = float(options.get("timeout", 60))
        if "rows" in options:
            self.rows = int(options["rows"])
        elif "count_url" in options:
            self.rows = self._count_rows(options["count_url"])
        else:
            self.rows = find_end(lambda offset: self._page(offset, 1).num_rows > 0, self.page_size)

    def _count_rows(self, template: str) -> int:
        """The feed's own count of the rows that match the filter: a CSV page with a header and one number."""
        url = template.format(where=urllib.parse.quote(self.where))
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            _, (count,) = csv.reader(io.StringIO(resp.read().decode("utf-8")))
        return int(count)

    def partitions(self):
        pages = math.ceil(self.rows / self.page_size) if self.rows > 0 else 0
        return [
            PageRange(i * self.page_size, min(self.page_size, self.rows - i * self.page_size)) for i in range(pages)
        ]

    def fetch(self, offset: int, limit: int) -> str:
        """The CSV text of at most ``limit`` rows from ``offset`` on."""
        quote = urllib.parse.quote
        url = self.template.format(limit=limit, offset=offset, where=quote(self.where), order=quote(self.order))
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")

    def _page(self, offset: int, limit: int) -> pa.Table:
        return parse_page(self.fetch(offset, limit), to_arrow_schema(self.schema))

    def read(self, partition: PageRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            # Spark asks a reader without partitions for one unnamed partition.
            if self.rows > 0:
                raise ValueError("paged_csv_feed: a page was requested without an offset")
            return
        page = self._page(partition.offset, self.page_size)
        if page.num_rows != partition.rows:
            raise ValueError(f"page at offset {partition.offset} has {page.num_rows} rows, expected {partition.rows}")
        yield from page.to_batches()


class PagedCsvFeed(DataSource):
    """Spark data source ``paged_csv_feed``: a limit/offset-paged CSV feed read page-parallel."""

    @classmethod
    def name(cls) -> str:
        return "paged_csv_feed"

    def schema(self):
        raise ValueError("paged_csv_feed needs a declared schema: spark.read.format(...).schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return PagedCsvFeedReader(schema, self.options)


def read_paged_feed(spark, url: str, schema: T.StructType, order: str, rows: int | None = None, where: str = "",
                    page_size: int = DEFAULT_PAGE_SIZE, count_url: str = "", source: type[PagedCsvFeed] = PagedCsvFeed):
    """Read a paged feed with the declared ``schema``.

    ``rows`` is the feed's row count for the filter.  Without it the feed is
    asked for it at ``count_url``, and without that its end is searched for.
    ``source`` may be a subclass whose reader fetches pages in another way.
    """
    # Executors need not have the modules that define the source.
    for module in {__name__, source.__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])
    spark.dataSource.register(source)
    end = {"rows": str(rows)} if rows is not None else {"count_url": count_url} if count_url else {}
    return (
        spark.read.format(source.name())
        .schema(schema)
        .options(url=url, order=order, where=where, page_size=str(page_size), **end)
        .load()
    )


def read_traffic_pages(spark, url: str, state_cd: int = 36,
                       order: str = "station_id,year,month,day,hours,direction,lane,:id", **options):
    """One state's lane-count pages; the state filter is applied by the feed's server."""
    return read_paged_feed(spark, url, LANE_COUNTS, order, where=f"state_cd={int(state_cd)}", **options)


def read_incident_pages(spark, url: str, start: str = "2020-01-01", end: str = "2020-12-31",
                        order: str = "crash_date,collision_id,:id", **options):
    """Collision pages of an inclusive date range; the whole last day is kept."""
    first = dt.date.fromisoformat(str(start)).isoformat()
    last = dt.date.fromisoformat(str(end)).isoformat()
    where = f"crash_date between '{first}T00:00:00.000' and '{last}T23:59:59.999'"
    return read_paged_feed(spark, url, COLLISIONS, order, where=where, **options)
