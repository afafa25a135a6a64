"""Parallel ingest from a paged web API as a Spark data source.

A fetch run reads a respondent's newest records first, ``page_size`` per
request, to the last page unless ``max_pages`` sets a limit.  Here each (respondent, page) is one
input partition, so executors fetch pages in parallel instead of one
process looping over them.  Pages past the end of the data come back empty
and give no rows.

The transport is injected: a callable ``(respondent, offset, length) ->
body text`` that performs the HTTP request (or reads recorded responses).
It travels to executors inside the data source class, so credentials stay
in the callable and never appear in options, plans or logs.  A failed
request raises, which fails the task and lets Spark retry it.

With the option ``push_filters``, which needs the session setting
``spark.sql.python.filterPushdown.enabled``, filters decide what is requested.  Filters on ``respondent_requested`` choose the respondents.  Filters
on ``day``, the date that a record's period starts with, choose the pages: as
records come newest first, a few requests find the first and the last page
that can hold a day of the range.  Call ``load()`` anew for every query then: Spark 4.1
keeps the requests of one filter for later queries over the same DataFrame.

Usage::

    source = paged_source(my_transport)
    spark.dataSource.register(source)
    df = (spark.read.format(source.name())
          .option("respondents", "TRGA,RD0011").option("page_size", 5000).load())
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

try:
    from pyspark import cloudpickle

    # Ship the reader to Python workers by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

RECORD_SCHEMA = (
    "respondent_requested string, page_no int, record_no int, period string, respondent string, "
    "respondent_name string, fueltype string, type_name string, value string, value_units string, "
    "day date"
)

Transport = Callable[[str, int, int], str]


def _text(v) -> str | None:
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def day_of(record: dict) -> dt.date | None:
    """The date that the record's period starts with; None for any other text."""
    try:
        return dt.date.fromisoformat(str(record.get("period")).strip()[:10])
    except ValueError:
        return None


def decode_page(body: str) -> list[dict]:
    """Records of one response body; a body without ``response.data`` raises."""
    doc = json.loads(body, parse_float=str, parse_int=str)
    data = doc.get("response", {}).get("data") if isinstance(doc, dict) else None
    if not isinstance(data, list):
        raise ValueError("response has no data list")
    return data


def page_count(body: str, page_size: int) -> int:
    """Pages that hold all records the response announces; 1 if it announces none."""
    response = json.loads(body).get("response") or {}
    return max(1, -(-int(response.get("total") or 0) // page_size))


class PageRequest(InputPartition):
    """One page; the last one of a respondent also reads on until a page is short."""

    def __init__(self, respondent: str, page_no: int, page_size: int, reads_on: bool = False):
        super().__init__((respondent, page_no))
        self.reads_on = reads_on
        self.respondent = respondent
        self.page_no = page_no
        self.page_size = page_size


class _PagedReader(DataSourceReader):
    def __init__(self, transport: Transport, options: dict):
        self.transport = transport
        self.respondents = [r.strip() for r in options.get("respondents", "").split(",") if r.strip()]
        self.page_size = int(options.get("page_size", 5000))
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None

        self.since, self.until = dt.date.min, dt.date.max

    def partitions(self):
        return [request for r in self.respondents for request in self._requests(r)]

    def _requests(self, respondent: str) -> list[PageRequest]:
        n, open_end = self.max_pages, self.max_pages is None
        if open_end:
            n = page_count(self.transport(respondent, 0, self.page_size), self.page_size)
        first, end = self._pages_of_range(respondent, n)
        return [PageRequest(respondent, p, self.page_size, open_end and p == n - 1) for p in range(first, end)]

    def _pages_of_range(self, respondent: str, n: int) -> tuple[int, int]:
        """The first page that can hold a day of the range, and the page after the last one.

        A page without any date decides nothing, so it can only widen the result.
        """
        newest: dict[int, dt.date | None] = {}

        def newest_day(page: int) -> dt.date | None:
            if page not in newest:
                records = self._page(PageRequest(respondent, page, self.page_size), page)
                newest[page] = next((d for d in map(day_of, records) if d), None)
            return newest[page]

        first, end = 0, n
        if self.until < dt.date.max:
            reached = bisect_left(range(n), True, key=lambda p: (newest_day(p) or self.until) <= self.until)
            first = max(reached - 1, 0)
        if self.since > dt.date.min:
            end = bisect_left(range(n), True, key=lambda p: (newest_day(p) or self.since) < self.since)
        return first, end

    def read(self, partition: PageRequest | None) -> Iterator[tuple]:
        if partition is None:  # nothing to request
            return
        page_no, records = partition.page_no, self._page(partition, partition.page_no)
        yield from self._rows(partition, page_no, records)
        while partition.reads_on and len(records) >= partition.page_size:
            page_no += 1
            records = self._page(partition, page_no)
            yield from self._rows(partition, page_no, records)

    def _page(self, partition: PageRequest, page_no: int) -> list[dict]:
        return decode_page(self.transport(partition.respondent, page_no * partition.page_size, partition.page_size))

    @staticmethod
    def _rows(partition: PageRequest, page_no: int, records: list[dict]) -> Iterator[tuple]:
        for i, r in enumerate(records):
            yield (
                partition.respondent, page_no, i,
                _text(r.get("period")), _text(r.get("respondent")), _text(r.get("respondent-name")),
                _text(r.get("fueltype")), _text(r.get("type-name")), _text(r.get("value")), _text(r.get("value-units")),
                day_of(r),
            )


class _FilteredReader(_PagedReader):
    """A reader of its own, because Spark refuses ``pushFilters`` in sessions that do not enable it."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrows the requests; Spark still applies the filters on days, as pages hold other days too."""
        for f in filters:
            match f:
                case EqualTo(("respondent_requested",), wanted):
                    self.respondents = [r for r in self.respondents if r == wanted]
                    continue
                case In(("respondent_requested",), wanted):
                    self.respondents = [r for r in self.respondents if r in wanted]
                    continue
                case EqualTo(("day",), dt.date() as day):
                    self.since, self.until = max(self.since, day), min(self.until, day)
                case GreaterThan(("day",), dt.date() as day) | GreaterThanOrEqual(("day",), dt.date() as day):
                    self.since = max(self.since, day)
                case LessThan(("day",), dt.date() as day) | LessThanOrEqual(("day",), dt.date() as day):
                    self.until = min(self.until, day)
            yield f


def paged_source(transport: Transport, name: str = "paged_api") -> type[DataSource]:
    """A data source class bound to ``transport``, ready for ``spark.dataSource.register``."""

    class PagedApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return RECORD_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            filtered = str(self.options.get("push_filters", "false")).lower() == "true"
            return (_FilteredReader if filtered else _PagedReader)(transport, self.options)

    return PagedApiSource
