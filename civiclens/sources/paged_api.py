"""Paged reads of an open-data portal dataset, in parallel.

The portal answers a filtered, ordered query one page (``LIMIT``/``OFFSET``)
at a time.  This Python data source asks for the row count once, plans one
input partition per page (or per few pages), and lets executors fetch them in
parallel, so a failed page fails its task (and is retried) instead of silently
ending the read.  The order always ends with a unique key, so pages never
overlap.

Filters go to the portal: those given as ``where`` text, and comparisons of text
columns that Spark pushes down.  Several ``where`` texts that exclude each other
are read in one scan, each with pages of its own.

Values arrive as text (portal JSON is string-valued and leaves out nulls);
``paged_api_scan`` casts them to the declared schema inside Spark.

Transports:
  * ``http``  - query-string requests to ``<endpoint>?$select=..&$where=..&$order=..``
  * ``files`` - recorded pages, ``<endpoint>/page=<k>/*.json`` (JSON lines)
    plus ``<endpoint>/count.json``, on any file system ``pyarrow.fs`` reads,
    for replays without a server; a filtered query was recorded in its own
    folder, ``<endpoint>/query=<recorded_query(where)>``;
  * ``package.module:ClassName`` - a transport of your own.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import urllib.parse
import urllib.request

from collections.abc import Iterable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual,
                                    InputPartition, IsNotNull, IsNull, LessThan, LessThanOrEqual)
from pyspark.sql.types import StringType, StructField, StructType

from civiclens.sources.files import cast_text


# The functions below run in Python workers; ship them with the job by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTER_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
_COMPARISONS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}


class PagePartition(InputPartition):
    """Consecutive pages of one query from ``page`` on, and the number of rows they must hold."""

    def __init__(self, page: int, rows: int, where: str = ""):
        super().__init__((where, page))
        self.page = page
        self.rows = rows
        self.where = where


def portal_condition(condition: Filter) -> str | None:
    """A pushed filter in the portal's query language, or None if it has no plain form there."""
    column = ".".join(getattr(condition, "attribute", ()))
    if isinstance(condition, IsNull):
        return f"{column} IS NULL"
    if isinstance(condition, IsNotNull):
        return f"{column} IS NOT NULL"
    if type(condition) in _COMPARISONS and isinstance(condition.value, str):
        quoted = condition.value.replace("'", "''")
        return f"{column} {_COMPARISONS[type(condition)]} '{quoted}'"
    return None


def recorded_query(where: str) -> str:
    """Name under which the pages of a filtered query are recorded."""
    return hashlib.sha256(where.encode()).hexdigest()[:32]


def _text(value) -> str | None:
    """A record's value as text; nested values such as points as JSON."""
    if isinstance(value, (dict, list)):
        return json.dumps(value)
    return None if value is None else str(value)


class _HttpTransport:
    def __init__(self, options: dict[str, str]):
        self.endpoint = options["endpoint"]
        self.timeout = float(options.get("timeout", "60"))
        self.params = {k: options[k] for k in ("where", "order") if options.get(k)}

    def _get(self, query: dict[str, str]):
        url = self.endpoint + "?" + urllib.parse.urlencode(query)
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            return json.loads(response.read().decode("utf-8"))

    def count(self) -> int:
        query = {"$select": "count(*) AS n"}
        if "where" in self.params:
            query["$where"] = self.params["where"]
        return int(self._get(query)[0]["n"])

    def month_counts(self, column: str) -> dict[str | None, int]:
        query = {"$select": f"date_trunc_ym({column}) AS month, count(*) AS n", "$group": "month", "$limit": "50000"}
        return {(row.get("month") or "")[:7] or None: int(row["n"]) for row in self._get(query)}

    def page(self, columns: list[str], offset: int, limit: int) -> list[dict]:
        query = {"$select": ",".join(columns), "$limit": str(limit), "$offset": str(offset)}
        if "where" in self.params:
            query["$where"] = self.params["where"]
        if "order" in self.params:
            query["$order"] = self.params["order"]
        return self._get(query)


class _FileTransport:
    """Recorded pages on any file system ``pyarrow.fs`` resolves (local, HDFS,
    object stores), so executors can read them from shared storage."""

    def __init__(self, options: dict[str, str]):
        from pyarrow import fs as pafs
        self.fs, self.root = pafs.FileSystem.from_uri(_as_uri(options["endpoint"]))
        self.page_size = int(options.get("page_size", "1000"))
        if options.get("where"):
            self.root += f"/query={recorded_query(options['where'])}"

    def _read(self, path: str) -> str:
        with self.fs.open_input_stream(path) as handle:
            return handle.read().decode("utf-8")

    def count(self) -> int:
        return int(json.loads(self._read(f"{self.root}/count.json"))["n"])

    def month_counts(self, column: str) -> dict[str | None, int]:
        rows = json.loads(self._read(f"{self.root}/months-{column}.json"))
        return {row.get("month"): int(row["n"]) for row in rows}

    def page(self, columns: list[str], offset: int, limit: int) -> list[dict]:
        from pyarrow import fs as pafs
        k = offset // self.page_size
        selector = pafs.FileSelector(f"{self.root}/page={k}", allow_not_found=True)
        records = []
        for info in sorted(self.fs.get_file_info(selector), key=lambda i: i.path):
            if info.type == pafs.FileType.File and info.path.endswith(".json"):
                records.extend(json.loads(line) for line in self._read(info.path).splitlines()
                               if line.strip())
        records.sort(key=lambda r: int(r["__position"]))
        return records[:limit]


def _as_uri(path: str) -> str:
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + path[len("file:"):]
    return "file://" + os.path.abspath(path)


def _transport(options: dict[str, str]):
    """``http``, ``files``, or ``package.module:ClassName`` for a transport of
    your own, importable on the executors: a class taking the options (``where``
    and ``order`` among them), with ``count()``, ``page(columns, offset, limit)``
    and, for ``month_counts``, a method of that name."""
    kind = options.get("transport", "http")
    if kind == "http":
        return _HttpTransport(options)
    if kind == "files":
        return _FileTransport(options)
    if ":" in kind:
        import importlib
        module, cls = kind.split(":", 1)
        return getattr(importlib.import_module(module), cls)(options)
    raise ValueError(f"unknown transport {kind!r}")


class PortalReader(DataSourceReader):
    """Options: ``page_size``, ``pages_per_task`` (1), and ``where``, one filter or a JSON list of them."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.options = dict(options)
        self.schema = schema
        self.page_size = int(self.options.get("page_size", "1000"))
        self.pages_per_task = int(self.options.get("pages_per_task", "1"))
        self.pushed: list[str] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Send what the portal can compare; Spark checks every filter again on what comes back."""
        self.pushed = [condition for condition in map(portal_condition, filters) if condition]
        return filters

    def _queries(self) -> list[str]:
        where = self.options.get("where", "")
        given = json.loads(where) if where.startswith("[") else [where]
        return [" AND ".join([*([f"({query})"] if query and self.pushed else [query] if query else []), *self.pushed])
                for query in given]

    def _portal(self, where: str):
        return _transport({**self.options, "where": where})

    def partitions(self):
        found = []
        for where in self._queries():
            total, step = self._portal(where).count(), self.page_size * self.pages_per_task
            found += [PagePartition(first // self.page_size, min(step, total - first), where)
                      for first in range(0, total, step)]
        return found

    def read(self, partition: PagePartition):
        columns, portal = self.schema.fieldNames(), self._portal(partition.where)
        for done in range(0, partition.rows, self.page_size):
            rows = min(self.page_size, partition.rows - done)
            records = portal.page(columns, partition.page * self.page_size + done, self.page_size)
            if len(records) < rows:
                raise ValueError(f"page {partition.page + done // self.page_size} of {self.options.get('endpoint')} has "
                                 f"{len(records)} rows where the count promised {rows}")
            for record in records:
                yield tuple(_text(record.get(c)) for c in columns)


class PortalDataSource(DataSource):
    """``spark.read.format("portal")``: every column is read as text."""

    @classmethod
    def name(cls) -> str:
        return "portal"

    def schema(self):
        columns = [c.strip() for c in self.options["columns"].split(",")]
        return StructType([StructField(c, StringType()) for c in columns])

    def reader(self, schema: StructType) -> PortalReader:
        return PortalReader(self.options, schema)


def paged_api_scan(spark: SparkSession, endpoint: str, schema: StructType, where: str | Sequence[str] | None = None,
                   order: str | None = None, page_size: int = 1000, transport: str = "http",
                   pages_per_task: int = 1) -> DataFrame:
    """Read ``endpoint`` page by page in parallel and cast to ``schema``.

    ``order`` should end with a unique key so that pages are disjoint.
    ``where`` is a filter in the portal's language, or several that exclude each
    other.  Comparisons of text columns in a later ``DataFrame.where`` reach the
    portal as well.
    """
    spark.dataSource.register(PortalDataSource)
    spark.conf.set(FILTER_PUSHDOWN, "true")
    reader = (spark.read.format("portal").option("endpoint", endpoint)
              .option("columns", ",".join(schema.fieldNames())).option("pages_per_task", str(pages_per_task))
              .option("page_size", str(page_size)).option("transport", transport))
    if where:
        reader = reader.option("where", where if isinstance(where, str) else json.dumps(list(where)))
    if order:
        reader = reader.option("order", order)
    raw = reader.load()
    return raw.select(*[cast_text(f.name, f.dataType) for f in schema.fields])


def month_counts(endpoint: str, column: str, transport: str = "http") -> dict[str | None, int]:
    """The portal's own number of records per month (``yyyy-MM``) of ``column``, None for those without it."""
    return _transport({"endpoint": endpoint, "transport": transport}).month_counts(column)
