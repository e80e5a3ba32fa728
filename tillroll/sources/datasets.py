"""Named datasets: tables and SQL queries registered as session-scoped temporary views."""

import re
from collections.abc import Mapping
from threading import RLock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.metrics import QueryError
from tillroll.sources.parquet import folder_digest

# Jobs run concurrently, so checking for a view and creating it must be atomic.
_VIEW_REGISTRATION_LOCK = RLock()

_PARQUET_PATH_PATTERN = re.compile(r"parquet\.(`[^`]*`)+")


def view_prefix(spark: SparkSession, folder: str) -> str:
    """Return the view name prefix for the datasets in `folder`, unique per directory and stable across sessions."""
    return f"tillroll_{folder_digest(spark, folder)}_"


def validate_dataset_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise QueryError(
            f"{name!r} must start with a letter and hold only lower-case letters, digits and '_'"
        )
    return name


class Datasets:
    """A registry of datasets, each backed by the view `<prefix><name>`. Existing views are reused, never redefined.

    Queries refer to datasets by their unprefixed names. `declared` maps dataset names to SQL definitions whose views
    are created lazily, so an invalid definition fails only the queries that depend on it. Spark re-resolves a SQL
    view on every use, so it always reflects the current files.
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str,
        declared: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.prefix = prefix
        self._declared = dict(declared or {})

    def names(self) -> list[str]:
        temp_views = [
            row.viewName.lower()
            for row in self.spark.sql("SHOW VIEWS").collect()
            if row.isTemporary
        ]
        registered_names = {
            view[len(self.prefix) :]
            for view in temp_views
            if view.startswith(self.prefix.lower())
        }
        return sorted(registered_names.union(self._declared))

    def register(self, name: str, df: DataFrame) -> None:
        with _VIEW_REGISTRATION_LOCK:
            if self._has_view(name):
                # A DataFrame-backed view caches its file listing, which goes stale if the files are overwritten.
                self.spark.catalog.refreshTable(self.prefix + name)
            else:
                df.createTempView(self.prefix + name)

    def define(self, name: str, sql: str) -> DataFrame:
        """Register a query over these datasets as `name` if that name is unused, and return the named dataset."""
        self._create(name, self._declared.get(name, sql))
        return self[name]

    def sql(self, query: str) -> DataFrame:
        """Run a query over this set. An unknown dataset or column raises `QueryError`."""
        return self._run(self._scoped(query))

    def create_views(self) -> None:
        """Eagerly create the views for all declared datasets."""
        for name, sql in self._declared.items():
            self._create(name, sql)

    def __getitem__(self, name: str | None) -> DataFrame:
        if name in self._declared:
            self._create(name, self._declared[name])
        elif name not in self.names():
            raise QueryError(f"unknown dataset {name!r}")
        return self._run(f"TABLE {self.prefix}{name}")

    def _create(
        self, name: str, sql: str, in_progress: frozenset[str] = frozenset()
    ) -> None:
        with _VIEW_REGISTRATION_LOCK:
            if not self._has_view(name):
                self._run(
                    f"CREATE TEMPORARY VIEW {self.prefix}{name} AS {self._scoped(sql, in_progress | {name})}"
                )

    def _scoped(self, query: str, in_progress: frozenset[str] = frozenset()) -> str:
        """Add CTEs that bind a query's dataset references, bare or as `{name}`, to their prefixed views."""
        tokens = set(re.findall(r"\w+", _PARQUET_PATH_PATTERN.sub("", query.lower())))
        referenced_names = [
            name for name in self.names() if name in tokens - in_progress
        ]
        for name in referenced_names:
            query = query.replace(f"{{{name}}}", name)
            if name in self._declared:
                self._create(name, self._declared[name], in_progress)
        ctes = ", ".join(
            f"{name} AS (TABLE {self.prefix}{name})" for name in referenced_names
        )
        return f"{'WITH ' * bool(referenced_names)}{ctes} (\n{query.rstrip().removesuffix(';')}\n)"

    def _has_view(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.prefix + validate_dataset_name(name))

    def _run(self, statement: str) -> DataFrame:
        try:
            return self.spark.sql(statement)
        except AnalysisException as error:
            raise QueryError(str(error).strip().partition("\n")[0]) from error
