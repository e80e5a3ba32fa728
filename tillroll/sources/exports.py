"""Access to the raw Parquet exports from the retail source systems."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.sources.parquet import scan_parquet

SALES = "raw_transactions"
LATE_SALES = "late_transactions"
CUSTOMERS = "raw_customers"
ARTICLES = "raw_articles"
CHART_DEFINITIONS = "chart_definitions"


@dataclass(frozen=True)
class Exports:
    """Reader for exports stored at `<folder>/<name>.parquet`, each a single file or a directory of files.

    `paths` overrides the location of individual exports. `raw` reads an export unmodified; the properties return
    cleaned DataFrames.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.folder}/{name}.parquet")

    def pattern(self, name: str) -> str:
        """Return the export path as a glob, since the streaming file source accepts a single file only in that form."""
        parent, separator, basename = self.path(name).rstrip("/").rpartition("/")
        return f"{parent}{separator}{{{basename}}}"

    def raw(self, name: str) -> DataFrame:
        return scan_parquet(self.spark, self.path(name))

    @cached_property
    def sales(self) -> DataFrame:
        return cleaning.fact_transaction(self.raw(SALES))

    @cached_property
    def late_sales(self) -> DataFrame:
        return cleaning.fact_transaction(self.raw(LATE_SALES))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.dim_customer(self.raw(CUSTOMERS))

    @cached_property
    def articles(self) -> DataFrame:
        return cleaning.dim_article(self.raw(ARTICLES))
