"""Parquet tables exposed as catalog views for SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

from farelane.sources.parquet import ParquetTable


class CatalogView(ParquetTable):
    """A Parquet table at `path` that is also registered as the view `name` in the session catalog.

    A view can be replaced in a single step, whereas overwriting a catalog table drops it first.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark, path)
        self.name = name

    def recover(self) -> None:
        """Recover the table and refresh the view's schema, in case the table was modified directly by path."""
        super().recover()
        if self.exists():
            self._changed()

    def _changed(self) -> None:
        escaped_path = self._storage.qualified(self.path).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM parquet.`{escaped_path}`"
        )
