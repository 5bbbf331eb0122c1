"""Source and target configuration, loaded from a TOML file.

`${NAME}` placeholders are expanded from environment variables, so passwords can stay out of the file.
See `farelane.example.toml` for every supported entry type.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from farelane.sources.inputs import TABLE_NAMES, Inputs
from farelane.sources.jdbc import Database, JdbcQuery, JdbcTable
from farelane.sources.tables import CatalogTable, Source, Target, WorkbookFolder
from farelane.sources.views import CatalogView


class SettingsError(ValueError):
    """A setting is missing or invalid."""


class Settings:
    """The `databases`, `sources` and `targets` of a deployment. Entries are resolved lazily."""

    def __init__(self, spark: SparkSession, config: Mapping[str, Mapping]):
        self._spark = spark
        self._databases = config.get("databases", {})
        self._sources = config.get("sources", {})
        self._targets = config.get("targets", {})
        if unknown_sources := set(self._sources) - {"folder", *TABLE_NAMES}:
            raise SettingsError(
                f"Unknown sources: {', '.join(sorted(unknown_sources))}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> Settings:
        return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def database(self, name: str, **options: object) -> Database:
        """Return the database `name`, with `options` merged over its configured options."""
        entry = _expand_env_vars({**self._databases.get(name, {}), **options})
        if "url" not in entry:
            raise SettingsError(f"[databases.{name}] needs a url")
        return Database(entry.pop("url"), entry)

    def inputs(self) -> Inputs:
        """Resolve each input table from its config entry, defaulting to `<folder>/<table name>.parquet`."""
        folder = self._sources.get("folder")
        defaults = (
            Inputs.from_folder(self._spark, _expand_env_vars(folder)).sources
            if folder
            else {}
        )
        overrides = {
            name: self._source(entry)
            for name, entry in self._sources.items()
            if name != "folder"
        }
        return Inputs(self._spark, defaults | overrides)

    def target(self, name: str) -> Target:
        """Resolve the target `name` from its config entry, defaulting to `<folder>/<name>`."""
        match self._targets.get(name):
            case None:
                return self._default_path(name)
            case str(path):
                return _expand_env_vars(path)
            case {"catalog_view": view}:
                return CatalogView(
                    self._spark, _expand_env_vars(view), self._default_path(name)
                )
            case entry:
                return self._database_table(entry)

    def path(self, name: str) -> str:
        """Like `target`, but for outputs that must be written to a file path."""
        target = self.target(name)
        if not isinstance(target, str):
            raise SettingsError(f"The target {name} must be a path")
        return target

    def _default_path(self, name: str) -> str:
        if "folder" not in self._targets:
            raise SettingsError(f"[targets] needs a folder for {name}")
        return _expand_env_vars(f"{self._targets['folder']}/{name}")

    def _source(self, entry: str | Mapping) -> Source:
        match entry:
            case str():
                return _expand_env_vars(entry)
            case {"workbooks": folder}:
                return WorkbookFolder(_expand_env_vars(folder))
            case {"catalog_table": name}:
                return CatalogTable(_expand_env_vars(name))
            case {"database": database, "query": sql, **options}:
                predicates = options.pop("slices", ())
                return JdbcQuery(self.database(database, **options), sql, predicates)
        return self._database_table(entry)

    def _database_table(self, entry: Mapping) -> JdbcTable:
        match entry:
            case {"database": database, "table": name, **options}:
                return JdbcTable(
                    self._spark,
                    self.database(database, **options),
                    _expand_env_vars(name),
                )
        raise SettingsError(
            f"An entry with the keys {', '.join(entry)} names no source or target"
        )


def _expand_env_vars(value):
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(found: re.Match) -> str:
    if found[1] not in os.environ:
        raise SettingsError(f"The environment variable {found[1]} is not set")
    return os.environ[found[1]]
