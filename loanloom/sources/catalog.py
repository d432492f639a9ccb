"""Expose a folder of files as a catalog of named tables that can be joined."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import is_in, literal
from loanloom.operators.joins import merge, union_all
from loanloom.sizing import collect_bounded
from loanloom.sources.csv_tables import drop_index_columns, is_export, read_csv
from loanloom.sources.deliveries import parse_table, read_lines
from loanloom.storage import list_names

EXTENSIONS = ("csv", "parquet")


class Catalog(Mapping[str, DataFrame]):
    """Lazily loaded tables, keyed by file name up to the first dot.

    Files with the same stem form one table. The whole folder is rejected if any file has an
    unexpected extension.
    """

    def __init__(
        self, files: list[str], extension: str, reader: Callable[[list[str]], DataFrame]
    ):
        invalid_files = [
            name for name in files if not name.lower().endswith(f".{extension}")
        ]
        if invalid_files:
            raise ValueError(f"not .{extension} files: {', '.join(invalid_files)}")
        self._read = reader
        self._tables: dict[str, DataFrame] = {}
        self._files: dict[str, list[str]] = {}
        for name in sorted(files):
            self._files.setdefault(name.partition(".")[0], []).append(name)

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, extension: str = "csv"
    ) -> Catalog:
        """Create a catalog from a folder. Each entry may be a file or a folder of part files."""
        if extension not in EXTENSIONS:
            raise ValueError(
                f"cannot read .{extension} files, only {' and '.join(EXTENSIONS)}"
            )

        def load_table(file_names: list[str]) -> DataFrame:
            paths = [f"{folder}/{name}" for name in file_names]
            if extension == "parquet":
                return drop_index_columns(spark.read.parquet(*paths))
            if all(is_export(spark, path) for path in paths):
                return union_all(read_csv(spark, path) for path in paths)
            return parse_table(read_lines(spark, folder, file_names))

        return cls(list_names(spark, folder), extension, load_table)

    @classmethod
    def of_lines(cls, lines_df: DataFrame, folder: str) -> Catalog:
        """Create a catalog from one folder in a DataFrame of raw lines."""
        folder_df = lines_df.filter(f"folder = {literal(folder)}")
        files = [
            name
            for (name,) in collect_bounded(
                folder_df.select("file_name").distinct(), "files"
            )
        ]
        if not files:
            raise FileNotFoundError(folder)
        return cls(
            files,
            "csv",
            lambda file_names: parse_table(
                folder_df.filter(is_in("file_name", file_names))
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._files:
            raise KeyError(
                f"no table {name!r}; the catalog has {', '.join(self._files)}"
            )
        if name not in self._tables:
            self._tables[name] = self._read(self._files[name])
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._files

    def __iter__(self) -> Iterator[str]:
        return iter(self._files)

    def __len__(self) -> int:
        return len(self._files)


class JoinBuilder:
    """Joins tables onto a base table: ``JoinBuilder(tables).start("a").join("b", "id").table``."""

    def __init__(self, tables: Mapping[str, DataFrame], table: DataFrame | None = None):
        self._tables = tables
        self._table = table

    @property
    def table(self) -> DataFrame:
        """The current join result."""
        if self._table is None:
            raise RuntimeError("choose a main table with start() first")
        return self._table

    def start(self, name: str) -> JoinBuilder:
        """Return a builder with ``name`` as the base table."""
        return JoinBuilder(self._tables, self._tables[name])

    def join(self, name: str, join_key: str) -> JoinBuilder:
        """Join a table on ``join_key``, suffixing overlapping columns with ``_x`` and ``_y``."""
        return JoinBuilder(
            self._tables, merge(self.table, self._tables[name], join_key)
        )
