"""A warehouse that knows which load added which rows, so that a load can be undone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmart.model import GOLD_SCHEMAS
from spendmart.session import literal_table
from spendmart.sources.raw import table_path
from spendmart.sources.warehouse import Warehouse

EVENTS = "version int, load string, table_name string, folder string, live boolean"


class LoggedWarehouse(Warehouse):
    """Keeps the rows that each load adds in folders of their own, and a log of the
    folders that count.

    A change of the star is one new version of the log in one file, so all its tables
    change together or not at all, and a stopped load or withdrawal leaves the star
    as it was. Rows stay where the load staged them; nothing is written twice. One
    writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        super().__init__(spark, root, base)
        self._events: list[tuple] | None = None
        self._hidden: set[str] = set()

    @property
    def log_folder(self) -> str:
        return f"{self.root}/_loads"

    @classmethod
    def create(cls, spark: SparkSession, root: str, base: str | None = None) -> "LoggedWarehouse":
        warehouse = super().create(spark, root, base)
        literal_table(spark, [], EVENTS).coalesce(1).write.mode("ignore").parquet(warehouse.log_folder)
        return warehouse

    def events(self) -> list[tuple]:
        """The whole log in order: a few rows per load."""
        if self._events is None:
            rows = self.spark.read.schema(EVENTS).parquet(self.log_folder).orderBy("version").collect()
            self._events = [tuple(r) for r in rows]
        return self._events

    def folders(self, table: str, load: str | None = None) -> list[str]:
        """Folders whose rows of a table count, of one load or of all."""
        state = {folder: (by, live) for _, by, name, folder, live in self.events() if name == table}
        return [f for f, (by, live) in state.items() if live and f not in self._hidden and load in (None, by)]

    def loads(self) -> dict[str, bool]:
        """Every load's name, and whether it counts or was withdrawn."""
        return {load: live for _, load, name, _, live in self.events() if not name}

    def record(self, changes: list[tuple[str, str, str, bool]]) -> None:
        """Add a version to the log: (load, table, folder, live), with an empty table and folder for
        the load as a whole."""
        self._write([changes])

    def _write(self, versions: list[list[tuple[str, str, str, bool]]]) -> None:
        """Add versions to the log, all in one file."""
        last = max((e[0] for e in self.events()), default=0)
        rows = [(number, *change) for number, changes in enumerate(versions, last + 1) for change in changes]
        literal_table(self.spark, rows, EVENTS).coalesce(1).write.mode("append").parquet(self.log_folder)
        self._events = None

    def add_loads(self, loads: dict[str, dict[str, str]]) -> None:
        """Let the rows that loads staged count: by load, in order, the folder of each table that
        it adds rows to. Every load is a version of its own."""
        self._write([[*((name, table, folder, True) for table, folder in folders.items()), (name, "", "", True)] for name, folders in loads.items()])

    def without(self, folders: list[str]) -> "LoggedWarehouse":
        """The same star for reading, without the rows of some folders."""
        view = type(self)(self.spark, self.root, self.base)
        view._hidden = self._hidden | set(folders)
        return view

    def table(self, name: str) -> DataFrame:
        stored = [table_path(self.base, name)] if self.base is not None else []
        return self.rows(name, [*stored, self.location(name), *self.folders(name)])

    def rows(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(GOLD_SCHEMAS[name]).parquet(*folders)

    def append(self, name: str, rows: DataFrame) -> None:
        raise TypeError("rows are added with add_loads(), which logs them")
