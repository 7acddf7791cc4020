"""Warehouse storage: tables under one directory, views over them, and Spark catalog registration."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weftmart.schemas import RAW, STAGING, WAREHOUSE, Columns, to_ddl
from weftmart.sources.folders import Folder
from weftmart.sources.monthly_tables import DatePartitionSpec, MonthlyTable
from weftmart.sources.tables import StoredTable

# All warehouses in a process share one catalog, so track which one last published each name.
_publishers: dict[str, Warehouse] = {}
_CATALOG_LOCK = RLock()

# Namespace comments that mark the owning warehouse as persistent or scratch.
_LASTING = "weftmart warehouse"
_SCRATCH = "weftmart working storage"
SCRATCH_PREFIX = "scratch_"


@dataclass(frozen=True, eq=False)
class Model:
    """A named dataset and its input dependencies."""

    namespace: str
    name: str
    inputs: Mapping[str, Model] = field(default_factory=dict, kw_only=True)

    @property
    def qualified_name(self) -> str:
        """The namespace-qualified name used in SQL."""
        return f"{self.namespace}.{self.name}"

    def upstream(self) -> set[Model]:
        """Return all direct and transitive dependencies."""
        return {
            model
            for source in self.inputs.values()
            for model in {source, *source.upstream()}
        }


@dataclass(frozen=True, eq=False)
class Table(Model):
    """A materialized dataset, derived from its inputs by ``compute`` or otherwise loaded by jobs.

    ``bookkeeping`` defines internal columns that are stored for incremental updates and hidden
    from readers. If ``dating`` gives a partition spec, the table is partitioned by month.
    """

    columns: Columns
    compute: Callable[..., DataFrame] | None = None
    bookkeeping: Columns = field(default_factory=dict)
    dating: DatePartitionSpec | None = None


@dataclass(frozen=True, eq=False)
class View(Model):
    """A dataset computed on read. ``sql`` references its inputs with ``{name}`` placeholders.

    ``bookkeeping_sql`` returns the same rows plus internal columns that are hidden from readers.
    """

    sql: str
    bookkeeping_sql: str | None = None


class MissingTableError(LookupError):
    """Raised when a table has not been loaded or built yet."""


class Warehouse:
    """Manages the tables under ``root``. ``seeds`` maps tables to their initial Parquet data.

    Jobs resolve tables by path, so they do not need a persistent metastore. The catalog serves SQL
    users and tools, and each name resolves to the warehouse that last published it.
    A ``scratch`` warehouse never overwrites non-scratch catalog entries: if any of the namespaces
    has a non-scratch owner, it prefixes all of its namespaces with ``SCRATCH_PREFIX``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[Table, str] | None = None,
        scratch: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._seeds = seeds or {}
        self._kind = _SCRATCH if scratch else _LASTING

    def read(self, model: Model, bookkeeping: bool = False) -> DataFrame:
        """Read a model's current rows, including internal columns only if ``bookkeeping`` is set."""
        if isinstance(model, View):
            inputs = {
                alias: self.read(source) for alias, source in model.inputs.items()
            }
            sql = (
                model.bookkeeping_sql
                if bookkeeping and model.bookkeeping_sql
                else model.sql
            )
            return self.spark.sql(sql, **inputs)
        df = self.existing(model).read()
        return df if bookkeeping else df.drop(*model.bookkeeping)

    def stored(self, table: Table) -> StoredTable | MonthlyTable:
        """Return the table's storage handle, whose schema includes the internal columns."""
        columns = {**table.columns, **table.bookkeeping}
        folder = self.folder / table.namespace / table.name
        if table.dating:
            return MonthlyTable(folder, columns, table.dating, self._seeds.get(table))
        return StoredTable(folder, columns, self._seeds.get(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite the table."""
        self.stored(table).replace(df)
        self.publish(table)

    def append(
        self,
        table: Table,
        df: DataFrame,
        label: str = "",
        receipt: DataFrame | None = None,
    ) -> None:
        """Atomically append rows to the table. See ``StoredTable.append``."""
        self.stored(table).append(df, label, receipt)
        self.publish(table)

    def rewrite_months(
        self, table: Table, df: DataFrame, months: Collection[str], dealt: bool = False
    ) -> None:
        """Atomically overwrite the given partitions of a month-partitioned table."""
        self.stored(table).rewrite_months(df, months, dealt)
        self.publish(table)

    def save(self, name: str, df: DataFrame, namespace: str = WAREHOUSE) -> DataFrame:
        """Save a DataFrame as a table with the same schema, and read it back."""
        table = Table(namespace, name, dict(df.dtypes))
        self.replace(table, df)
        return self.read(table)

    def publish(self, model: Model) -> None:
        """Register the model in the catalog so that its name resolves to this warehouse."""
        with _CATALOG_LOCK:
            self._publish(model, self._prefix())

    def read_published(self, model: Model) -> DataFrame:
        """Read the model by its catalog name, as SQL users would."""
        with _CATALOG_LOCK:
            prefix = self._prefix()
            self._claim(model, prefix)
            return self.spark.table(prefix + model.qualified_name)

    def existing(self, table: Table) -> StoredTable | MonthlyTable:
        """Like ``stored``, but raise ``MissingTableError`` if the table was never written."""
        stored_table = self.stored(table)
        if stored_table.location() is None:
            raise MissingTableError(
                f"{table.qualified_name} does not exist in {self.folder.path}"
            )
        return stored_table

    def _prefix(self) -> str:
        if self._kind == _LASTING:
            return ""
        owners = {self._user_of(namespace) for namespace in (RAW, STAGING, WAREHOUSE)}
        return "" if owners <= {None, _SCRATCH} else SCRATCH_PREFIX

    def _user_of(self, namespace: str) -> str | None:
        """Return the comment marking the namespace's owner, or None if the namespace is missing."""
        catalog = self.spark.catalog
        if not catalog.databaseExists(namespace):
            return None
        return catalog.getDatabase(namespace).description or ""

    def _claim(self, model: Model, prefix: str) -> None:
        """Publish the model and any view inputs that do not already resolve to this warehouse."""
        if _publishers.get(prefix + model.qualified_name) is not self:
            self._publish(model, prefix)
        elif isinstance(model, View):
            for source in model.inputs.values():
                self._claim(source, prefix)

    def _publish(self, model: Model, prefix: str) -> None:
        namespace = prefix + model.namespace
        name = prefix + model.qualified_name
        owner = self._user_of(namespace)
        if owner is None:
            self.spark.sql(
                f"CREATE DATABASE {namespace} COMMENT '{self._kind}' LOCATION {{path}}",
                path=(self.folder / model.namespace).uri(),
            )
        elif (owner, self._kind) == (_SCRATCH, _LASTING):
            self.spark.sql(f"COMMENT ON DATABASE {namespace} IS '{_LASTING}'")
        if isinstance(model, View):
            for source in model.inputs.values():
                self._claim(source, prefix)
            input_names = {
                alias: prefix + source.qualified_name
                for alias, source in model.inputs.items()
            }
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {model.sql.format(**input_names)}"
            )
        else:
            self._publish_table(model, name)
        _publishers[name] = self

    def _publish_table(self, table: Table, name: str) -> None:
        catalog = self.spark.catalog
        uri = Folder(self.spark, self.existing(table).location()).uri()
        if not catalog.tableExists(name):
            schema = StructType.fromDDL(to_ddl(table.columns))
            catalog.createTable(
                name, uri, "parquet", schema, recursiveFileLookup="true"
            )
        elif catalog.getTable(name).tableType == "EXTERNAL":
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{path}}", path=uri)
            catalog.refreshTable(name)
        else:
            raise RuntimeError(
                f"the catalog already has a view or managed table named {name}"
            )
