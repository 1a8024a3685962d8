"""Tables and views in the Spark catalog, with table data stored under one root directory.

Tables are replaced using blue-green directories. The new version is written to the inactive one,
and the catalog entry is repointed only when the write completes. The old version therefore stays
readable during a rebuild, and remains current if the rebuild fails.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartmill.schemas import Layout, to_ddl
from chartmill.sources import files, versions
from chartmill.sources.scratch import new_scratch_path

DEFAULT_NAMESPACE = "default"


class RelationNotBuiltError(LookupError):
    """Raised when a job requires a relation that no upstream job has finished building."""


@dataclass(frozen=True)
class Relation:
    """Identifies a table or view by its name and warehouse layer."""

    name: str
    layer: str | None = None

    @property
    def namespace(self) -> str:
        """The trimmed layer name, or the default namespace if the layer is unset or blank."""
        return (self.layer or "").strip() or DEFAULT_NAMESPACE


class Warehouse:
    """Publishes relations as `<prefix><namespace>.<name>`, stored in `<root>/<namespace>/<name>`.

    The prefix lets several warehouses, such as production and test, share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with a unique prefix in the shared directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def published_name(self, relation: Relation) -> str:
        """Return the relation's qualified SQL name."""
        return f"{self._database(relation)}.`{relation.name}`"

    def folder(self, relation: Relation) -> str:
        """Return the directory that holds the relation's files, if it is a table."""
        return f"{self.root}/{relation.namespace}/{relation.name}"

    def has(self, relation: Relation) -> bool:
        """Check whether the relation is in the catalog or was fully written by another session."""
        return self._is_published(relation) or self._stored_at(relation) is not None

    def resolve(self, relation: Relation) -> str:
        """Return an existing relation's qualified name, registering it in the catalog if needed."""
        if not self._is_published(relation):
            self.catch_up(relation)
        return self.published_name(relation)

    def catch_up(self, relation: Relation) -> None:
        """Point the catalog entry at the table's latest version, whichever session wrote it."""
        path = self._stored_at(relation)
        if path is None:
            raise RelationNotBuiltError(
                f"{relation.name} has not been built in {self.root}"
            )
        self.link_table(relation, path, dict(self.spark.read.parquet(path).dtypes))

    def read(self, relation: Relation) -> DataFrame:
        """Read a table or view by its qualified name."""
        return self.spark.table(self.resolve(relation))

    def kind(self, relation: Relation) -> str:
        """Return the relation's type in the catalog: 'view' or 'table'."""
        entry = self.spark.catalog.getTable(self.published_name(relation))
        return "view" if entry.tableType == "VIEW" else "table"

    def link_table(self, relation: Relation, path: str, schema: Layout) -> None:
        """Create or repoint an external table over existing Parquet files without copying them."""
        name = self.published_name(relation)
        path = files.qualify_path(self.spark, path)
        if self._is_published(relation):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by a view or managed table; choose a prefix."
                )
            if self.spark.table(name).dtypes == list(schema.items()):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{path}}", path=path)
                return
            # The table is external, so dropping it removes the metadata but keeps the files.
            self.spark.sql(f"DROP TABLE {name}")
        self._create_database(relation)
        self.spark.catalog.createTable(
            name, path, "parquet", StructType.fromDDL(to_ddl(schema))
        )

    def replace_table(self, relation: Relation, df: DataFrame) -> None:
        """Replace the table's entire contents with `df`."""
        self.replace_tables({relation: df})

    def replace_tables(self, tables: Mapping[Relation, DataFrame]) -> None:
        """Replace a group of related tables, publishing them only after all are written."""
        next_versions = {relation: self._version(relation) + 1 for relation in tables}
        for relation, version in next_versions.items():
            tables[relation].write.mode("overwrite").parquet(
                self._slot(relation, version)
            )
        for relation, version in next_versions.items():
            versions.publish(self.spark, self.folder(relation), version)
            schema = dict(tables[relation].dtypes)
            self.link_table(relation, self._slot(relation, version), schema)

    def append_rows(self, relation: Relation, df: DataFrame) -> None:
        """Append `df` to a table, creating the table on first use."""
        df.write.mode("append").parquet(self.folder(relation))
        if self._is_published(relation):
            self.spark.catalog.refreshTable(self.published_name(relation))

    def replace_view(self, relation: Relation, query: str) -> None:
        """Create or replace a view, which reflects later changes to its underlying tables."""
        self._create_database(relation)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.published_name(relation)} AS {query}"
        )

    def _database(self, relation: Relation) -> str:
        return f"`{self.prefix}{relation.namespace}`"

    def _create_database(self, relation: Relation) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(relation)} LOCATION {{folder}}",
            folder=f"{self.root}/{relation.namespace}",
        )

    def _is_published(self, relation: Relation) -> bool:
        return self.spark.catalog.tableExists(self.published_name(relation))

    def _slot(self, relation: Relation, version: int) -> str:
        return versions.get_slot_path(self.folder(relation), version)

    def _version(self, relation: Relation) -> int:
        return versions.newest(self.spark, self.folder(relation))

    def _stored_at(self, relation: Relation) -> str | None:
        """Return the path of the latest published version or of an append-only table, if any."""
        if version := self._version(relation):
            return self._slot(relation, version)
        table_dir = self.folder(relation)
        return (
            table_dir
            if files.list_name_suffixes(self.spark, table_dir, "part-")
            else None
        )
