"""The transform step: build the six models from the raw tables and publish each to its layer."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.frames import union_all
from chartmill.plans import marts, relations, staging
from chartmill.sources.tables import INPUT_SCHEMAS, table_path
from chartmill.sources.warehouse import Relation, Warehouse


@dataclass(frozen=True)
class ViewModel:
    """A model published as a view: `query` builds its SQL from the resolved name of `source`."""

    relation: Relation
    source: Relation
    query: Callable[[str], str]

    def publish(self, warehouse: Warehouse) -> None:
        """Create or replace the view."""
        warehouse.replace_view(
            self.relation, self.query(warehouse.resolve(self.source))
        )


@dataclass(frozen=True)
class TableModel:
    """A model materialized as a table: `rows` computes it from other warehouse relations."""

    relation: Relation
    rows: Callable[[Warehouse], DataFrame]

    def publish(self, warehouse: Warehouse) -> None:
        """Rebuild the table."""
        warehouse.replace_table(self.relation, self.rows(warehouse))


Model = ViewModel | TableModel


def _build_track_fact(warehouse: Warehouse) -> DataFrame:
    tracks = warehouse.read(relations.STG_TRACKS)
    artists = warehouse.read(relations.STG_ARTISTS)
    return marts.track_fact(tracks, artists)


def _build_artist_summary(warehouse: Warehouse) -> DataFrame:
    return marts.build_artist_summary(warehouse.read(relations.TRACK_FACT))


def _build_starter_ids(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.sql("SELECT id FROM VALUES (1), (NULL) AS starter (id)")


def _build_starter_view_sql(source: str) -> str:
    return f"SELECT id FROM {source} WHERE id = 1"


STG_TRACKS = ViewModel(
    relations.STG_TRACKS, relations.RAW_TRACKS, staging.staged_tracks_view
)
STG_ARTISTS = ViewModel(
    relations.STG_ARTISTS, relations.RAW_ARTISTS, staging.staged_artists_view
)
TRACK_FACT = TableModel(relations.TRACK_FACT, _build_track_fact)
DIM_ARTISTS = TableModel(relations.DIM_ARTISTS, _build_artist_summary)

# The starter models are templates for new models. The null id demonstrates a failing check.
STARTER_FIRST = TableModel(relations.STARTER_FIRST, _build_starter_ids)
STARTER_SECOND = ViewModel(
    relations.STARTER_SECOND, relations.STARTER_FIRST, _build_starter_view_sql
)

# Each of these lists is in dependency order.
FACT_MODELS = (STG_TRACKS, STG_ARTISTS, TRACK_FACT)
CHART_MODELS = (*FACT_MODELS, DIM_ARTISTS)
STARTER_MODELS = (STARTER_FIRST, STARTER_SECOND)
ALL_MODELS = (*CHART_MODELS, *STARTER_MODELS)


def publish_models(warehouse: Warehouse, models: Iterable[Model] = ALL_MODELS) -> None:
    """Publish the models in the given order, replacing any existing versions."""
    for model in models:
        model.publish(warehouse)


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, models: Iterable[Model]
) -> Warehouse:
    """Build the models in a scratch warehouse, reading the raw tables in `data_dir` in place."""
    warehouse = Warehouse.scratch(spark)
    for table in (relations.RAW_TRACKS, relations.RAW_ARTISTS):
        warehouse.link_table(
            table, table_path(data_dir, table.name), INPUT_SCHEMAS[table.name]
        )
    publish_models(warehouse, models)
    return warehouse


def read_models(
    warehouse: Warehouse, models: Iterable[Model] = ALL_MODELS
) -> dict[str, DataFrame]:
    """Return published models by name, recreating views missing from a session-scoped catalog."""
    dfs_by_name = {}
    for model in models:
        if isinstance(model, ViewModel) and not warehouse.has(model.relation):
            model.publish(warehouse)
        dfs_by_name[model.relation.name] = warehouse.read(model.relation)
    return dfs_by_name


def describe_models(
    warehouse: Warehouse, models: Iterable[Model] = ALL_MODELS
) -> DataFrame:
    """Read each model by name and return its layer, kind, row count and column count."""

    def describe_relation(relation: Relation) -> DataFrame:
        df = warehouse.read(relation)
        return df.agg(
            F.lit(relation.name).alias("model"),
            F.lit(relation.namespace).alias("layer"),
            F.lit(warehouse.kind(relation)).alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return union_all(describe_relation(model.relation) for model in models)
