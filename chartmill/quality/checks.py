"""Declarative data quality checks on the models. A check passes when it has no violations."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.functions.tracks import HOME_MARKETS, PRICE_TIERS, RELEASE_CATEGORIES
from chartmill.operators.frames import union_all
from chartmill.plans import relations
from chartmill.plans.models import ALL_MODELS, read_models
from chartmill.schemas import ARTIST_KEY
from chartmill.sources.tables import create_literal_df
from chartmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
UNIQUE = "unique"
RELATIONSHIP = "relationship"

CHECK_ID_SCHEMA = {"model": "string", "column_name": "string", "check_name": "string"}


@dataclass(frozen=True)
class Check:
    """A check on one model column. Create it with `not_null`, `unique` or `accepted_values`."""

    model: str
    column: str
    kind: str
    accepted: tuple = ()

    def suspects(self) -> Column:
        """Return a predicate for violating rows or, for a unique check, all non-null candidates."""
        value = F.col(self.column)
        if self.kind == ACCEPTED_VALUES:
            return value.isNotNull() & ~value.isin(*self.accepted)
        return value.isNull() if self.kind == NOT_NULL else value.isNotNull()


def not_null(model: str, *columns: str) -> list[Check]:
    """Create a not-null check for each column. Empty strings pass."""
    return [Check(model, column, NOT_NULL) for column in columns]


def unique(model: str, *columns: str) -> list[Check]:
    """Create a uniqueness check for each column. Nulls pass."""
    return [Check(model, column, UNIQUE) for column in columns]


def accepted_values(model: str, **accepted: Iterable) -> list[Check]:
    """Create an accepted-values check for each column, using exact matching. Nulls pass."""
    return [
        Check(model, column, ACCEPTED_VALUES, tuple(accepted[column]))
        for column in accepted
    ]


@dataclass(frozen=True)
class Relationship:
    """A referential integrity check: every child key without nulls must exist in the parent."""

    child: str
    parent: str
    key: tuple[str, ...]


Rule = Check | Relationship

CHART_CHECKS = (
    *not_null("stg_tracks", "track_id", "track_name", "artist_name", "chart_market"),
    *accepted_values("stg_tracks", chart_market=HOME_MARKETS, price_tier=PRICE_TIERS),
    *not_null("stg_artists", "artist_name", "chart_market"),
    *not_null(
        "fct_track_performance", "track_id", "track_name", "artist_name", "chart_market"
    ),
    *accepted_values(
        "fct_track_performance",
        chart_market=HOME_MARKETS,
        release_category=RELEASE_CATEGORIES,
    ),
    *not_null("dim_artists", "artist_name", "chart_market", "total_tracks_charted"),
)

STARTER_CHECKS = (
    *not_null("starter_first", "id"),
    *unique("starter_first", "id"),
    *not_null("starter_second", "id"),
    *unique("starter_second", "id"),
)

DECLARED_CHECKS = (*CHART_CHECKS, *STARTER_CHECKS)

DECLARED_RELATIONSHIPS = (
    Relationship("stg_tracks", "stg_artists", ARTIST_KEY),
    Relationship("fct_track_performance", "dim_artists", ARTIST_KEY),
)


@dataclass(frozen=True)
class CheckRun:
    """The stored report of a check run, and whether every check passed."""

    report: DataFrame
    passed: bool


def run_checks(
    warehouse: Warehouse, checks: Sequence[Rule] = DECLARED_CHECKS
) -> CheckRun:
    """Check the published models and store the report. Failures do not roll back the models."""
    relationships = [rule for rule in checks if isinstance(rule, Relationship)]
    column_checks = [rule for rule in checks if isinstance(rule, Check)]
    model_names = {check.model for check in column_checks}.union(
        *((r.child, r.parent) for r in relationships)
    )
    models = read_models(
        warehouse, (m for m in ALL_MODELS if m.relation.name in model_names)
    )
    reports = [check_report(models, column_checks)] if column_checks else []
    reports += [
        relationship_report(models, relationship) for relationship in relationships
    ]
    warehouse.replace_table(relations.CHECK_REPORT, union_all(reports))
    report_df = warehouse.read(relations.CHECK_REPORT)
    failed_checks = (
        report_df.filter(~F.col("passed"))
        .select(*CHECK_ID_SCHEMA, "failures")
        .take(len(checks))
    )
    for failure in failed_checks:
        log.warning("%s.%s fails %s (%d)", *failure)
    return CheckRun(report_df, passed=not failed_checks)


def check_report(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Build a report with one row per check, scanning each model once.

    `failures` counts rows for not_null, and distinct failing values for unique and accepted_values.
    """
    check_name = F.col("check_name")
    row_count = F.col("row_count")
    failure_count = (
        F.when(check_name == NOT_NULL, row_count)
        .when((check_name == UNIQUE) & (row_count == 1), 0)
        .otherwise(1)
    )
    failures_df = _count_values(models, checks).select(
        *CHECK_ID_SCHEMA, failure_count.alias("failures")
    )
    zero_counts_df = create_literal_df(
        failures_df.sparkSession,
        {**CHECK_ID_SCHEMA, "failures": "bigint"},
        [(check.model, check.column, check.kind, 0) for check in checks],
    )
    return (
        failures_df.unionByName(zero_counts_df)
        .groupBy(*CHECK_ID_SCHEMA)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def relationship_report(models: Models, relationship: Relationship) -> DataFrame:
    """Return one row in the `check_report` schema, where `failures` counts orphan keys."""
    orphans_df = find_orphan_keys(models, [relationship])
    return _build_report_row(
        orphans_df, relationship.child, relationship.key, RELATIONSHIP
    )


def unique_key_report(models: Models, model: str, key: Sequence[str]) -> DataFrame:
    """Return one row in the `check_report` schema, where `failures` counts duplicate keys."""
    duplicates_df = models[model].groupBy(*key).count().filter(F.col("count") > 1)
    return _build_report_row(duplicates_df, model, key, UNIQUE)


def find_null_violations(
    models: Models, checks: Sequence[Check], extra_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null value in a not-null column, including `extra_columns`."""
    violations_df = _find_candidate_violations(
        models, [check for check in checks if check.kind == NOT_NULL], extra_columns
    )
    return violations_df.select("model", "column_name", *extra_columns)


def find_unaccepted_values(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return the values that fail an accepted-values check, with their row counts."""
    counts_df = _count_values(
        models, [check for check in checks if check.kind == ACCEPTED_VALUES]
    )
    return counts_df.select(
        "model", "column_name", F.col("value").alias("bad_value"), "row_count"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row counts and distinct load counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loaded_at").alias("loads"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    models: Models, relationships: Sequence[Relationship]
) -> DataFrame:
    """Return child keys with no parent row. Children are pre-aggregated, so each key joins once."""

    def find_orphans(relationship: Relationship) -> DataFrame:
        join_keys = list(relationship.key)
        child_counts_df = (
            models[relationship.child]
            .dropna(subset=join_keys)
            .groupBy(*join_keys)
            .count()
        )
        return child_counts_df.join(
            models[relationship.parent], join_keys, "left_anti"
        ).select(
            F.lit(relationship.child).alias("child_model"),
            F.lit(relationship.parent).alias("parent_model"),
            *join_keys,
            F.col("count").alias("orphan_rows"),
        )

    return union_all(map(find_orphans, relationships))


def _build_report_row(
    violations: DataFrame, model: str, key: Sequence[str], check_name: str
) -> DataFrame:
    id_values = (model, ",".join(key), check_name)
    id_columns = (
        F.lit(value).alias(name) for name, value in zip(CHECK_ID_SCHEMA, id_values)
    )
    failure_count = F.count("*")
    return violations.agg(
        *id_columns,
        failure_count.alias("failures"),
        (failure_count == 0).alias("passed"),
    )


def _count_values(models: Models, checks: Sequence[Check]) -> DataFrame:
    candidates_df = _find_candidate_violations(models, checks)
    return candidates_df.groupBy(*CHECK_ID_SCHEMA, "value").agg(
        F.count("*").alias("row_count")
    )


def _find_candidate_violations(
    models: Models, checks: Sequence[Check], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per model row and check it may violate, with `value` cast to string."""

    def build_candidate_struct(check: Check) -> Column:
        details = F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_name"),
            F.col(check.column).cast("string").alias("value"),
        )
        return F.when(check.suspects(), details)

    def find_model_candidates(model: str) -> DataFrame:
        model_checks = [check for check in checks if check.model == model]
        df = models[model]
        available_columns = [column for column in extra_columns if column in df.columns]
        # Predicate pushdown lets the Parquet scan skip row groups with no candidate violations.
        filtered_df = df.filter(
            reduce(or_, (check.suspects() for check in model_checks))
        )
        candidates_df = filtered_df.select(
            F.inline(F.array(*map(build_candidate_struct, model_checks))),
            *available_columns,
        )
        return candidates_df.filter(F.col("model").isNotNull())

    return union_all(
        map(find_model_candidates, dict.fromkeys(check.model for check in checks))
    )
