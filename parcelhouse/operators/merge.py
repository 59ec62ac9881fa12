"""``MERGE``, ``INSERT``, ``UPDATE`` and ``DELETE`` implemented as DataFrame transformations.

Null keys never match. Where accepted, a ``None`` target represents a table that does not exist yet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    struct,
)
from pyspark.sql.types import StructType

from parcelhouse.functions.columns import (
    Expression,
    ColumnNames,
    as_column,
    holds,
    names,
)
from parcelhouse.operators.joins import anti_join_without_pushdown
from parcelhouse.operators.ranking import latest_per_key
from parcelhouse.operators.schemas import union_with_schema_evolution


@dataclass(frozen=True)
class Update:
    """Update a matched row with ``values``. Defaults to all columns shared with the source."""

    values: Mapping[str, Expression] | None = None
    when: Expression = "true"


@dataclass(frozen=True)
class Delete:
    """Delete a matched row."""

    when: Expression = "true"


@dataclass(frozen=True)
class Insert:
    """Insert an unmatched source row using ``values`` (default: the source columns). Unset columns are null."""

    values: Mapping[str, Expression] | None = None
    when: Expression = "true"


@dataclass(frozen=True)
class ChangeSet:
    """The row-level changes produced by a DML statement.

    ``outcomes`` holds each row's old values in the ``before`` struct (null for inserts), its new values in
    ``after`` (null for deletes), and a ``touched`` flag marking the rows affected by the statement.
    """

    outcomes: DataFrame

    def result(self) -> DataFrame:
        """Return the table with the changes applied."""
        return self.outcomes.filter("after IS NOT NULL").select("after.*")

    def images(self) -> DataFrame:
        """Return the affected rows as change feed records with a ``_change_type`` column."""
        images_df = self.outcomes.filter("touched").selectExpr(
            """stack(2,
                before, IF(after IS NULL, 'delete', 'update_preimage'),
                after, IF(before IS NULL, 'insert', 'update_postimage')) AS (image, _change_type)"""
        )
        return images_df.filter("image IS NOT NULL").select("image.*", "_change_type")


def row_image(
    schema: StructType, values: Mapping[str, Expression] | None = None
) -> Column:
    """Build a struct matching ``schema`` from ``values``, which defaults to the columns of the same names."""
    values = {name: col(name) for name in schema.names} if values is None else values
    unknown_columns = sorted(set(values) - set(schema.names))
    if unknown_columns:
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}.")
    return struct(*[as_column(values.get(name, "NULL")) for name in schema.names]).cast(
        schema.toNullable()
    )


def _null_row(schema: StructType) -> Column:
    return lit(None).cast(schema.toNullable())


def _build_change_set(
    df: DataFrame, before: Column, after: Column, touched: Column
) -> ChangeSet:
    return ChangeSet(
        df.select(
            before.alias("before"), after.alias("after"), touched.alias("touched")
        )
    )


def insert_rows(target: DataFrame | None, source: DataFrame) -> ChangeSet:
    """``INSERT`` the source rows, which must contain all of the target's columns."""
    schema = (source if target is None else target).schema
    image = row_image(schema)
    inserts = _build_change_set(source, _null_row(schema), image, lit(True))
    if target is None:
        return inserts
    return ChangeSet(
        _build_change_set(target, image, image, lit(False)).outcomes.union(
            inserts.outcomes
        )
    )


def update_where(
    target: DataFrame, condition: Expression, values: Mapping[str, Expression]
) -> ChangeSet:
    """``UPDATE`` matching rows. All expressions are evaluated on the old row; a null condition does not match."""
    before = row_image(target.schema)
    after = row_image(
        target.schema, {name: col(name) for name in target.columns} | dict(values)
    )
    return _build_change_set(
        target,
        before,
        F.when(holds(condition), after).otherwise(before),
        holds(condition),
    )


def delete_where(target: DataFrame, condition: Expression) -> ChangeSet:
    """``DELETE`` matching rows. Rows where ``condition`` is null are retained."""
    before = row_image(target.schema)
    return _build_change_set(
        target, before, F.when(~holds(condition), before), holds(condition)
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    key: ColumnNames,
    clauses: Sequence[Update | Delete | Insert],
    also_matching: Expression = "true",
    unique_inserts: bool = False,
) -> ChangeSet:
    """``MERGE`` the source (aliased ``s``) into the target (aliased ``t``) using ordered conditional clauses.

    Rows match if their keys are equal and ``also_matching`` is true. The first applicable ``Update`` or ``Delete``
    is used for a matched pair, and the first applicable ``Insert`` for an unmatched source row. Other target rows
    are unchanged and other source rows are ignored. The job fails if multiple source rows would modify the same
    target row or, with ``unique_inserts``, insert the same key, so deduplicate the source by key before merging.
    """
    key = names(key)
    join_condition = _build_join_condition(key) & as_column(also_matching)
    matched_clauses = [clause for clause in clauses if not isinstance(clause, Insert)]
    insert_clauses = [clause for clause in clauses if isinstance(clause, Insert)]
    outcomes = _merge_matched(target, source, key, join_condition, matched_clauses)
    if insert_clauses:
        inserts_df = _insert_unmatched(target, source, join_condition, insert_clauses)
        if unique_inserts:
            inserts_df = _with_key_count(inserts_df, key, "_changes").filter(
                _assert_single_match("_changes")
            )
        outcomes = outcomes.union(
            _build_change_set(
                inserts_df, _null_row(target.schema), col("_new"), lit(True)
            ).outcomes
        )
    return ChangeSet(outcomes)


def merge_distinct(
    target: DataFrame,
    source: DataFrame,
    key: ColumnNames,
    clauses: Sequence[Update | Delete | Insert],
) -> ChangeSet:
    """Merge a source with unique keys, using a single join that scans and shuffles each side once.

    The job fails if a clause applies to a source row with a duplicate key.
    """
    key, schema = names(key), target.schema
    insert_clauses = [clause for clause in clauses if isinstance(clause, Insert)]
    before, after, any_applies = _evaluate_matched_clauses(
        target, source, [clause for clause in clauses if not isinstance(clause, Insert)]
    )
    flagged_target_df = target.withColumn("_in_target", lit(True))
    counted_source_df = _with_key_count(source, key, "_in_source")
    joined_df = flagged_target_df.alias("t").join(
        counted_source_df.alias("s"),
        _build_join_condition(key),
        "full" if insert_clauses else "left",
    )
    in_target = isnotnull("_in_target")
    inserted_row = _evaluate_insert_clauses(target, source, insert_clauses)
    touched = F.when(in_target, any_applies).otherwise(inserted_row.isNotNull())
    validated_df = joined_df.withColumn(
        "_changes", F.when(touched, col("_in_source"))
    ).filter(_assert_single_match("_changes"))
    return _build_change_set(
        validated_df,
        F.when(in_target, before),
        F.when(in_target, after).otherwise(inserted_row),
        touched,
    )


def _build_join_condition(key: list[str]) -> Column:
    return expr(" AND ".join(f"t.`{name}` = s.`{name}`" for name in key))


def _source_values(target: DataFrame, source: DataFrame) -> dict[str, str]:
    return {name: f"s.`{name}`" for name in target.columns if name in source.columns}


def _assert_single_match(count_column: str) -> Column:
    """Build a predicate that raises if the count exceeds 1. Use it as a filter, as Spark prunes unused projections."""
    error = raise_error("MERGE: several source rows would change the same row")
    return F.when(col(count_column) > 1, error).otherwise(True)


def _evaluate_matched_clauses(
    target: DataFrame, source: DataFrame, clauses: Sequence[Update | Delete]
) -> tuple[Column, Column, Column]:
    """Return a target row's before and after images and whether any clause applies. ``_in_source`` marks a match."""
    schema = target.schema
    old_values = {name: f"t.`{name}`" for name in schema.names}
    before = row_image(schema, old_values)
    after, any_applies = before, lit(False)
    for clause in reversed(clauses):
        applies = holds(isnotnull("_in_source") & as_column(clause.when))
        if isinstance(clause, Delete):
            new_row = _null_row(schema)
        else:
            new_row = row_image(
                schema,
                old_values | dict(clause.values or _source_values(target, source)),
            )
        after = F.when(applies, new_row).otherwise(after)
        any_applies = applies | any_applies
    return before, after, any_applies


def _evaluate_insert_clauses(
    target: DataFrame, source: DataFrame, clauses: Sequence[Insert]
) -> Column:
    """Return the row produced by the first applicable insert clause, or null if none applies."""
    candidates = [
        F.when(
            as_column(clause.when),
            row_image(target.schema, clause.values or _source_values(target, source)),
        )
        for clause in clauses
    ]
    return coalesce(*candidates, _null_row(target.schema))


def _merge_matched(
    target: DataFrame,
    source: DataFrame,
    key: list[str],
    join_condition: Column,
    clauses: Sequence[Update | Delete],
) -> DataFrame:
    """Apply the matched clauses, returning one outcome per target row. The aggregation reuses the join's partitioning."""
    before, after, any_applies = _evaluate_matched_clauses(target, source, clauses)
    indexed_df = target.repartition(*key).withColumn(
        "_row", monotonically_increasing_id()
    )
    joined_df = indexed_df.alias("t").join(
        source.withColumn("_in_source", lit(True)).alias("s"), join_condition, "left"
    )
    outcomes = joined_df.groupBy(*[f"t.`{name}`" for name in key], "_row").agg(
        first(before).alias("before"),
        max_by(after, any_applies).alias("after"),
        count_if(any_applies).alias("_changes"),
    )
    return outcomes.filter(_assert_single_match("_changes")).selectExpr(
        "before", "after", "_changes = 1 AS touched"
    )


def _insert_unmatched(
    target: DataFrame,
    source: DataFrame,
    join_condition: Column,
    clauses: Sequence[Insert],
) -> DataFrame:
    """Return the unmatched source rows that satisfy an insert clause, with the row to insert in ``_new``."""
    unmatched_df = anti_join_without_pushdown(
        source.alias("s"), target.alias("t"), join_condition
    )
    return unmatched_df.withColumn(
        "_new", _evaluate_insert_clauses(target, source, clauses)
    ).filter("_new IS NOT NULL")


def _with_key_count(df: DataFrame, key: list[str], count_column: str) -> DataFrame:
    """Add a column with the row count per key. Null keys get a count of 0."""
    has_key = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    return df.withColumn(count_column, count_if(has_key).over(Window.partitionBy(*key)))


def update_matched(
    target: DataFrame,
    source: DataFrame,
    key: ColumnNames,
    values: Mapping[str, Expression],
    when: Expression = "true",
) -> DataFrame:
    """Run an update-only merge, without inserting or deleting rows."""
    return merge(target, source, key, [Update(values, when)]).result()


def delete_keys(target: DataFrame, keys_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Drop the target rows whose key appears in ``keys_df``."""
    return target.join(keys_df.select(*names(key)), names(key), "left_anti").select(
        *target.columns
    )


def upsert(target: DataFrame | None, source: DataFrame, key: ColumnNames) -> DataFrame:
    """Replace matched rows in full and insert unmatched ones. The source must have one row per key.

    Unlike a full outer join, the anti join avoids shuffling the target when the source is small.
    """
    return (
        source
        if target is None
        else delete_keys(target, source, key).unionByName(source)
    )


def upsert_evolving(
    target: DataFrame | None, source: DataFrame, key: ColumnNames
) -> DataFrame:
    """Upsert with schema evolution. New source columns are null for unmatched target rows."""
    return (
        source
        if target is None
        else union_with_schema_evolution(delete_keys(target, source, key), source)
    )


def upsert_or_delete(
    target: DataFrame | None,
    source: DataFrame,
    key: ColumnNames,
    flag: str = "is_deleted",
) -> DataFrame:
    """Upsert the source, treating rows with ``flag`` set as deletes for their key."""
    upserts_df = source.filter(~holds(flag)).drop(flag)
    return (
        upserts_df
        if target is None
        else delete_keys(target, source, key).unionByName(upserts_df)
    )


def upsert_if_newer(
    target: DataFrame | None, source: DataFrame, key: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Upsert, keeping the latest row per key by ``order``. Safe for replayed or out-of-order batches."""
    combined_df = (
        source
        if target is None
        else target.unionByName(source, allowMissingColumns=True)
    )
    return latest_per_key(combined_df, key, order)


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, key: ColumnNames
) -> DataFrame:
    """Return the source rows whose key is not in the target, as appended by an insert-only merge."""
    return anti_join_without_pushdown(source, target.select(*names(key)), names(key))


def merge_partial_updates(
    patches: DataFrame, key: ColumnNames, order: str
) -> DataFrame:
    """Return one row per key with the latest non-null value of each column and the maximum ``order``."""
    value_columns = [name for name in patches.columns if name not in names(key)]
    last_values = [
        expr(f"max_by(`{name}`, IF(`{name}` IS NULL, NULL, `{order}`)) AS `{name}`")
        for name in value_columns
    ]
    return patches.groupBy(*names(key)).agg(*last_values)


def upsert_patches(
    target: DataFrame | None, patches: DataFrame, key: ColumnNames, order: str
) -> DataFrame:
    """Upsert partial updates with schema evolution. Nulls never overwrite values; batches must arrive in ``order``."""
    return merge_partial_updates(
        patches if target is None else union_with_schema_evolution(target, patches),
        key,
        order,
    )
