"""Change logs: tables of row images with ``_change_type``, ``_commit_version`` and ``_commit_timestamp``.

Within a version, a key has an ``insert``, a ``delete``, or an ``update_preimage``/``update_postimage`` pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    expr,
    get,
    lag,
    lead,
    lit,
    struct,
    when,
)

from parcelhouse.functions.columns import ColumnNames, names
from parcelhouse.operators.incremental import LoadWindow
from parcelhouse.operators.joins import lookup_join
from parcelhouse.operators.merge import ChangeSet, row_image
from parcelhouse.operators.ranking import latest_per_key
from parcelhouse.operators.timeline import with_next_value

LOG_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")

_COMMIT_ORDER = ("_commit_version", "_change_type")
_VERSIONS_PER_BUCKET = 10_000


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: ColumnNames) -> ChangeSet:
    """Return the change set between two states of a table, using null-safe equality for keys and values."""
    image = row_image(new_df.schema)
    key_struct = struct(*names(key)).alias("_key")
    joined = old_df.select(key_struct, image.alias("before")).join(
        new_df.select(key_struct, image.alias("after")), "_key", "full"
    )
    return ChangeSet(
        joined.selectExpr("before", "after", "NOT (before <=> after) AS touched")
    )


def diff_snapshots(
    snapshots: DataFrame, key: ColumnNames, date_column: str, dates: Sequence[date]
) -> DataFrame:
    """Derive a change log from full snapshots. The ascending ``dates`` map to versions 0, 1 and so on.

    Each snapshot must have one row per key, so a window partition holds at most one row per date.
    The snapshot date is returned as ``commit_date``.
    """
    date_array = lit(list(dates)).cast("array<date>")
    versioned = snapshots.select(
        *names(key),
        struct(*snapshots.drop(date_column).columns).alias("_row"),
        (array_position(date_array, col(date_column)) - 1).alias("_no"),
    )
    key_window = Window.partitionBy(*names(key)).orderBy("_no")
    compared = versioned.withColumns(
        {
            "_old": when(
                lag("_no").over(key_window) == col("_no") - 1,
                lag("_row").over(key_window),
            ),
            "_vanishes": lead("_no", default=len(dates)).over(key_window)
            > col("_no") + 1,
        }
    )
    candidates = compared.selectExpr(
        """stack(4,
            _old IS NULL, _row, 'insert', _no,
            _old <> _row, _old, 'update_preimage', _no,
            _old <> _row, _row, 'update_postimage', _no,
            _vanishes, _row, 'delete', _no + 1) AS (applies, image, _change_type, _commit_version)"""
    )
    commit_date = get(date_array, col("_commit_version").cast("int")).alias(
        "commit_date"
    )
    return candidates.filter("applies").select(
        "image.*", "_change_type", "_commit_version", commit_date
    )


def read_changes(
    changelog: DataFrame, start_version: int, end_version: int | None = None
) -> DataFrame:
    """Return the changes from ``start_version`` through ``end_version`` (the latest by default), inclusive."""
    version = changelog["_commit_version"]
    return changelog.filter(
        version >= start_version
        if end_version is None
        else version.between(start_version, end_version)
    )


def get_update_images(changelog: DataFrame, start_version: int) -> DataFrame:
    """Return the preimages and postimages of all updates at or after ``start_version``."""
    return read_changes(changelog, start_version).filter(
        "_change_type IN ('update_preimage', 'update_postimage')"
    )


def change_sign() -> Column:
    """Return +1 for inserts and update postimages, and -1 for deletes and update preimages."""
    return expr("IF(_change_type IN ('insert', 'update_postimage'), 1, -1)")


def _drop_preimages(changelog: DataFrame) -> DataFrame:
    return changelog.filter("_change_type <> 'update_preimage'")


def get_latest_images(changelog: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the latest insert, update postimage or delete for each key."""
    return latest_per_key(_drop_preimages(changelog), key, _COMMIT_ORDER)


def get_latest_state(changelog: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the table state after applying all changes in the log."""
    return (
        get_latest_images(changelog, key)
        .filter("_change_type <> 'delete'")
        .drop(*LOG_COLUMNS)
    )


def get_state_at_version(
    changelog: DataFrame, key: ColumnNames, version: int
) -> DataFrame:
    """Return the table state as of a commit version, inclusive."""
    return get_latest_state(
        changelog.filter(changelog["_commit_version"] <= version), key
    )


def get_state_at_time(
    changelog: DataFrame, key: ColumnNames, timestamp: datetime
) -> DataFrame:
    """Return the table state as of ``timestamp``, including commits made at exactly that time."""
    return get_latest_state(
        LoadWindow(cutoff=timestamp).slice(changelog, "_commit_timestamp"), key
    )


def summarize_commits(changelog: DataFrame) -> DataFrame:
    """Return each commit's timestamp, operation type, and inserted, updated and deleted row counts."""
    counts = changelog.groupBy("_commit_version").agg(
        expr("max(_commit_timestamp) AS committed_at"),
        expr("count_if(_change_type = 'insert') AS rows_inserted"),
        expr("count_if(_change_type = 'update_postimage') AS rows_updated"),
        expr("count_if(_change_type = 'delete') AS rows_deleted"),
    )
    return counts.selectExpr(
        "_commit_version AS commit_version",
        "committed_at",
        """CASE nullif(rows_inserted + rows_updated + rows_deleted, 0)
            WHEN rows_inserted THEN 'INSERT'
            WHEN rows_updated THEN 'UPDATE'
            WHEN rows_deleted THEN 'DELETE'
            ELSE 'MERGE' END AS operation""",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
    )


def build_history_from_log(changelog: DataFrame, key: ColumnNames) -> DataFrame:
    """Build SCD Type 2 history: each insert or update is valid until the key's next change, including a delete."""
    bucket = expr(f"_commit_version DIV {_VERSIONS_PER_BUCKET}")
    intervals = with_next_value(
        _drop_preimages(changelog),
        key,
        _COMMIT_ORDER,
        "_commit_timestamp",
        "valid_to",
        bucket,
        changelog,
    )
    return intervals.filter("_change_type <> 'delete'").selectExpr(
        *changelog.drop(*LOG_COLUMNS).columns,
        "_commit_timestamp AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def find_continuity_violations(changelog: DataFrame, key: ColumnNames) -> DataFrame:
    """Find changes inconsistent with their key's previous change, e.g. due to missing rows. Duplicates count once.

    ``issue`` is ``already_present`` for an insert of an existing key, ``not_present`` for an update or delete of a
    missing key, or ``values_differ`` if the old image differs from ``previous_version`` in ``differing_columns``.
    """
    value_columns = changelog.drop(*names(key), *LOG_COLUMNS).columns
    values = struct(*value_columns)
    is_new_image = change_sign() > 0
    commits = changelog.groupBy(*names(key), "_commit_version").agg(
        expr("max(nullif(_change_type, 'update_postimage')) AS _change_type"),
        F.max(when(~is_new_image, values)).alias("_old"),
        struct(
            col("_commit_version").alias("version"),
            F.max(when(is_new_image, values)).alias("row"),
        ).alias("_left"),
    )
    reversed_commits = commits.withColumn("_age", -col("_commit_version"))
    bucket = expr(f"_age DIV {_VERSIONS_PER_BUCKET}")
    differences = [
        when(~expr(f"_old.`{name}` <=> _previous.row.`{name}`"), name)
        for name in value_columns
    ]
    issue_sql = """CASE WHEN _change_type = 'insert' THEN IF(_previous.row IS NULL, NULL, 'already_present')
        WHEN _previous.row IS NULL THEN 'not_present' WHEN _differing <> '' THEN 'values_differ' END"""
    with_previous = with_next_value(
        reversed_commits,
        key,
        "_age",
        "_left",
        "_previous",
        bucket,
        key_source=changelog,
    )
    classified = with_previous.withColumn(
        "_differing", concat_ws(",", *differences)
    ).withColumn("issue", expr(issue_sql))
    return classified.filter(
        "issue IS NOT NULL AND _change_type IS NOT NULL"
    ).selectExpr(
        *names(key),
        "_commit_version",
        "_change_type",
        "issue",
        "_previous.version AS previous_version",
        "IF(issue = 'values_differ', _differing, NULL) AS differing_columns",
    )


def expire_history(
    changelog: DataFrame, key: ColumnNames, cutoff_version: int
) -> DataFrame:
    """Compact all changes through ``cutoff_version`` into inserts at that version, preserving later states."""
    expired = changelog.filter(changelog["_commit_version"] <= cutoff_version)
    compacted = get_latest_state(expired, key).withColumns(
        {
            "_change_type": lit("insert"),
            "_commit_version": lit(cutoff_version).cast("bigint"),
            "_commit_timestamp": expired.agg(F.max("_commit_timestamp")).scalar(),
        }
    )
    return read_changes(changelog, cutoff_version + 1).unionByName(compacted)


def purge_deleted_keys(changelog: DataFrame, key: ColumnNames) -> DataFrame:
    """Remove all row images, across all versions, for keys whose latest change is a delete."""
    deleted_keys = (
        get_latest_images(changelog, key)
        .filter("_change_type = 'delete'")
        .select(*names(key))
    )
    return lookup_join(changelog, deleted_keys, key, "left_anti").select(
        *changelog.columns
    )
