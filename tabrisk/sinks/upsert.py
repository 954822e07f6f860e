"""Upserts into a table that stores the latest row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.events import log_event
from tabrisk.functions.columns import column
from tabrisk.operators.cleaning import deduplicate_latest, recency_order
from tabrisk.sinks.buckets import BucketedTable
from tabrisk.workspace import stage_as_parquet

MERGE_ACTION_COL = "merge_action"


def initialize_table(
    table: BucketedTable,
    df: DataFrame,
    key_col: str,
    version_col: str,
    buckets: int | None = None,
) -> None:
    """Create the table from the latest row per key. Each row is marked "kept" until a merge replaces it."""
    table.create(
        deduplicate_latest(df, key_col, version_col).withColumn(
            MERGE_ACTION_COL, F.lit("kept")
        ),
        key_col,
        buckets,
    )


def _find_upserts(
    existing_df: DataFrame, incoming_df: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Return incoming rows that have a new key or supersede the existing row, tagged with their merge action.

    An existing row older than every incoming row is always replaced on a match, so only its key enters the join.
    """
    recency = F.struct(
        *recency_order(existing_df.drop(MERGE_ACTION_COL).columns, key_col, version_col)
    )
    # Wrap the version in a struct so that nulls sort as oldest instead of being ignored.
    version_struct = F.struct(column(version_col))
    may_be_newer = version_struct >= incoming_df.agg(F.min(version_struct)).scalar()
    recency_df = existing_df.select(
        key_col,
        F.when(may_be_newer, recency).alias("_rival"),
        F.lit("updated").alias(MERGE_ACTION_COL),
    )
    joined_df = incoming_df.join(
        recency_df.join(incoming_df.select(key_col), key_col), key_col, "left"
    )
    upserts_df = joined_df.filter(
        F.col("_rival").isNull() | (recency > F.col("_rival"))
    )
    return upserts_df.drop("_rival").fillna({MERGE_ACTION_COL: "inserted"})


def merge_delivery(
    table: BucketedTable, delivery: DataFrame, key_col: str, version_col: str
) -> int:
    """Upsert new keys and newer rows from ``delivery``. Return the number of rows inserted or updated.

    ``merge_action`` records the operation that produced each row. The merge is idempotent: a delivery with
    no new keys or newer rows leaves the table unchanged.

    Only buckets for incoming keys are read, and only changed buckets are rewritten. All joins are on unique
    keys. The delivery is staged so that Spark has accurate size statistics and can choose a broadcast join
    for a small delivery or a shuffle join for a large one.
    """
    with (
        stage_as_parquet(
            deduplicate_latest(delivery, key_col, version_col)
        ) as incoming_df,
        stage_as_parquet(
            _find_upserts(
                table.read(buckets=table.buckets_of(incoming_df)),
                incoming_df,
                key_col,
                version_col,
            )
        ) as upserts_df,
    ):
        upsert_count = upserts_df.count()
        affected_buckets = table.buckets_of(upserts_df)
        if upsert_count:
            existing_df = table.read(buckets=affected_buckets)
            merged_df = existing_df.join(upserts_df, key_col, "left_anti").unionByName(
                upserts_df
            )
            table.replace_buckets(affected_buckets, merged_df.to(existing_df.schema))
    log_event(
        "delivery_merged",
        changed_rows=upsert_count,
        rewritten_buckets=len(affected_buckets),
    )
    return upsert_count
