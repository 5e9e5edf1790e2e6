"""Periodic warehouse jobs that run between nightly loads: model retraining and storage cleanup."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmart.defaults import AS_OF
from talkmart.functions.labels import POPULAR
from talkmart.operators.classification import ratings
from talkmart.operators.clustering.model import apply_labels, label_videos
from talkmart.operators.warehouse import snapshots
from talkmart.operators.warehouse.calendar import Calendar
from talkmart.plans import classification, clustering, maintenance
from talkmart.plans.models import (
    load_or_create_popularity_model,
    load_or_train_sentiment_model,
)
from talkmart.schemas import CATEGORIES, DATES, DEPLOYS, FACTS, VIDEOS, Table
from talkmart.session import run_concurrently
from talkmart.sources import files, inventory
from talkmart.sources.scratch import materialize, scratch_dir
from talkmart.sources.tables import (
    carry_forward_parts,
    literal_table,
    read_tables,
    write_table,
)
from talkmart.sources.warehouse import Warehouse


def retrain_and_rescore(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Retrain and save the popularity and sentiment models, then rescore the whole warehouse.

    The models are trained on ``data_dir`` only, and their reports are written to ``out_dir``.
    Scoring uses the saved models, as the nightly run does, and is committed atomically. Returns
    every video with its standardized features, new popularity label and sentiment rating.
    """
    model_dir = model_dir or scratch_dir(spark, "models")
    out_dir = out_dir or scratch_dir(spark, "release")
    warehouse = Warehouse(
        spark, warehouse_dir or scratch_dir(spark, "warehouse"), data_dir
    )
    videos = warehouse.read(VIDEOS)
    facts = warehouse.read(FACTS)

    def train_and_score_popularity() -> DataFrame:
        clustering.train_popularity(
            spark, data_dir, f"{out_dir}/popularity", model_dir, as_of
        )
        model = load_or_create_popularity_model(spark, model_dir)
        labelled = label_videos(facts, videos, model, as_of)
        columns = ["video_id", *model.scaler.scaled_features, "popularity_score"]
        return materialize(labelled.select(*columns))

    def train_and_score_sentiment() -> DataFrame:
        classification.train_sentiment(
            spark, data_dir, f"{out_dir}/sentiment", model_dir
        )
        model = load_or_train_sentiment_model(spark, data_dir, model_dir)
        preserved_rating = F.when(~ratings.has_text(), F.col("sentiment_rating"))
        return ratings.with_ratings(
            videos.withColumn("sentiment_rating", preserved_rating), model
        )

    labels, rated = run_concurrently(
        spark, train_and_score_popularity, train_and_score_sentiment
    )
    warehouse.commit("release", {FACTS: apply_labels(facts, labels), VIDEOS: rated})
    rescored = warehouse.read(VIDEOS).join(labels, "video_id", "left")
    return rescored.select(*labels.columns, "sentiment_rating")


def purge_warehouse_storage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Migrate to a new ``warehouse_dir`` that stores only current rows, each exactly once.

    Copies the warehouse in ``data_dir``, drops expired facts, labels the rest, then deletes the
    table versions superseded by these steps. ``data_dir`` is not modified. Returns row counts per
    table and load: before the purge, visible to readers, and physically stored.
    """
    root = warehouse_dir or scratch_dir(spark, "warehouse")
    files.create_folder(spark, root)
    warehouse = Warehouse(spark, root)
    tables = (CATEGORIES, DEPLOYS, VIDEOS, FACTS)
    inputs = dict(zip(tables, read_tables(spark, data_dir, *tables), strict=True))
    calendar = {DATES: Calendar.stored_in(spark, data_dir).table(spark)}
    warehouse.commit("copy", inputs | calendar)
    with warehouse.step("retention") as step_dir:
        maintenance.expire_snapshots(spark, root, step_dir, as_of)
    with warehouse.step("labels") as step_dir:
        model_dir = model_dir or scratch_dir(spark, "models")
        clustering.score_popularity(spark, root, step_dir, model_dir, as_of)
    warehouse.remove_own_superseded()
    return reduce(
        DataFrame.union, (_summarize_table(warehouse, *item) for item in inputs.items())
    )


def mark_for_purge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = snapshots.RETENTION_DAYS,
) -> DataFrame:
    """Logically delete obsolete rows from an existing warehouse and list reclaimable directories.

    A single step drops loads more than ``days`` old, without rewriting the others, and compacts
    any video changes into a full copy of the table. Once the listed directories are deleted, each
    current row is stored exactly once. Must not run concurrently with another writer.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.read(FACTS)
    deploys = warehouse.read(DEPLOYS)
    empty_videos = literal_table(spark, VIDEOS)
    video_table = warehouse.video_table(empty_videos)
    with warehouse.step("purge") as step_dir:
        if (partitions := warehouse.partitions(FACTS)) is not None:
            retained = snapshots.drop_expired(
                partitions, deploys, as_of, days
            ).collect()
            carry_forward_parts(
                spark, step_dir, FACTS, [partition.path for partition in retained]
            )
            facts = literal_table(spark, FACTS)
        write_table(
            snapshots.drop_expired(facts, deploys, as_of, days), step_dir, FACTS
        )
        if len(video_table.parts) > 1:
            video_table.write_whole(step_dir, video_table.upserted(empty_videos))
    return superseded_storage(spark, data_dir)


def superseded_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories of expired facts, superseded rows, merged batches and aborted writes.

    ``data_dir`` is as for ``storage_inventory``. New jobs do not read these directories, so they
    can be deleted once running jobs have finished. Deletion is left to the caller: talkmart never
    deletes the output of an earlier run.
    """
    return storage_inventory(spark, data_dir).filter(
        F.col("state").isin(*inventory.RECLAIMABLE_STATES)
    )


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and the file, byte and row counts of every warehouse directory.

    A directory is current, superseded, abandoned by an aborted job, unfinished (aborted or still
    being written), a step record such as its rejected rows, or foreign. ``data_dir`` may also be
    the root of the streaming tables, the models or the dashboard.
    """
    return inventory.build_inventory(spark, data_dir)


def _summarize_table(
    warehouse: Warehouse, table: Table, input_df: DataFrame
) -> DataFrame:
    current = warehouse.read(table)
    stored = warehouse.read_all_copies(table)
    states = {"before": input_df, "current": current, "stored": stored}
    tagged = (df.withColumn("state", F.lit(state)) for state, df in states.items())
    unioned = reduce(DataFrame.unionByName, tagged)
    counts = [
        F.count_if(F.col("state") == state).alias(f"rows_{state}") for state in states
    ]
    null_bigint = F.lit(None).cast("bigint")
    if table == FACTS:
        is_popular = (F.col("state") == "stored") & (
            F.col("popularity_score") == POPULAR
        )
        totals = unioned.groupBy("deploy_id").agg(
            *counts, F.count_if(is_popular).alias("popular")
        )
    else:
        totals = unioned.agg(
            null_bigint.alias("deploy_id"), *counts, null_bigint.alias("popular")
        )
    return totals.select(F.lit(table.name).alias("table_name"), "*")
