"""Upsert features from collection files as they arrive in a drop folder, never purging.

Files in the drop folder hold raw elements (``line_id, file_name, file_pos, feature_json``)
and their ``arrived_at`` time.  Each micro-batch validates its elements, keeps the last
version per id in arrival order (arrived_at, file_name, file_pos), derives the stored
columns and appends them to an update log under ``batch_id=<n>``; invalid elements go to a
quarantine log.  A replayed batch rewrites its own folder with the same content, so replays
are harmless, and the checkpoint makes a restart resume at the first unapplied file.

The catalog is read by merging the log onto the base snapshot: per id the version that arrived
last wins, whatever batch applied it, ``created_at`` is kept from the base (or the first batch that
wrote the id) and links of a written id are exactly those of its winning version.  Each batch
writes only its own rows, so the cost of a batch does not grow with the catalog.

Every so many batches the log is folded: the winning version of each id and its links go to a new
generation under ``folded``, and readers take that and the few batches after it.  So a read costs the
same after ten batches and after thousands.  Nothing is deleted; the log folders of folded batches are
no longer read and may be archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from skidex.operators import catalog as C
from skidex.operators import features as FT
from skidex.operators import imports as I
from skidex.operators import sync as Y
from skidex.sources import catalog as CT

DROP_SCHEMA = TY.StructType([
    TY.StructField("line_id", TY.LongType()),
    TY.StructField("file_name", TY.StringType()),
    TY.StructField("file_pos", TY.LongType()),
    TY.StructField("feature_json", TY.StringType()),
    TY.StructField("arrived_at", TY.TimestampType()),
])
ARRIVAL_ORDER = ["arrived_at", "file_name", "file_pos"]
VERSION_COLUMNS = ["type", "name", "searchable_text", "tokens", "geometry_json", "properties_json", "rank", "import_id",
                   "applied_at", "batch_id", *ARRIVAL_ORDER]
LOG_SCHEMA = ("id string, type string, name string, searchable_text string, tokens array<string>, geometry_json string, "
              "properties_json string, rank double, arrived_at timestamp, file_name string, file_pos long, import_id string, "
              "applied_at timestamp, batch_id int")
LINKS_SCHEMA = "feature_id string, source_type string, source_id string, batch_id int"


def apply_batch(batch: DataFrame, batch_id: int, state_root: str, import_id: str, apply_time) -> None:
    """Append one micro-batch to the update log (idempotent for a given batch id)."""
    checked = FT.with_validation(batch).persist()  # read by the quarantine and the winners
    checked.where(F.size("reasons") > 0).select("line_id", "file_name", "file_pos", "feature_json", "reasons") \
        .write.mode("overwrite").parquet(f"{state_root}/quarantine/batch_id={batch_id}")
    valid = (checked.where(F.size("reasons") == 0).drop("reasons")
             .withColumn("id", FT.feature_id(F.col("doc")))
             .withColumn("type", F.try_variant_get(F.col("doc"), "$.properties.type", "string")))
    winners = I.last_write_wins(valid, ARRIVAL_ORDER, payload=["type", "doc", *ARRIVAL_ORDER])
    derived = Y.derive_winners(winners, keep=tuple(ARRIVAL_ORDER))
    rows = derived.select("id", "type", "name", "searchable_text", "tokens", "geometry_json", "properties_json",
                          "rank", *ARRIVAL_ORDER, F.lit(import_id).alias("import_id"),
                          F.lit(apply_time).cast("timestamp").alias("applied_at"), "props")
    rows = rows.persist()
    rows.drop("props").write.mode("overwrite").parquet(f"{state_root}/log/batch_id={batch_id}")
    Y.winner_links(rows).select(*C.LINK_COLUMNS) \
        .write.mode("overwrite").parquet(f"{state_root}/links_log/batch_id={batch_id}")
    rows.unpersist()
    checked.unpersist()


def start(spark: SparkSession, drop_folder: str, state_root: str, import_id: str, apply_time,
          max_files_per_trigger: int = 1, available_now: bool = True, fold_every: int = 100):
    """Start the import stream; with ``available_now`` it applies every waiting file and stops.

    The update log is folded after every ``fold_every`` batches.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, state_root, import_id, apply_time)
        if (batch_id + 1) % fold_every == 0:
            fold(batch.sparkSession, state_root)

    stream = (spark.readStream.schema(DROP_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(drop_folder))
    writer = (stream.writeStream
              .foreachBatch(apply)
              .option("checkpointLocation", f"{state_root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches in a log, from the names of its folders alone."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))


def _log(spark: SparkSession, path: str, schema: str, after: int, last: int | None) -> DataFrame:
    """A log's rows of the batches after ``after``, up to ``last``.  An unreadable log is an error."""
    wanted = [n for n in _batches(spark, path) if n > after and (last is None or n <= last)]
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(*[f"{path}/batch_id={n}" for n in wanted])


def _updates(spark: SparkSession, state_root: str, last: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The winning version of each written id with the time of its first one, and the links of all versions."""
    folded = CT.newest(spark, f"{state_root}/folded")
    after = int(folded["label"]) if folded else -1
    log = _log(spark, f"{state_root}/log", LOG_SCHEMA, after, last).withColumn("first_at", F.col("applied_at"))
    links = _log(spark, f"{state_root}/links_log", LINKS_SCHEMA, after, last)
    if folded:
        log = log.unionByName(spark.read.parquet(f"{folded['generation']}/log"))
        links = links.unionByName(spark.read.parquet(f"{folded['generation']}/links_log"))
    latest = (log.groupBy("id")
              .agg(F.max_by(F.struct(*VERSION_COLUMNS), F.struct(*ARRIVAL_ORDER)).alias("v"), F.min("first_at").alias("first_at"))
              .select("id", "v.*", "first_at"))
    return latest, links


def _winning_links(latest: DataFrame, links: DataFrame) -> DataFrame:
    return links.join(latest.select(F.col("id").alias("feature_id"), "batch_id"), ["feature_id", "batch_id"])


def fold(spark: SparkSession, state_root: str) -> int | None:
    """Fold the log up to the last batch but one into a new generation; None if there is nothing to fold.

    The newest batch may still be written or replayed, so it stays in the log.  Readers see the new
    generation once both of its tables are there.
    """
    done = CT.newest(spark, f"{state_root}/folded")
    settled = _batches(spark, f"{state_root}/log")[:-1]
    if not settled or (done and settled[-1] <= int(done["label"])):
        return None
    generation = CT.new_generation(f"{state_root}/folded")
    latest, links = _updates(spark, state_root, settled[-1])
    latest.write.parquet(f"{generation}/log")
    _winning_links(spark.read.parquet(f"{generation}/log"), links).write.parquet(f"{generation}/links_log")
    CT.publish(spark, f"{state_root}/folded", generation, str(settled[-1]))
    return settled[-1]


def read_state(spark: SparkSession, state_root: str, catalog: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog and link table after every applied batch, merged onto the base snapshot."""
    latest, links_log = _updates(spark, state_root)
    base = C.current(catalog)
    old = base.select(*[F.col(c).alias(f"o_{c}") for c in C.CATALOG_COLUMNS])
    joined = latest.join(old, latest["id"] == old["o_id"], "full_outer")
    written = F.col("id").isNotNull()

    def pick(c):
        return F.when(written, F.col(c)).otherwise(F.col(f"o_{c}")).alias(c)

    features = joined.select(
        F.coalesce(F.col("id"), F.col("o_id")).alias("id"),
        *[pick(c) for c in ["type", "name", "searchable_text", "tokens", "geometry_json", "properties_json", "rank",
                            "import_id"]],
        F.when(written, F.coalesce(F.col("o_created_at"), F.col("first_at"))).otherwise(F.col("o_created_at"))
        .alias("created_at"),
        F.when(written, F.col("applied_at")).otherwise(F.col("o_updated_at")).alias("updated_at"))
    new_links = _winning_links(latest, links_log).select(*C.LINK_COLUMNS)
    kept = links.select(*C.LINK_COLUMNS).join(latest.select(F.col("id").alias("feature_id")), "feature_id", "left_anti")
    return features, kept.unionByName(new_links).dropDuplicates(C.LINK_COLUMNS)
