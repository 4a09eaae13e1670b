"""Streaming jobs: latest rating per provider, tiered directory, call outcomes per run, hourly call volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placetier import schemas
from placetier.functions.search import RATING_SOURCE
from placetier.operators.directory import canonical_providers, join_one_per_id, with_tier
from placetier.operators.lookups import classify_calls, parse_calls
from placetier.operators.ranking import pick_first, rating_order
from placetier.schemas import PROVIDER_COLUMNS, RATINGS_FILE_COLUMNS, RATINGS_LATEST_COLUMNS
from placetier.sources import files


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(max_files))
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _run_until_caught_up(query_builder, spark: SparkSession, state_partitions: int | None = None) -> None:
    """Process everything available, then stop.

    ``state_partitions`` sets the number of state-store partitions of a new
    query (it is fixed in the checkpoint from the first start on); size it
    so that each partition's state fits an executor comfortably.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = query_builder.trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def newest_buckets(spark: SparkSession, table_dir: str, fields: str, before: int | None = None) -> DataFrame:
    """Rows of a bucketed table: of each bucket the version of its newest batch (before batch ``before``)."""
    stored = spark.read.schema(f"{fields}, batch bigint, bucket int").parquet(table_dir)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    newest = stored.groupBy("bucket").agg(F.max("batch").alias("batch")).collect()  # one row for each bucket
    if not newest:
        return stored
    version = F.create_map(*[F.lit(x) for row in newest for x in (row["bucket"], row["batch"])])
    return stored.where(version[F.col("bucket")] == F.col("batch"))


def _fields(columns: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in [*schemas.RATINGS.fields, *schemas.PROVIDER_MAP.fields]}
    return ", ".join(f"{c} {types[c]}" for c in columns)


def latest_buckets(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Rows of the bucketed table of latest ratings."""
    names = [f.name for f in schemas.RATINGS.fields if f.name in RATINGS_LATEST_COLUMNS]
    return newest_buckets(spark, table_dir, _fields(names), before)


def stream_latest_ratings(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, max_files_per_trigger: int = 16,
    state_partitions: int | None = None, buckets: int = 64,
) -> DataFrame:
    """Keep the latest rating per provider current while ratings files arrive.

    A streaming aggregation holds, per provider_id, the smallest rating struct
    (newest fetched_at, then the tie-break columns) in the checkpointed state
    store; every micro-batch's changed providers are upserted into the table
    at ``table_dir``. Late rows with older fetched_at are handled by the same
    ordering, and replaying a batch after a restart gives the same table.

    The table lies in ``buckets`` buckets by a hash of the id. A micro-batch writes new versions
    of the buckets that it touches, under its own batch number, and reads no others. Keep
    ``buckets`` the same over the table's life. A version may be cleaned up once a later batch holds its bucket.
    """
    order = rating_order()
    payload = ["rating", "reviews_count", "rating_source", "fetched_at"]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    ratings = _source(spark, source_dir, schemas.RATINGS, max_files_per_trigger)
    best = ratings.groupBy("provider_id").agg(F.min(F.struct(*fields)).alias("_best"))
    changed = best.select("provider_id", *[F.col(f"_best.{p}").alias(p) for p in payload])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("provider_id"), F.lit(buckets)).cast("int")
        # Used three times; without this the stateful plan would run each time.
        updates = batch.select(*RATINGS_LATEST_COLUMNS, bucket.alias("bucket")).persist()
        try:
            merged, touched = updates, [r["bucket"] for r in updates.select("bucket").distinct().collect()]
            if not touched:  # files without rows: at least an empty table
                files.make_folder(spark, table_dir)
                return
            if files.path_exists(spark, table_dir):
                current = latest_buckets(spark, table_dir, before=batch_id).where(F.col("bucket").isin(touched)).drop("batch")
                changed_ids = updates.select(F.col("provider_id").alias("_id"))
                kept = current.join(changed_ids, F.col("provider_id").eqNullSafe(F.col("_id")), "left_anti")
                merged = kept.unionByName(updates)
            files.write_parquet_replacing(merged, f"{table_dir}/batch={batch_id}", partition_by=["bucket"])
        finally:
            updates.unpersist()

    _run_until_caught_up(
        changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(upsert),
        spark,
        state_partitions,
    )
    return latest_buckets(spark, table_dir).select(*RATINGS_LATEST_COLUMNS)


def stored_call_counts(spark: SparkSession, state_dir: str, through: int | None = None) -> DataFrame:
    """Calls per run_date, status and provider_id over all stored batches (up to batch ``through``).

    Reads the newest merged counts and only the batches after those.
    """
    fields, merged_dir = "run_date string, status string, provider_id string, calls bigint", f"{state_dir}/merged"
    covered = -1
    if files.path_exists(spark, merged_dir):
        names = [name for name, _ in files.list_folders(spark, merged_dir) if name.startswith("through=")]
        ends = [int(name.removeprefix("through=")) for name in names]
        covered = max((end for end in ends if through is None or end < through), default=-1)
    counts = spark.read.schema(f"{fields}, batch bigint").parquet(f"{state_dir}/batches").where(F.col("batch") > covered)
    if through is not None:
        counts = counts.where(F.col("batch") <= through)
    counts = counts.drop("batch")
    if covered >= 0:
        counts = counts.unionByName(spark.read.schema(fields).parquet(f"{merged_dir}/through={covered}"))
    return counts.groupBy("run_date", "status", "provider_id").agg(F.sum("calls").alias("calls"))


def stream_lookup_status(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, state_dir: str, max_files_per_trigger: int = 16,
    state_partitions: int | None = None, merge_every: int = 50,
) -> DataFrame:
    """Call counts and distinct providers per run and outcome while calls arrive.

    Each micro-batch stores its (run_date, status, provider_id) call counts
    under its own batch id, overwriting on replay, so a restart never counts
    a batch twice; the result sums calls and counts distinct providers over
    the stored batches. Every ``merge_every`` batches they are merged into one table whose
    name tells the last batch that it covers.
    """
    calls = _source(spark, source_dir, schemas.SEARCH_RESPONSES, max_files_per_trigger)
    per_key = classify_calls(calls).select("run_date", "status", "provider_id")

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("run_date", "status", "provider_id").agg(F.count(F.lit(1)).alias("calls"))
        files.write_parquet_replacing(counts, f"{state_dir}/batches/batch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            merged = stored_call_counts(spark, state_dir, through=batch_id)
            files.write_parquet_replacing(merged, f"{state_dir}/merged/through={batch_id}")

    _run_until_caught_up(
        per_key.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store),
        spark,
        state_partitions,
    )
    return stored_call_counts(spark, state_dir).groupBy("run_date", "status").agg(
        F.sum("calls").cast("bigint").alias("calls"), F.count("provider_id").alias("distinct_providers")
    )


def stream_hourly_call_volume(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, max_files_per_trigger: int = 16,
    state_partitions: int | None = None,
) -> DataFrame:
    """Hourly call counts by outcome over the call stream, late calls included.

    A windowed streaming aggregation with no watermark: state is one row per
    hour and outcome, so calls arriving out of order still land in their
    hour. Each micro-batch rewrites the small result table.
    """
    calls = _source(spark, source_dir, schemas.SEARCH_RESPONSES, max_files_per_trigger)
    hourly = classify_calls(calls).groupBy(F.window("requested_at", "1 hour"), "status").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("http_status").isNull(), F.lit(1))).alias("timeouts"),
    )
    result = hourly.select(F.col("window.start").alias("window_start"), "status", "calls", "timeouts")

    def replace(batch: DataFrame, batch_id: int) -> None:
        files.write_parquet_replacing(batch, table_dir)

    _run_until_caught_up(
        result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(replace),
        spark,
        state_partitions,
    )
    return spark.read.parquet(table_dir)


TIERED_COLUMNS = [*PROVIDER_COLUMNS, "rating", "reviews_count", "tier"]
RATING_VALUES = [c for c in RATINGS_FILE_COLUMNS if c != "provider_id"]


def newest_of(ratings: DataFrame) -> DataFrame:
    """The newest rating of each provider, with all columns that decide which one is newest."""
    return pick_first(ratings, ["provider_id"], rating_order(), RATING_VALUES)


class DirectoryStream:
    """The tables behind ``stream_directory``, all in buckets by a hash of the provider id.

    ``at_rest`` holds each provider's newest landed rating, ``found`` the newest from the calls so far, ``directory``
    the result. ``runs`` and ``rejects`` hold each batch's runs and failed calls. A batch writes under its own number and reads only earlier ones, so a
    repeated batch gives the same tables.
    """

    def __init__(self, providers: DataFrame, ratings: DataFrame, run_date: str, landed_source: str, folder: str, buckets: int):
        self.spark, self.folder, self.buckets = providers.sparkSession, folder, buckets
        self.listed, self.ratings, self.landed_source = canonical_providers(providers, run_date), ratings, landed_source

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64("provider_id"), F.lit(self.buckets)).cast("int"))

    def _write(self, df: DataFrame, table: str, batch: int) -> None:
        files.write_parquet_replacing(df, f"{self.folder}/{table}/batch={batch}", partition_by=["bucket"])

    def _read(self, table: str, batch: int | None, columns: list[str]) -> DataFrame:
        path = f"{self.folder}/{table}"
        if not files.path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{_fields(columns)}, bucket int")
        return newest_buckets(self.spark, path, _fields(columns), batch).drop("batch")

    def _land(self, batch: int, replaced: list[str]) -> None:
        """Newest landed ratings without the runs whose calls arrive again."""
        again = (F.col("source") == self.landed_source) & F.col("run_date").isin(replaced)
        self._write(self._bucketed(newest_of(self.ratings.where(~F.coalesce(again, F.lit(False))))), "at_rest", batch)

    def _publish(self, batch: int, touched: list[int]) -> None:
        """Directory rows of the touched buckets."""
        columns = ["provider_id", *RATING_VALUES]
        known = self._read("at_rest", batch + 1, columns).unionByName(self._read("found", batch + 1, columns))
        newest = newest_of(known.where(F.col("bucket").isin(touched))).select("provider_id", "rating", "reviews_count")
        listed = self._bucketed(self.listed).where(F.col("bucket").isin(touched))
        self._write(with_tier(join_one_per_id(listed, newest)).select(*TIERED_COLUMNS, "bucket"), "directory", batch)

    def start(self) -> None:
        """The directory before any call, so that there is a table to read from the beginning."""
        if not files.path_exists(self.spark, f"{self.folder}/directory"):
            self._land(-1, [])
            self._publish(-1, list(range(self.buckets)))

    def runs(self, before: int) -> set[str]:
        path = f"{self.folder}/runs"
        if not files.path_exists(self.spark, path):
            return set()
        stored = self.spark.read.schema("run_date string, batch bigint").parquet(path)
        return {r["run_date"] for r in stored.where(F.col("batch") < before).select("run_date").distinct().collect()}

    def update(self, calls: DataFrame, batch: int) -> None:
        parsed = parse_calls(calls).persist()
        try:
            failed = parsed.where("status != 'ok'").select("request_id", "provider_id", "run_date", "text_query", "status")
            files.write_parquet_replacing(failed, f"{self.folder}/rejects/batch={batch}")
            files.write_parquet_replacing(parsed.select("run_date").distinct(), f"{self.folder}/runs/batch={batch}")
            seen = self.runs(batch + 1)
            landed = self.ratings.where((F.col("source") == self.landed_source) & F.col("run_date").isin(sorted(seen)))
            replaced = {r["run_date"] for r in landed.select("run_date").distinct().collect()}
            fetched = parsed.where("status = 'ok'").select(
                "provider_id", F.to_date("run_date").alias("fetched_at"), F.lit(RATING_SOURCE).alias("rating_source"), "places_id", "rating", "reviews_count"
            )
            updates = self._bucketed(newest_of(fetched)).select("provider_id", *RATING_VALUES, "bucket")
            touched = [r["bucket"] for r in updates.select("bucket").distinct().collect()]
            if touched:
                before = self._read("found", batch, ["provider_id", *RATING_VALUES]).where(F.col("bucket").isin(touched))
                self._write(self._bucketed(newest_of(before.unionByName(updates))), "found", batch)
            if replaced - self.runs(batch):
                self._land(batch, sorted(replaced))
                touched = list(range(self.buckets))
            if touched:
                self._publish(batch, touched)
        finally:
            parsed.unpersist()

    def directory(self) -> DataFrame:
        return self._read("directory", None, TIERED_COLUMNS).select(*TIERED_COLUMNS)

    def rejects(self) -> DataFrame:
        """Failed calls so far, each once."""
        stored = self.spark.read.schema("request_id bigint, provider_id string, run_date string, text_query string, status string")
        return stored.parquet(f"{self.folder}/rejects").drop("batch").distinct()


def stream_directory(
    spark: SparkSession, providers: DataFrame, ratings: DataFrame, run_date: str, source_dir: str, checkpoint_dir: str, table_dir: str,
    landed_source: str = "google_places", max_files_per_trigger: int = 16, buckets: int = 64,
) -> DataFrame:
    """Keep a run's tiered directory current while raw search calls arrive.

    Each micro-batch classifies its calls, keeps each provider's newest rating so far, and writes the directory rows of the buckets
    that it touches. The order of calls, late ones, repeats and restarts change nothing, since only the newest rating counts. Calls of a run that has
    landed already (as ``landed_source``) take the place of its landed ratings. The lists and landed ratings must not change during the
    table's life. Read the result at any time with ``DirectoryStream.directory``, and failed calls with ``DirectoryStream.rejects``.
    """
    tables = DirectoryStream(providers, ratings, run_date, landed_source, table_dir, buckets)
    tables.start()
    calls = _source(spark, source_dir, schemas.SEARCH_RESPONSES, max_files_per_trigger)
    _run_until_caught_up(calls.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(tables.update), spark)
    return tables.directory()
