"""Structured Streaming jobs over the message topic.

Sources are Kafka in production (``kafka_topic_stream``) or a folder of landed topic rows
(``file_topic_stream``); both give the same seven columns. Every job checkpoints offsets
and state under a caller-given folder, writes through an exactly-once file sink or an
idempotent ``foreachBatch``, and can run continuously (``trigger_seconds``) or drain what
is available and stop (``available_now``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendrank.config import COUNTERS, DEFAULT_SCORING, MARKER_CATEGORY, ScoringSettings
from trendrank.operators import replay, reports, scoring
from trendrank.operators.analytics import sliding_sums
from trendrank.sources.messages import ARRIVAL_ORDER, decode, drop_markers, with_collect_ts
from trendrank.sources.tables import TOPIC_SCHEMA, read_if_written
from trendrank.streaming import state_functions as sf

RECORD_KEY = ["topic", "partition", "offset"]

# Ship the state functions with each task instead of requiring this package on executors.
cloudpickle.register_pickle_by_value(sf)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep keyed state in RocksDB (spills to disk, incremental checkpoints) unless the
    session already chose a provider. Must run before a query's first start."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def file_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed topic rows: the parquet file or folder of parquet files at ``path``, read as a
    stream with the topic schema, oldest files first."""
    # Spark streams a single file only by pattern; this one matches nothing but the path.
    path = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, bootstrap: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live topic, from the earliest offset on first start (later starts resume from
    the checkpoint). ``maxOffsetsPerTrigger`` bounds a micro-batch, and so the rows any
    one video can bring to a single task."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, however late its first or a further copy comes.
    State keeps the keys of all records read, in RocksDB on the executors' disks."""
    return stream.dropDuplicates(RECORD_KEY)


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Decoded records, copies included. Decoding is the main cost, and a topic or file may
    have fewer splits than the cluster has cores, so the raw records are spread first."""
    return decode(stream.repartition("partition", "offset"), keep=("partition", "offset", "timestamp"))


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, trigger_seconds: int, name: str) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.queryName(name).start()


def land_message_stream(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """Land every topic record once, all seven columns unchanged, junk included."""
    return _start(distinct_stream(stream), sink, checkpoint, available_now, trigger_seconds, "land_message_stream")


def delta_stream(stream: DataFrame, settings: ScoringSettings = DEFAULT_SCORING) -> DataFrame:
    """Live snapshots with their gains since the video's previous one in arrival order, and
    corrections where that one is read later (:class:`state_functions.CounterGains`)."""
    recs = with_collect_ts(decoded_stream(stream)).filter(scoring.is_live(settings))
    numbers = {c: F.coalesce(c, F.lit(0)) for c in COUNTERS} | {
        "arrived_us": F.unix_micros("timestamp"),
        "collected_us": F.unix_micros("collect_ts"),
        "round_id": F.coalesce("round_id", F.lit(sf.NOTHING)),
    }
    snapshot = F.array(*[numbers.get(n, F.col(n)).cast("bigint") for n in sf.SNAPSHOT_NUMBERS])
    gains = (
        recs.select("bvid", "title", "category", snapshot.alias("snapshot"))
        .groupBy("bvid")
        .transformWithStateInPandas(sf.CounterGains(), outputStructType=sf.GAINS_OUTPUT, outputMode="Append", timeMode="None")
    )
    number = {n: F.col("snapshot")[i] for i, n in enumerate(sf.SNAPSHOT_NUMBERS)}
    return gains.select(
        number["partition"].cast("int").alias("partition"),
        number["offset"].alias("offset"),
        F.timestamp_micros(number["arrived_us"]).alias("timestamp"),
        "bvid",
        "title",
        "category",
        F.nullif(number["round_id"], F.lit(sf.NOTHING)).alias("round_id"),
        F.timestamp_micros(number["collected_us"]).alias("collect_ts"),
        *[F.col("gains")[i].alias(d) for i, d in enumerate(sf.DELTA_NAMES)],
        "measured_from",
        "correction",
    )


def settled_gains(emitted: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """One row per snapshot from the rows that :func:`delta_stream` emitted for it: its gains
    as measured from its nearest predecessor, and its ``attributes``."""
    gains = F.max_by(F.struct(*sf.DELTA_NAMES), "measured_from").alias("gains")
    own = F.first(F.when(~F.col("correction"), F.struct("bvid", *attributes)), ignorenulls=True).alias("own")
    return emitted.groupBy("partition", "offset").agg(own, gains).select("partition", "offset", "own.*", "gains.*")


def stream_deltas(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """Append gains and corrections to ``sink``; :func:`read_deltas` gives the gains that hold."""
    out = delta_stream(stream).select("partition", "offset", "bvid", *sf.DELTA_NAMES, "measured_from", "correction")
    return _start(out, sink, checkpoint, available_now, trigger_seconds, "stream_deltas")


def read_deltas(spark: SparkSession, sink: str) -> DataFrame:
    return settled_gains(spark.read.parquet(sink))


def stream_first_seen(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """Each video's first snapshot in arrival order, emitted once, and again only where an
    earlier arrival is read later; :func:`read_first_seen` gives the first of each video."""
    snaps = drop_markers(decoded_stream(stream), MARKER_CATEGORY).filter(F.col("bvid").isNotNull())
    firsts = snaps.withColumn("arrived_us", F.unix_micros("timestamp")).groupBy("bvid").applyInPandasWithState(
        sf.first_sighting, sf.FIRST_SEEN_OUTPUT, sf.FIRST_SEEN_STATE, "append", "NoTimeout"
    )
    return _start(firsts, sink, checkpoint, available_now, trigger_seconds, "stream_first_seen")


def read_first_seen(spark: SparkSession, sink: str) -> DataFrame:
    row = F.min_by(F.struct("partition", "offset", "round_id", "category"), F.struct(*sf.POSITION)).alias("row")
    return spark.read.parquet(sink).groupBy("bvid").agg(row).select("bvid", "row.*")


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def round_report_writer(out_dir: str, settings: ScoringSettings = DEFAULT_SCORING):
    """A ``foreachBatch`` function that keeps per-round reports current.

    The batch's gains and corrections land under ``gains/round_id=R/batch_id=B`` (a replayed
    batch overwrites its own folders), then every round the batch touched is scored and
    ranked from all of its rows and its report partitions are replaced. A micro-batch is
    bounded by the trigger size, so its rows are grouped by round before writing: one file
    per round and batch.
    """
    gains_path = f"{out_dir}/gains"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        gains = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            if gains.isEmpty():
                return
            _overwrite_partitions(gains.repartition("round_id"), gains_path, ["round_id", "batch_id"])
            touched = gains.select("round_id").distinct()
            history = spark.read.parquet(gains_path).withColumn("round_id", F.col("round_id").cast("bigint"))
            rows = history.join(touched, history["round_id"].eqNullSafe(touched["round_id"]), "left_semi")
            attributes = ["timestamp", "title", "category", "round_id", "collect_ts"]
            rows = scoring.with_scores(settled_gains(rows, attributes), settings)
            board = reports.category_leaderboard(rows).select(*reports.CATEGORY_REPORT_COLUMNS)
            top = reports.top_videos(rows, settings.top_n).select(*reports.TOP_VIDEO_COLUMNS)
            _overwrite_partitions(board.repartition("round_id"), f"{out_dir}/round_category_reports", ["round_id"])
            _overwrite_partitions(top.repartition("round_id"), f"{out_dir}/round_top_videos", ["round_id"])
        finally:
            gains.unpersist()

    return write


def stream_round_reports(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """Score every micro-batch (every round, not only the newest) and keep the per-round
    category leaderboard and top videos current under ``out_dir``."""
    writer = delta_stream(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(round_report_writer(out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.queryName("stream_round_reports").start()


def read_round_reports(spark: SparkSession, out_dir: str, name: str = "round_category_reports") -> DataFrame:
    df = spark.read.parquet(f"{out_dir}/{name}").withColumn("round_id", F.col("round_id").cast("bigint"))
    cols = reports.CATEGORY_REPORT_COLUMNS if name == "round_category_reports" else reports.TOP_VIDEO_COLUMNS
    return df.select(*cols)


def latest_round_writer(out_dir: str, settings: ScoringSettings = DEFAULT_SCORING, trigger_seconds: int = 60):
    """A ``foreachBatch`` function with the scorer's original policy: of each trigger
    interval only the highest round is scored, and only its rows update the last-seen
    counters (:mod:`trendrank.operators.replay`). Micro-batches hold each record once.

    Intervals are fixed by arrival time, so results do not depend on how rows fall into
    micro-batches. The newest interval may go on in the next micro-batch: it is reported,
    its records are held, and it is scored anew with what follows. Every table is
    partitioned by micro-batch, so a repeated one replaces its own rows:
    ``category_reports``, ``top_videos``, ``audit``, ``held``, and ``last_seen``, where each
    writes the counters of its own videos only.
    """

    def before(spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        table = read_if_written(spark, f"{out_dir}/{name}")
        return None if table is None else table.filter(F.col("batch_id") < batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*TOPIC_SCHEMA.names)
        held = before(spark, "held", batch_id)
        if held is not None:
            newest_held = held.agg(F.max("batch_id")).first()[0]
            rows = rows.unionByName(held.filter(F.col("batch_id") == F.lit(newest_held)).drop("batch_id"))
        rows = rows.persist()

        def store(df: DataFrame, name: str) -> None:
            _overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_dir}/{name}", ["batch_id"])

        try:
            start = replay.batch_start(F.col("timestamp"), trigger_seconds)
            newest = rows.agg(F.max(start)).first()[0]
            # Decoding is the main cost, and both the scores and the audit need every record. The
            # stream holds each record once, and held ones are not read again.
            recs = replay.batched_records(rows, trigger_seconds, copies=False).persist()
            processed = replay.processed_rows(recs, trigger_seconds, settings).persist()
            seen = before(spark, "last_seen", batch_id)
            if seen is not None:
                mine = processed.select(F.col("bvid").alias("mine")).distinct()
                seen = seen.join(mine, F.col("bvid").eqNullSafe(F.col("mine")), "left_semi")
                seen = seen.groupBy("bvid").agg(F.max_by(F.struct(*COUNTERS), "batch_id").alias("last")).select("bvid", "last.*")
            scored = replay.scored_batches(processed, trigger_seconds, settings, baseline=seen, stage=False).persist()
            board = reports.category_leaderboard(scored, group=replay.BATCH)
            store(board.select("batch_start", *reports.CATEGORY_REPORT_COLUMNS), "category_reports")
            top = reports.top_videos(scored, settings.top_n, group=replay.BATCH, nulls_first=True)
            store(top.select("batch_start", *reports.TOP_VIDEO_COLUMNS), "top_videos")
            store(replay.batch_audit(rows, trigger_seconds, settings, recs, copies=False), "audit")
            closed = processed.filter(F.col("batch_start") < F.lit(newest))
            last = F.max_by(F.struct(*[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTERS]), F.struct(*ARRIVAL_ORDER)).alias("last")
            store(closed.groupBy("bvid").agg(last).select("bvid", "last.*"), "last_seen")
            store(rows.filter(start == F.lit(newest)), "held")
            scored.unpersist()
            processed.unpersist()
            recs.unpersist()
        finally:
            rows.unpersist()

    return write


def read_trigger_reports(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """``category_reports``, ``top_videos`` or ``audit`` of every trigger interval, each as
    the last micro-batch with records of it left it."""
    rows = spark.read.parquet(f"{out_dir}/{name}")
    newest = rows.groupBy("batch_start").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["batch_start", "batch_id"], "left_semi").drop("batch_id")


def stream_latest_round_reports(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, trigger_seconds: int = 60
) -> StreamingQuery:
    """The scorer's original policy: see :func:`latest_round_writer`."""
    sink = latest_round_writer(out_dir, trigger_seconds=trigger_seconds)
    writer = distinct_stream(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.queryName("stream_latest_round_reports").start()


def windowed_slots_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    slide: str = "5 minutes",
    watermark: str = "25 hours",
    available_now: bool = True,
    trigger_seconds: int = 60,
    settings: ScoringSettings = DEFAULT_SCORING,
) -> StreamingQuery:
    """Per category and ``slide``-wide slot of collection time: rows and summed trend
    score, finalised once the ``watermark`` passes the slot. A 24-hour window sliding by
    the slot width is then a range sum over 288 consecutive slots
    (:func:`sliding_from_slots`), so state holds one entry per category and slot rather
    than one per category and overlapping window. A finished slot takes no corrections, so
    gains count as measured when first read."""
    gains = delta_stream(stream, settings).filter(~F.col("correction"))
    scored = scoring.with_scores(gains, settings)
    # No snapshot is collected after it arrived: one dated ahead would close all slots before it.
    scored = scored.withColumn("collect_ts", F.least("collect_ts", "timestamp"))
    slots = (
        scored.withWatermark("collect_ts", watermark)
        .groupBy(F.window("collect_ts", slide).alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("base_score").alias("s"))
        .select(F.col("w.start").alias("slot_start"), "category", "n", "s")
    )
    return _start(slots, sink, checkpoint, available_now, trigger_seconds, "windowed_slots")


def sliding_from_slots(slots: DataFrame, size_seconds: int = 86_400, slide_seconds: int = 300) -> DataFrame:
    """Finished sliding windows from the slots written by :func:`windowed_slots_stream`: those
    that end no later than the newest finalised slot, as later slots may still add to others."""
    slide_us = slide_seconds * 1_000_000
    indexed = slots.select(
        "category", F.floor(F.unix_micros(F.col("slot_start")) / F.lit(slide_us)).alias("slot"), "n", "s"
    )
    newest = indexed.agg(F.max("slot")).first()[0]
    end_us = F.lit(((newest if newest is not None else 0) + 1) * slide_us)
    return sliding_sums(indexed, size_seconds, slide_seconds).filter(F.unix_micros("window_end") <= end_us)


def publish_to_kafka(messages: DataFrame, bootstrap: str, topic: str, key: str | None = "bvid") -> None:
    """Append encoded messages (a ``value`` column of UTF-8 JSON) to a Kafka topic, keyed
    by video id so each video's messages stay in one partition and offsets keep their
    order. ``key=None`` publishes unkeyed messages."""
    out = messages.select(
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
