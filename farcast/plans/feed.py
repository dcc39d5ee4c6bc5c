"""Late observation files: validation, quarantine and merging corrections into readings.

The merged readings table holds one value per (stn_id, rec_date, element). It starts from
the first usable reading of each key and takes feed corrections: a valid feed line beats
a reading, and among feed lines the latest arrival wins (then the greater file name, then
the greater line number). That rule is commutative, so applying files in any grouping, in
any order, or twice gives the same table; batch and streaming ingestion share it.

Storage is plain Parquet. The merged table is partitioned by rec_date and the line table by
arrival day; an upsert rewrites only the partitions a batch touches, through a staging
folder, so the partitions being replaced are never read while they are written. Each table
has one staging folder, used again by every batch, so a store's files don't grow in number
with the batches it has taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcast import tables
from farcast.operators.first import first_reading
from farcast.operators.joins import join_dimension
from farcast.plans.analytics import utc_date
from farcast.settings import DEFAULT_SETTINGS, ReportSettings
from farcast.sources import sinks
from farcast.sources.feed import classify_feed_rows, scan_observations, unique_lines
from farcast.workspace import new_run_dir

KEY = ("stn_id", "rec_date", "element")
MERGED_COLUMNS = ("stn_id", "rec_date", "element", "value", "source", "arrived_at")
MERGED_SCHEMA = (
    "stn_id string, element string, value double, source string, arrived_at timestamp, "
    "file_name string, line_no bigint, rec_date string, stn_bucket int"
)
MERGED_PARTITIONS = ("rec_date", "stn_bucket")

# Session setting that fixes the number of station buckets of a new merged store.
STATION_BUCKETS_CONF = "farcast.feed.stationBuckets"
# Readings rows per (day, bucket) partition that the automatic bucket count aims at.
ROWS_PER_MERGED_PARTITION = 5_000_000
PARTITIONS = {"merged": MERGED_PARTITIONS, "lines": ("arrival_day",)}
LINE_SCHEMA = (
    "file_name string, line_no bigint, arrived_at timestamp, stn_id string, element string, "
    "value double, reason string, rec_date string, arrival_day date"
)
LINE_COLUMNS = [c.split()[0] for c in LINE_SCHEMA.split(", ")]
LINE_KEY = ["file_name", "line_no"]
# Reason of lines whose file was taken back, and source of keys that nothing else reports.
WITHDRAWN = "withdrawn"


def classified_lines(feed: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Feed lines once each, with trimmed fields, numeric value, reason and arrival day."""
    rows = classify_feed_rows(unique_lines(scan_observations(feed)), settings)
    return rows.withColumn("arrival_day", utc_date(F.col("arrived_at"))).select(*LINE_COLUMNS)


def _rank(source_is_feed):
    return F.struct(
        source_is_feed.alias("is_feed"), F.col("arrived_at"), F.col("file_name"), F.col("line_no")
    )


def merge_winners(rows: DataFrame) -> DataFrame:
    """One row per key: the highest-ranked of the candidate rows (see module docstring)."""
    ranked = rows.withColumn("rank", _rank((F.col("source") == "feed").cast("int")))
    best = ranked.groupBy(*KEY).agg(
        F.max(F.struct("rank", "value", "source", "arrived_at", "file_name", "line_no")).alias("w")
    )
    return best.select(
        *KEY, "w.value", "w.source", "w.arrived_at", "w.file_name", "w.line_no"
    )


def feed_candidates(lines: DataFrame) -> DataFrame:
    """Valid feed lines as merge candidates."""
    return lines.where(F.col("reason").isNull()).select(
        *KEY, "value", F.lit("feed").alias("source"), "arrived_at", "file_name", "line_no"
    )


def corrected(first: DataFrame, lines: DataFrame) -> DataFrame:
    """First readings (first_reading) with the corrections of valid feed lines.

    The lines are reduced to one per key before they meet the readings, which are already
    partitioned by the key then and aren't moved or sorted again. -999 is kept as a value.
    """
    brought = F.struct("value", "source", "arrived_at", "file_name", "line_no").alias("w")
    winners = merge_winners(feed_candidates(lines)).select(*KEY, brought)
    return first.select(*KEY, "value").join(winners, list(KEY), "full_outer").select(
        *KEY, F.coalesce("w.value", "value").alias("value"), F.coalesce("w.source", F.lit("readings")).alias("source"),
        "w.arrived_at", "w.file_name", "w.line_no",
    )


def with_station_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Add stn_bucket, a hash of the station id modulo the store's bucket count."""
    return rows.withColumn("stn_bucket", F.pmod(F.xxhash64("stn_id"), F.lit(buckets)).cast("int"))


def merged_readings(readings: DataFrame, feed: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The merged table as one lazy plan (no storage): readings plus every valid feed line."""
    return corrected(first_reading(readings, settings), classified_lines(feed, settings))


def readings_mark(readings: DataFrame) -> str:
    """Row count and checksum of the readings, to notice that they changed."""
    content = F.bit_xor(F.xxhash64("seq", "stn_id", "rec_date", "element", "value"))
    return "{}:{}".format(*readings.agg(F.count(F.lit(1)), content).first())


class FeedStore:
    """The tables of a feed ingestion below one folder.

    merged/   merged readings, partitioned by rec_date and station bucket
    layout/   the number of station buckets and the mark of the readings that merged/ started
              from; written last, so merged/ is whole once it exists
    lines/    every delivered line once, classified, partitioned by arrival_day; the invalid
              ones among them, with file name, line number and reason, are the quarantine
    staging/  the partitions being rebuilt, one folder for each table
    open/     for each step that replaces data, what it has begun and not finished
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        found = sinks.read_parquet_if_exists(self.spark, self.path(name))
        if found is None or schema is None:
            return found
        return self.spark.read.schema(schema).parquet(self.path(name))

    def layout(self) -> tuple[int, str | None]:
        """Station buckets of the merged table and the mark of its readings (1, None before)."""
        layout = self.read("layout")
        return (1, None) if layout is None else tuple(layout.select("station_buckets", "mark").first())

    def _create_merged(self, readings: DataFrame, lines: DataFrame, settings: ReportSettings) -> None:
        """Write the whole merged table, choosing and recording its station buckets.

        A feed batch touches few stations on many days (late lines reach back months), so
        partitions by day alone would make every batch rewrite most of the store. Each day
        is also split into station buckets, as many as keep a partition near
        ROWS_PER_MERGED_PARTITION readings rows, so an upsert rewrites only the (day,
        bucket) partitions its lines reach. Small stores keep one bucket per day.
        """
        mark = readings_mark(readings)
        per_day = int(mark.split(":")[0]) / 366.0
        buckets = int(self.spark.conf.get(STATION_BUCKETS_CONF, None) or max(1, -(-per_day // ROWS_PER_MERGED_PARTITION)))
        rows = with_station_bucket(corrected(first_reading(readings, settings), lines), buckets)
        sinks.replace_table(rows, self.path("merged"), *MERGED_PARTITIONS)
        layout = self.spark.createDataFrame([(buckets, mark)], "station_buckets int, mark string")
        sinks.replace_table(layout, self.path("layout"))

    def _note(self, step: str, begun: str | None) -> None:
        sinks.replace_table(self.spark.createDataFrame([(begun,)], "begun string"), self.path(f"open/{step}"))

    def _noted(self, step: str) -> str | None:
        note = self.read(f"open/{step}")
        return None if note is None or note.isEmpty() else note.first()["begun"]

    def _swap(self, name: str) -> None:
        staged = self.spark.read.parquet(self.path(f"staging/{name}"))
        sinks.replace_partitions(staged, self.path(name), *PARTITIONS[name])
        self._note(name, None)

    def finish_swaps(self) -> None:
        """Repeat replacements that an earlier run began and didn't finish, from their staged
        copies: the partitions they were replacing may be gone."""
        for name in PARTITIONS:
            if self._noted(name):
                self._swap(name)

    def _upsert(self, name: str, schema: str, new: DataFrame, combine) -> None:
        """Rebuild the partitions that new rows touch from their old rows and the new ones.

        The semi-join on partition columns lets Spark read only the touched partitions of the
        old table. The swap is noted once its staged copy is complete.
        """
        parts = list(PARTITIONS[name])
        old = self.read(name, schema)
        old = self.spark.createDataFrame([], schema) if old is None else old.join(new.select(*parts).distinct(), parts, "left_semi")
        sinks.replace_table(combine(old, new), self.path(f"staging/{name}"))
        self._note(name, "swap")
        self._swap(name)

    def record_lines(self, lines: DataFrame) -> None:
        """Keep classified lines once each; a line that comes again takes its old place."""
        self.finish_swaps()
        self._upsert("lines", LINE_SCHEMA, lines, lambda old, new: old.join(new, LINE_KEY, "left_anti").unionByName(new))

    def _merge(self, rows: DataFrame) -> None:
        """Let rows with all columns of a merge candidate compete with the merged ones."""
        buckets, _ = self.layout()

        def combine(old, new):
            return with_station_bucket(merge_winners(old.unionByName(new)), buckets)

        self._upsert("merged", MERGED_SCHEMA, with_station_bucket(rows, buckets), combine)

    def apply(self, lines: DataFrame, readings: DataFrame | None = None, settings: ReportSettings = DEFAULT_SETTINGS,
              follow_readings: bool = False) -> None:
        """Apply classified lines: merge valid ones, then record all.

        A missing merged table is written once, from the readings and all lines together.
        follow_readings does so too if the readings aren't those that the table started from.
        Lines are recorded last, so those of a run that stopped are applied again, which
        changes nothing.
        """
        self.finish_swaps()
        sinks.replace_table(lines, self.path("staging/batch"))
        batch = self.spark.read.schema(LINE_SCHEMA).parquet(self.path("staging/batch"))
        _, mark = self.layout()
        if readings is not None and (mark is None or follow_readings and mark != readings_mark(readings)):
            known = self.read("lines", LINE_SCHEMA)
            self._create_merged(readings, batch if known is None else known.unionByName(batch), settings)
        else:
            self._merge(feed_candidates(batch))
        self.record_lines(batch)

    def current_lines(self) -> DataFrame | None:
        """All lines but those of files that were taken back."""
        lines = self.read("lines", LINE_SCHEMA)
        return None if lines is None else lines.where(~F.col("reason").eqNullSafe(WITHDRAWN))

    def merged(self) -> DataFrame:
        rows = self.spark.read.schema(MERGED_SCHEMA).parquet(self.path("merged"))
        return rows.where(F.col("source") != WITHDRAWN).select(*MERGED_COLUMNS)

    def quarantine(self) -> DataFrame:
        lines = self.current_lines()
        lines = self.spark.createDataFrame([], LINE_SCHEMA) if lines is None else lines
        return lines.where("reason is not null").select("file_name", "line_no", "reason")

    def withdraw(self, file_name: str, readings: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
        """Take a delivered file back and list the merged readings that changed.

        Readings whose value came from the file return to what the other lines and the first
        readings say; those that nothing else reports leave the table, as do the file's lines
        the quarantine. The list is written before anything changes, and the file's lines are
        marked last: a run that stopped in between is taken up again with the same list.
        """
        self.finish_swaps()
        lines = self.current_lines()
        if self._noted("withdrawal") != file_name:
            merged = self.spark.read.schema(MERGED_SCHEMA).parquet(self.path("merged"))
            taken = merged.where((F.col("source") == "feed") & (F.col("file_name") == file_name)).select(*KEY, "value", "arrived_at")
            others = lines.where(F.col("file_name") != file_name).join(taken.select(*KEY), list(KEY), "left_semi")
            first = first_reading(join_dimension(readings, taken.select(*KEY), list(KEY), "left_semi"), settings)
            left = corrected(first, others).select(*KEY, *(F.col(c).alias(f"restored_{c}") for c in ("value", "source", "arrived_at", "file_name", "line_no")))
            sinks.replace_table(taken.join(left, list(KEY), "left"), self.path("withdrawal"))
            self._note("withdrawal", file_name)
        changes = self.spark.read.parquet(self.path("withdrawal"))
        restored = changes.select(
            *KEY, F.col("restored_value").alias("value"), F.coalesce("restored_source", F.lit(WITHDRAWN)).alias("source"),
            *(F.col(f"restored_{c}").alias(c) for c in ("arrived_at", "file_name", "line_no")),
        )
        buckets, _ = self.layout()

        def put_back(old, new):
            return old.join(new, list(KEY), "left_anti").unionByName(new)

        self._upsert("merged", MERGED_SCHEMA, with_station_bucket(restored, buckets), put_back)
        self.record_lines(lines.where(F.col("file_name") == file_name).withColumn("reason", F.lit(WITHDRAWN)))
        self._note("withdrawal", None)
        same = (F.col("restored_source") == "feed") & (F.col("value") == F.col("restored_value")) & (F.col("arrived_at") == F.col("restored_arrived_at"))
        return changes.where(~F.coalesce(same, F.lit(False))).select(*KEY, "value", "restored_value", "restored_source", "restored_arrived_at")


def ingest_feed(
    spark: SparkSession,
    readings: DataFrame,
    feed: DataFrame,
    root: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> FeedStore:
    """Apply every feed line not applied yet to the store at root.

    Lines are known by file name and line number, so a file that first came in part is
    completed, and a rerun after a stop applies each line once. If the readings changed since
    the store began, its merged table is built anew from them and all lines.
    """
    store = FeedStore(spark, root)
    store.finish_swaps()
    known, lines = store.current_lines(), classified_lines(feed, settings)
    pending = lines if known is None else lines.join(known.select(*LINE_KEY), LINE_KEY, "left_anti").select(*LINE_COLUMNS)
    store.apply(pending, readings, settings, follow_readings=True)
    return store


def run_ingest_reading_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the delivered lines, quarantine bad ones and merge corrections; return merged."""
    root = out_dir or new_run_dir(spark, "feed-ingest")
    store = ingest_feed(
        spark, tables.readings(spark, data_dir), tables.reading_feed(spark, data_dir), root, settings
    )
    return store.merged()


def feed_corrections(readings: DataFrame, feed: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keys whose merged value differs from the first reading, with the correcting file.

    An audit of what late files changed: the merged winner of a key is a feed line, the
    readings hold a first usable value for the key, and the two values differ. Keys that
    only the feed reports are additions, not corrections, and are left out.
    """
    winners = merge_winners(feed_candidates(classified_lines(feed, settings)))
    first = first_reading(readings, settings).select(*KEY, F.col("value").alias("first_value"))
    return first.join(winners, list(KEY)).where("value != first_value").select(
        *KEY, "first_value", F.col("value").alias("merged_value"), "file_name", "line_no", "arrived_at"
    )


def run_feed_corrections(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return feed_corrections(tables.readings(spark, data_dir), tables.reading_feed(spark, data_dir), settings)


def run_withdraw_feed_file(
    spark: SparkSession, data_dir: str, file_name: str | None = None, out_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the feed, take one delivered file back and list the readings that changed.

    Without a name it is the file that arrived last (ties: the greater name).
    """
    readings, delivered = tables.readings(spark, data_dir), tables.reading_feed(spark, data_dir)
    store = ingest_feed(spark, readings, delivered, out_dir or new_run_dir(spark, "withdraw-file"), settings)
    if file_name is None:
        latest = delivered.groupBy("arrived_at").agg(F.max("file_name").alias("file_name")).orderBy(F.desc("arrived_at")).first()
        file_name = latest["file_name"] if latest else ""
    return store.withdraw(file_name, readings, settings)


def lateness_daily(lines: DataFrame) -> DataFrame:
    """Per UTC arrival day: lines, invalid lines, late valid lines and the largest lag."""
    lag = F.datediff(F.col("arrival_day"), F.to_date(F.col("rec_date"), "yyyyMMdd"))
    valid = F.col("reason").isNull()
    return lines.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~valid, 1)).alias("invalid"),
        F.count(F.when(valid & (lag > 7), 1)).alias("late"),
        F.max(F.when(valid, lag)).cast("int").alias("max_lag_days"),
    )


def run_report_run_comparison(
    spark: SparkSession, data_dir: str, report_date=None, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Places whose report line differs between the readings and the merged readings."""
    from farcast.operators.pivot import fold_to_places, merged_station_first
    from farcast.plans import report as rp
    from farcast.settings import DEFAULT_REPORT_DATE

    date = rp.as_date(report_date or DEFAULT_REPORT_DATE)
    inputs = rp.load_inputs(spark, data_dir)
    run_a = rp.report_lines(rp.daily_report(inputs, date, settings), settings)
    merged = merged_readings(inputs.readings, tables.reading_feed(spark, data_dir), settings)
    day_key = f"{settings.baseline_year:04d}{date.month:02d}{date.day:02d}"
    values = fold_to_places(
        merged_station_first(merged.where(F.col("rec_date") == day_key), settings), inputs.matches, settings
    )
    grid = inputs.places.select("place", F.lit(date).alias("report_date"), "latitude", "longitude", "elevation")
    frame_b = rp.derive_report(rp.grid_values(grid, values, settings), settings)
    run_b = rp.report_lines(rp.report_rows(frame_b), settings)
    joined = run_a.withColumnRenamed("line", "line_a").join(
        run_b.withColumnRenamed("line", "line_b"), "place", "full_outer"
    )
    change = (
        F.when(F.col("line_a").isNull(), F.lit("added"))
        .when(F.col("line_b").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return joined.where(~F.col("line_a").eqNullSafe(F.col("line_b"))).select(
        "place", change.alias("change"), "line_a", "line_b"
    )
