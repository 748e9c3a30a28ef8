"""Batch refresh of the property store: records ledger, properties, price history, load log.

Layout under the store folder (all Parquet)::

    records/batch_id=N      records first loaded by load N (the ledger)
    properties/batch_id=N   what load N adds to the state of its listings
    changes/batch_id=N      price changes of those listings, from `starts` on
    starts/batch_id=N       per listing, its earliest new priced record in load N
    log/batch_id=N          one row describing load N
    compacted/batch_id=N    the four tables above as they stand after load N, in few files
    compactions/batch_id=N  written when compaction N is complete

All but the logs are cut into buckets by listing key (``bucket=K`` below ``batch_id=N``). A
load reads only the buckets of its own records, and writes only what it changes;
:func:`properties` and :func:`history` put the loads together when they are read. Load N
reads the loads before N and overwrites only its own folders. Rerunning a load that stopped
midway, or loading the same records again, therefore gives the same tables; a record id
already in the ledger is skipped. A load refuses to run while the one before it is
unfinished, since the store would lack records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.records import CURRENT_COLUMNS, LISTING_KEY, clean_records, price_changes
from estatelens.sources.tables import SCHEMAS
from estatelens.streaming.common import read_batches, write_batch
from estatelens.streaming.jobs import STATE_DDL, merge_states, partial_state

RECORDS_DDL = SCHEMAS["listing_records"]
LEDGER_DDL = RECORDS_DDL.replace("batch_id", "export_batch")  # batch_id is the load here
CHANGES_DDL = "source string, external_id string, record_id bigint, changed_at timestamp_ntz, " \
              "old_price double, new_price double, change double"
STARTS_DDL = "source string, external_id string, start struct<scraped_date: timestamp_ntz, record_id: bigint>"
LOG_DDL = "n_input bigint, n_new bigint, n_listings bigint, n_changes bigint, max_ingested_at timestamp_ntz, " \
          "n_without_price bigint, n_without_city bigint, n_buckets int"
TABLES = {"records": LEDGER_DDL, "properties": STATE_DDL, "changes": CHANGES_DDL, "starts": STARTS_DDL}


def _write(df: DataFrame, folder: str, n_buckets: int, **metrics: Column) -> dict:
    """Write rows in a file per bucket, replacing an earlier attempt; ``metrics`` are taken from the rows as they are written."""
    bucket = F.pmod(F.xxhash64(*LISTING_KEY), F.lit(n_buckets)).cast("int")
    observed = Observation()
    rows = df.withColumn("bucket", bucket).repartition("bucket").observe(
        observed, F.count(F.lit(1)).alias("n"), *(metric.alias(name) for name, metric in metrics.items())
    )
    rows.write.mode("overwrite").partitionBy("bucket").parquet(folder)
    return {"n": 0} | observed.get  # a plan found to be empty observes nothing


def read_store(spark: SparkSession, store: str, table: str, before: int, buckets: list[int] | None = None) -> DataFrame:
    """A table's rows from all loads before ``before``, with their ``batch_id``: the latest compaction and the loads after it."""
    done = read_batches(spark, f"{store}/compactions", "n_buckets int", before=before).agg(F.max("batch_id")).first()[0] or 0
    ddl = f"{TABLES[table]}, bucket int"
    rows = read_batches(spark, f"{store}/{table}", ddl, before=before).where(F.col("batch_id") > done)
    if done:
        compacted = spark.read.schema(ddl).parquet(f"{store}/compacted/batch_id={done}/{table}")
        rows = compacted.withColumn("batch_id", F.lit(done).cast("bigint")).unionByName(rows)
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return rows.drop("bucket")


def load_records(spark: SparkSession, store: str, records: DataFrame, seq: int, n_buckets: int = 16) -> DataFrame:
    """Apply load ``seq`` (1, 2, ...) of ``records`` to the store; returns its log row.

    The first load fixes the number of buckets. Raises a RuntimeError if load ``seq - 1`` has no log row yet
    (repeat it first), or if load ``seq`` is already part of a compaction.
    """
    log = load_log(spark, store)
    if seq > 1:
        last = log.where(F.col("batch_id") == seq - 1).first()
        if last is None:
            raise RuntimeError(f"load {seq - 1} is not finished; repeat it before load {seq}")
        n_buckets = last["n_buckets"]
    if not read_batches(spark, f"{store}/compactions", "n_buckets int").where(F.col("batch_id") >= seq).isEmpty():
        raise RuntimeError(f"load {seq} is compacted and cannot be repeated")

    def loaded(table: str) -> DataFrame:
        return spark.read.schema(f"{TABLES[table]}, bucket int").parquet(f"{store}/{table}/batch_id={seq}").drop("bucket")

    columns = [c.split(" ")[0] for c in RECORDS_DDL.split(", ")]
    arrived = records.select(*columns).dropDuplicates(["record_id"])
    bucket = F.pmod(F.xxhash64(*LISTING_KEY), F.lit(n_buckets)).cast("int")
    arrivals = dict(records.groupBy(bucket).count().collect())  # at most n_buckets numbers
    touched = list(arrivals)
    known = read_store(spark, store, "records", seq, touched).select("record_id")
    new = arrived.join(known, "record_id", "left_anti").withColumnRenamed("batch_id", "export_batch")
    missing = {f"n_without_{c}": F.count_if(F.col(c).isNull()) for c in ("price", "city")}
    added = _write(new, f"{store}/records/batch_id={seq}", n_buckets, max_ingested_at=F.max("ingested_at"), **missing)
    clean = clean_records(loaded("records"))
    listings = _write(partial_state(clean), f"{store}/properties/batch_id={seq}", n_buckets)

    # A late record can fall between earlier ones. A listing's changes from its earliest new priced
    # record on are computed again, from the ledger's records since then and the one priced before.
    order = ["scraped_date", "record_id"]
    starts = clean.where(F.col("price").isNotNull()).groupBy(*LISTING_KEY).agg(F.min(F.struct(*order)).alias("start"))
    _write(starts, f"{store}/starts/batch_id={seq}", n_buckets)
    priced = clean_records(read_store(spark, store, "records", seq + 1, touched)).where(F.col("price").isNotNull()).select(
        *LISTING_KEY, *order, "price", "batch_id").join(loaded("starts"), LISTING_KEY)
    earlier = F.struct(*order) < F.col("start")
    anchors = priced.where(earlier & (F.col("batch_id") < seq)).groupBy(*LISTING_KEY).agg(
        F.max_by(F.struct(*order, "price"), F.struct(*order)).alias("_a")
    ).select(*LISTING_KEY, "_a.*")
    again = price_changes(priced.where(~earlier).drop("start", "batch_id").unionByName(anchors), dealt_once=True)
    changes = _write(again, f"{store}/changes/batch_id={seq}", n_buckets)

    row = (sum(arrivals.values()), added["n"], listings["n"], changes["n"], added.get("max_ingested_at"),
           added.get("n_without_price", 0), added.get("n_without_city", 0), n_buckets)
    write_batch(spark.createDataFrame([row], LOG_DDL), f"{store}/log", seq)
    return load_log(spark, store).where(F.col("batch_id") == seq).drop("batch_id")


def compact(spark: SparkSession, store: str, seq: int) -> None:
    """Put loads 1 to ``seq`` together in one file per table and bucket, for all later reads.

    The loads' own files stay; they are only needed to read the store as it stood before ``seq``.
    """
    last = load_log(spark, store).where(F.col("batch_id") == seq).first()
    if last is None:
        raise RuntimeError(f"load {seq} is not finished")
    rows = {
        "records": read_store(spark, store, "records", seq + 1).drop("batch_id"),
        "properties": merge_states(read_store(spark, store, "properties", seq + 1)),
        "changes": history(spark, store, seq),
        "starts": read_store(spark, store, "starts", 1).drop("batch_id"),  # none: nothing is left to replace
    }
    for table, df in rows.items():
        _write(df, f"{store}/compacted/batch_id={seq}/{table}", last["n_buckets"])
    write_batch(spark.createDataFrame([(last["n_buckets"],)], "n_buckets int"), f"{store}/compactions", seq)


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per finished load (``batch_id``), with its counts and how many new records lack a price or a city."""
    return read_batches(spark, f"{store}/log", LOG_DDL)


def properties(spark: SparkSession, store: str, seq: int) -> DataFrame:
    """The current listings after load ``seq``."""
    return merge_states(read_store(spark, store, "properties", seq + 1)).select(*CURRENT_COLUMNS)


def history(spark: SparkSession, store: str, seq: int) -> DataFrame:
    """The price changes after load ``seq``: each load's, up to where a later load computed them again."""
    changes = read_store(spark, store, "changes", seq + 1)
    starts = read_store(spark, store, "starts", seq + 1).groupBy(*LISTING_KEY).agg(
        F.collect_list(F.struct("batch_id", "start")).alias("_starts")  # one per load
    )
    place = F.struct(F.col("changed_at").alias("scraped_date"), "record_id")
    replaced = F.exists("_starts", lambda s: (s["batch_id"] > F.col("batch_id")) & (s["start"] <= place))
    kept = changes.join(starts, LISTING_KEY, "left").where(~F.coalesce(replaced, F.lit(False)))
    return kept.drop("_starts", "batch_id")


def arrival_cuts(records: DataFrame, n_loads: int) -> list:
    """Approximate ingested_at quantiles that split records into ``n_loads`` successive loads."""
    us = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    qs = [i / n_loads for i in range(1, n_loads)]
    return list(records.select(F.percentile_approx(us, qs, 10000).alias("q")).first()["q"]) if qs else []


def in_arrival_order(records: DataFrame, n_loads: int) -> list[DataFrame]:
    """``records`` in ``n_loads`` successive slices by arrival time."""
    us = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    edges = [None, *arrival_cuts(records, n_loads), None]
    return [
        records.where((F.lit(a is None) | (us > F.lit(a))) & (F.lit(b is None) | (us <= F.lit(b)))) for a, b in zip(edges, edges[1:])
    ]


def refresh_in_loads(spark: SparkSession, store: str, records: DataFrame, n_loads: int = 3) -> DataFrame:
    """Load ``records`` in ``n_loads`` successive slices by arrival time; returns final properties."""
    for seq, part in enumerate(in_arrival_order(records, n_loads), 1):
        load_records(spark, store, part, seq)
    return properties(spark, store, n_loads)
