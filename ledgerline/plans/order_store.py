"""An order store that grows with each ingest instead of being rebuilt from the whole feed.

Each ingest merges one batch of landed rows into the store and writes only what
the batch changes, in a folder of its own:

- ``ingests/ingest=<n>/attempt=<id>/fate=<fate>``: every landed row with what became of it;
- ``base/ingest=<n>/attempt=<id>/part=<id prefix>``: all orders as of ingest ``n``, written now and then;
- ``manifest``: one row for each finished ingest or base, with its folder, sources and counts.

Writing its manifest row finishes an ingest.  What a stopped attempt leaves behind
is never read, and its batch is ingested again.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from ledgerline import schemas
from ledgerline.functions.keys import order_key
from ledgerline.operators import orders as order_ops
from ledgerline.operators.joins import broadcast_checked
from ledgerline.plans.context import RunFolder, Tables
from ledgerline.schemas import ORDER_COLUMNS
from ledgerline.session import join_path, path_exists
from ledgerline.sources.literal import literal_rows

_COUNTS = ("n_read", "n_invalid", "n_added", "n_repeated", "n_replaced")
MANIFEST = StructType([
    StructField("number", IntegerType()), StructField("is_base", BooleanType()), StructField("folder", StringType()),
    StructField("sources", ArrayType(StringType())), *[StructField(name, LongType()) for name in _COUNTS]])
_PLACE = [StructField("ingest", IntegerType()), StructField("attempt", StringType())]
LANDED = StructType([*schemas.ORDER_FEED.fields, StructField("violations", ArrayType(StringType())), *_PLACE,
                     StructField("fate", StringType())])
BASE = StructType([*schemas.ORDERS.fields, *_PLACE, StructField("part", StringType())])


class OrderStore:
    """The order store in the folder ``path``.

    After ``base_after`` ingests a new base is written, so that reads never open
    more ingests than that.  A base is split by the first ``prefix_digits`` digits
    of the order id, and looking up a few ids opens only their parts: use more
    digits for a larger store.
    """

    def __init__(self, spark: SparkSession, path: str, base_after: int = 32, prefix_digits: int = 1):
        self.spark, self.path = spark, path
        self.base_after, self.prefix_digits = base_after, prefix_digits
        self._manifest = join_path(path, "manifest")
        self.entries = []
        if path_exists(spark, self._manifest):
            self.entries = sorted(spark.read.schema(MANIFEST).parquet(self._manifest).collect(),
                                  key=lambda e: (e["number"], e["is_base"]))
        self.sources = {source for entry in self.entries for source in entry["sources"]}

    # ---------------------------------------------------------------- reading

    def _live(self):
        """The newest base, if there is one, and the ingests after it."""
        at = max((i for i, e in enumerate(self.entries) if e["is_base"]), default=-1)
        return (self.entries[at] if at >= 0 else None), self.entries[at + 1:]

    def _landed(self, entries) -> DataFrame:
        if not entries:
            return literal_rows(self.spark, LANDED, [])
        root = join_path(self.path, "ingests")
        return self.spark.read.schema(LANDED).option("basePath", root).parquet(*[e["folder"] for e in entries])

    def orders(self, ids: DataFrame | None = None) -> DataFrame:
        """The stored orders, one row per order id; with ``ids`` (order_id) only theirs.

        ``ids`` should be marked for broadcast if they are few.
        """
        base, later = self._live()
        prefix = F.substring("order_id", 1, self.prefix_digits)
        rows = self._landed(later).filter(F.col("fate").isin(*order_ops.STORED_FATES)).select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.ORDERS.fields], "ingest")
        if ids is not None:
            rows = rows.join(ids, "order_id", "left_semi")
        if base is not None:
            old = self.spark.read.schema(BASE).option("basePath", join_path(self.path, "base")).parquet(base["folder"])
            if ids is not None:
                # The join on the folder's prefix lets Spark leave out the parts without any of the ids.
                old = old.join(ids.withColumn("part", prefix), ["part", "order_id"], "left_semi")
            rows = old.select(*ORDER_COLUMNS, "ingest").unionByName(rows)
        if n_replaced := sum(e["n_replaced"] for e in later):
            replaced = (self._landed(later).filter(F.col("fate") == "replacing").groupBy("order_id")
                        .agg(F.max("ingest").alias("_since")))
            rows = (rows.join(broadcast_checked(replaced, known_rows=n_replaced), "order_id", "left")
                    .filter(F.col("_since").isNull() | (F.col("ingest") >= F.col("_since"))))
        return rows.select(*ORDER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Every landed row left out of the store, and stored rows that a better one replaced, with the reason."""
        return (self._landed([e for e in self.entries if not e["is_base"]])
                .filter(~F.col("fate").isin(*order_ops.STORED_FATES))
                .select(*ORDER_COLUMNS, "violations", F.col("fate").alias("reason"), "ingest"))

    # ---------------------------------------------------------------- writing

    def _finish(self, *entry) -> None:
        literal_rows(self.spark, MANIFEST, [entry]).write.mode("append").parquet(self._manifest)
        self.entries.append(dict(zip(MANIFEST.fieldNames(), entry)))
        self.sources.update(entry[3])

    def _folder(self, kind: str, number: int) -> str:
        return join_path(self.path, kind, f"ingest={number}", f"attempt={uuid.uuid4().hex}")

    def ingest(self, landed: DataFrame, sources: list[str]) -> bool:
        """Merge a batch of landed rows, named by its ``sources``; FALSE if they were all ingested before.

        ``landed`` must be read from files, whose rows tell exact copies apart.
        """
        if sources and self.sources.issuperset(sources):
            return False
        number = self.entries[-1]["number"] + 1 if self.entries else 1
        landed = landed.select(*ORDER_COLUMNS, F.struct("_metadata.file_path", "_metadata.row_index").alias("_row_id"))
        n_read = landed.count()
        ids = landed.select(order_key(F.col("order_id")).alias("order_id"))
        # The merge reads the stored rows twice; kept, they are looked up in the store once.
        held = self.orders(broadcast_checked(ids, known_rows=n_read)).persist()
        fate, seen = F.col("fate"), Observation(f"ingest_{number}")
        folder = self._folder("ingests", number)
        try:
            (order_ops.merge_landed(landed, held)
             .observe(seen, *[F.count(F.when(fate == name, 1)).alias(name) for name in ("rule_violation", *order_ops.STORED_FATES)])
             .write.partitionBy("fate").parquet(folder))
        finally:
            held.unpersist()
        n = seen.get
        self._finish(number, False, folder, sources, n_read, n["rule_violation"], n["added"],
                     n_read - n["rule_violation"] - n["added"], n["replacing"])
        if len(self._live()[1]) >= self.base_after:
            self.write_base()
        return True

    def ingest_files(self, folder: str) -> bool:
        """Ingest the feed files under ``folder`` that no earlier ingest has read; FALSE if there are none."""
        feed = self.spark.read.schema(schemas.ORDER_FEED).parquet(folder)
        new = sorted(set(map(unquote, feed.inputFiles())) - self.sources)
        return bool(new) and self.ingest(self.spark.read.schema(schemas.ORDER_FEED).parquet(*new), new)

    def write_base(self) -> None:
        """Write all orders as the new base; reads use it once its manifest row is there."""
        number = self.entries[-1]["number"]
        folder = self._folder("base", number)
        (self.orders().withColumn("part", F.substring("order_id", 1, self.prefix_digits))
         .repartition("part", F.substring("order_id", self.prefix_digits + 1, 1))
         .sortWithinPartitions("part", "order_id").write.partitionBy("part").parquet(folder))
        self._finish(number, True, folder, [], 0, 0, 0, 0, 0)


def ingest_daily_batches(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Ingest the landed feed day by day (of ``created_at``, NULL last) and report each day's counts.

    The feed is split into days once, so each ingest reads only its own day.  With
    ``store_path``, days that an earlier call ingested there are skipped, and
    reported as they were then.
    """
    work = RunFolder(spark, "ingest_daily_batches")
    store = OrderStore(spark, store_path or work.sub("order_store"))
    feed = Tables(spark, tables_dir).feed.withColumn("batch_day", F.to_date("created_at"))
    days = work.write(feed, "landed", partition_by=["batch_day"]).select("batch_day").distinct().collect()
    for day in sorted((row["batch_day"] for row in days), key=lambda d: (d is None, str(d))):
        folder = join_path(work.sub("landed"), f"batch_day={day or '__HIVE_DEFAULT_PARTITION__'}")
        store.ingest(spark.read.schema(schemas.ORDER_FEED).parquet(folder), [f"day {day}"])
    rows = [(None if e["sources"][0] == "day None" else e["sources"][0][4:], e["n_read"], e["n_invalid"], e["n_added"], e["n_repeated"])
            for e in store.entries if not e["is_base"] and e["sources"][0].startswith("day ")]
    return literal_rows(spark, "batch_day date, n_read bigint, n_invalid bigint, n_added bigint, n_repeated bigint", rows)
