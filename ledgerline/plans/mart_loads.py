"""A purchases mart that grows by nightly loads, each taking only what is new or changed.

The mart folder holds, for each call that loaded something:

- ``loads/<id>/rows``: the uploaded purchase rows with ``load_ts`` and ``reason``;
- ``loads/<id>/uploads``: the upload time of each order among them;
- ``manifest``: one row with that folder and the last midnight loaded.

Writing the manifest row finishes a call.  What a stopped call leaves behind is
never read, and its nights are loaded again.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import mart, mart_loads as loads
from ledgerline.operators.rates import _ts
from ledgerline.plans.context import RunFolder, Tables
from ledgerline.session import join_path, path_exists
from ledgerline.sources.literal import literal_rows

FIRST_LOAD = date(2025, 1, 2)
_MANIFEST = "folder string, loaded_until timestamp_ntz"
_UPLOADS = "order_id bigint, uploaded_at timestamp_ntz"
_KEYS = "orders_id bigint, transactions_id bigint, verification_id bigint, load_ts timestamp_ntz, reason string"


class PurchasesMart:
    """The mart in the folder ``path``, loaded every midnight from the day ``first`` on."""

    def __init__(self, spark: SparkSession, path: str, first: date = FIRST_LOAD):
        self.spark, self.path, self.first = spark, path, first
        self._manifest = join_path(path, "manifest")
        self._calls = []
        if path_exists(spark, self._manifest):
            self._calls = sorted(spark.read.schema(_MANIFEST).parquet(self._manifest).collect(), key=lambda c: c["loaded_until"])

    @property
    def loaded_until(self) -> datetime | None:
        """The last midnight loaded."""
        return self._calls[-1]["loaded_until"] if self._calls else None

    def _read(self, name: str, schema: str | None) -> DataFrame:
        folders = [join_path(call["folder"], name) for call in self._calls]
        if not folders:
            return literal_rows(self.spark, schema, [])
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(*folders)

    def uploads(self) -> DataFrame:
        """The upload time of each order in the mart."""
        return self._read("uploads", _UPLOADS).groupBy("order_id").agg(F.max("uploaded_at").alias("uploaded_at"))

    def uploaded_keys(self) -> DataFrame:
        """The latest upload of each purchase row: its keys, ``load_ts`` and ``reason``."""
        last = F.max(F.struct("load_ts", "reason", "orders_id", "transactions_id")).alias("last")
        return (self._read("rows", _KEYS).groupBy("verification_id").agg(last)
                .select("verification_id", "last.*"))

    def report(self) -> DataFrame:
        """New and changed rows, and their orders, per load."""
        return (self._read("rows", _KEYS).groupBy("load_ts", "orders_id")
                .agg(F.count_if(F.col("reason") == "new").alias("new"), F.count_if(F.col("reason") == "changed").alias("changed"))
                .groupBy("load_ts").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("new").alias("n_new"), F.sum("changed").alias("n_changed")))

    def load(self, orders: DataFrame, transactions: DataFrame, verifications: DataFrame, until: datetime | None = None) -> bool:
        """Run the loads that are due up to ``until`` (default: until all rows are seen); FALSE if none has rows to see.

        Only orders with a time after the last load are joined and compared with their upload time.
        """
        seen = loads.seen_rows(orders, transactions, verifications, self.first, self.loaded_until)
        if until is not None:
            seen = seen.where(F.col("load_ts") <= _ts(until))
        folder = join_path(self.path, "loads", uuid.uuid4().hex)
        work = RunFolder(self.spark, "purchases_mart")
        seen = work.write(seen, "seen")
        last = seen.agg(F.max("load_ts")).first()[0]
        if last is None:
            return False
        due = work.write(loads.due_rows(seen, self.uploads()), "due")
        rows = mart.rows_with_keys(orders, transactions, verifications, due)
        (rows.join(due.select("verification_id", "load_ts", "reason"), "verification_id")
         .write.parquet(join_path(folder, "rows")))
        (due.groupBy(F.col("orders_id").alias("order_id")).agg(F.max("load_ts").alias("uploaded_at"))
         .write.parquet(join_path(folder, "uploads")))
        literal_rows(self.spark, _MANIFEST, [(folder, str(last))]).write.mode("append").parquet(self._manifest)
        self._calls.append(dict(folder=folder, loaded_until=last))
        return True


def daily_mart_loads(spark: SparkSession, tables_dir: str, mart_path: str | None = None,
                     until: datetime | None = None) -> DataFrame:
    """Build the purchases mart by nightly loads; per purchase row, the load that uploaded it and why.

    Rows that no load had to upload have no ``load_ts``.  With ``mart_path``, the
    loads continue from what earlier calls stored there.
    """
    t = Tables(spark, tables_dir)
    store = PurchasesMart(spark, mart_path or RunFolder(spark, "daily_mart_loads").sub("mart"))
    store.load(t.shop_orders, t.transactions, t.verifications, until)
    keys = mart.purchase_rows(t.shop_orders.select("id"), t.transactions.select("id", "order_id"),
                              t.verifications.select("id", "transaction_id"))
    return (keys.join(store.uploaded_keys().select("verification_id", "load_ts", "reason"), "verification_id", "left")
            .select("verification_id", "transactions_id", "orders_id", "load_ts", "reason"))
