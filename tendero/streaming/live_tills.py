"""Live carts and stock from two streams: scans fill carts, accepted checkouts sell and empty them.

Requests take effect in the order in which they were received, whichever stream runs ahead and
however rows are cut into batches. So a request waits until both streams have come past its
moment; everything due is then served together (``till_replay``), from the carts and the stock
that the batch before left. Each batch writes its whole state to a folder of its own:

* ``carts`` and ``stock`` after the requests served so far;
* ``waiting``: requests whose turn is still to come;
* ``reached``: how far each stream has come;
* ``served``: ids whose turn came in this batch, to know late copies by.

A batch reads the state of the one before and no other, so its cost doesn't grow with their number,
and a batch that is repeated after a failure overwrites its own folder with the same content. Only a
request that lands after its turn is compared with all ids served before; if it is new, it takes
effect at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tendero.operators import tills
from tendero.operators.till_replay import TillRun, serve_tills
from tendero.session import cut_lineage
from tendero.sources.schemas import CHECKOUT_REQUESTS, SCAN_REQUESTS
from tendero.streaming.sources import BATCH_COL, finished_batches

SCAN, CHECKOUT = "scan", "checkout"
STATE = ("carts", "stock", "waiting", "reached", "served")


def all_requests(scans: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Both kinds of raw requests in one table, or one stream, told apart by ``kind``."""
    return scans.withColumn("kind", F.lit(SCAN)).unionByName(
        checkouts.withColumn("kind", F.lit(CHECKOUT)), allowMissingColumns=True)


def _serve(due: DataFrame, carts: DataFrame | None, stock: DataFrame | None, sessions: DataFrame,
           staff: DataFrame, products: DataFrame, qr_configured: bool) -> TillRun:
    """Serve requests in the order in which they were received."""
    if stock is not None:
        products = products.drop("stock").join(stock, "id").select(*products.columns)

    def own(kind: str, columns: list[str]) -> DataFrame:
        return due.filter(F.col("kind") == kind).select(*columns).withColumn("ts", F.col("received_at"))

    scans = tills.accepted_scans(own(SCAN, SCAN_REQUESTS.schema.fieldNames()), sessions, staff, products)
    tenders = cut_lineage(tills.ingest_checkout_requests(own(CHECKOUT, CHECKOUT_REQUESTS.schema.fieldNames())))
    return serve_tills(scans, tenders, sessions, staff, products, qr_configured, carts)


def _state(spark: SparkSession, out: str, batch_id: int) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{out}/{name}/{BATCH_COL}={batch_id}") for name in STATE}


def start_live_tills(requests: DataFrame, sessions: DataFrame, staff: DataFrame, products: DataFrame, out: str,
                     checkpoint: str, qr_configured: bool = True) -> StreamingQuery:
    """Keep carts and stock under ``out`` up to date with a stream of ``all_requests``."""
    out = out.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _state(spark, out, batch_id - 1) if batch_id else {}
        new = cut_lineage(batch.dropDuplicates(["kind", "id"]))
        reached = new.groupBy("kind").agg(F.max("received_at").alias("upto"))
        waiting = new
        if before:
            closed = _closed(before["reached"])
            late = new.filter(F.col("received_at") < F.lit(closed)) if closed is not None else new.limit(0)
            if not late.isEmpty():
                served = spark.read.parquet(f"{out}/served").filter(F.col(BATCH_COL) < batch_id)
                waiting = new.join(late.join(served, ["kind", "id"], "left_semi"), ["kind", "id"], "left_anti")
            waiting = before["waiting"].unionByName(waiting.select(*before["waiting"].columns)).dropDuplicates(["kind", "id"])
            reached = before["reached"].unionByName(reached).groupBy("kind").agg(F.max("upto").alias("upto"))
        waiting, reached = cut_lineage(waiting), cut_lineage(reached)
        closed = _closed(reached)
        is_due = F.lit(False) if closed is None else F.col("received_at") < F.lit(closed)
        run = _serve(waiting.filter(is_due), before.get("carts"), before.get("stock"), sessions, staff, products, qr_configured)
        tables = {"carts": run.carts, "stock": run.remaining, "waiting": waiting.filter(~is_due), "reached": reached,
                  "served": waiting.filter(is_due).select("kind", "id")}
        for name in STATE:
            tables[name].write.mode("overwrite").parquet(f"{out}/{name}/{BATCH_COL}={batch_id}")

    return (requests.writeStream.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(process).start())


def _closed(reached: DataFrame):
    """The moment that both streams have come to; None while one of them is still silent."""
    moments = [row.upto for row in reached.collect()]
    return min(moments) if len(moments) == 2 else None


def live_tills(spark: SparkSession, out: str, sessions: DataFrame, staff: DataFrame, products: DataFrame,
               qr_configured: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(carts, stock)`` once every request that has landed takes effect, those waiting included."""
    out = out.rstrip("/")
    state = _state(spark, out, finished_batches(spark, f"{out}/{STATE[-1]}")[-1])
    run = _serve(state["waiting"], state["carts"], state["stock"], sessions, staff, products, qr_configured)
    return run.carts, run.remaining
