"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads its inputs as file streams (every parquet file landing in the
source folder is new data, read in arrival order), keeps its state in
Spark's checkpointed state store and writes to sinks that are idempotent per
micro-batch, so stopping and restarting at any point neither loses nor
double counts rows.  Late and out-of-order rows count like any other: no
watermark drops them, because every result is an exact total.

* Keyed totals (return signals per order, return counts per month, features
  per customer) are streaming aggregations in update mode.  Each micro-batch
  appends its updated rows to a changelog folder ``batch=<id>``, replacing
  that folder if the batch is retried; the current table is the latest row
  per key (``latest``).
* Customer features need each order's customer before its returns can be
  credited, and returns may arrive first.  A stream-stream inner join keeps
  both sides in state and emits every (order row, return row) match once,
  whichever arrives first; with order rows and deduplicated order ids these
  give additive changes, which a second query sums per customer.  The two
  queries are chained through an exactly-once file sink.
* Alerts are an append-only stream-static join written to a file sink.

Jobs run with ``trigger(availableNow=True)``: they consume what has landed
and stop; run them again (or on a schedule) to pick up new files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.functions import exprs as X
from refundlens.operators import features as feat
from refundlens.operators.joins import is_bounded
from refundlens.plans.scoring import scored_table
from refundlens.sources import schemas
from refundlens.sources.storage import absolute, output_folder
from refundlens.sources.tables import MKT_FILES, SHOP_FILES, load_shop_tables

BROADCAST_ROWS = 500_000


# ---------------------------------------------------------------------------
# Sources, sinks and run folders
# ---------------------------------------------------------------------------


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tables ``<name>*.parquet`` in ``folder``, bound by column name.

    Each may be one file or a folder of part files; new files of either kind are read as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


# Part of the name of every checkpoint; raise it when a job's state changes its form.
STATE_FORMAT = 2


def run_folder(spark: SparkSession, job: str, source_dir: str, names: list[str]) -> str:
    """Checkpoints and sinks of ``job`` for a source folder, under the shared folder.

    The name depends on the job and its source alone, so a later run takes up
    where the last one stopped and reads only the files that came since.
    """
    return output_folder(spark, f"streams/{job}/format-{STATE_FORMAT}", "/".join([absolute(source_dir), *names]))


def changelog_writer(path: str):
    """foreachBatch sink: each batch's updated rows go to a new ``path/batch=<id>/attempt=<uuid>``.

    A retried batch writes the same rows again under a new attempt; readers
    take any attempt of the latest batch, so nothing is ever overwritten.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current table of a changelog: each key's row from its latest batch."""
    with_batch = T.StructType(
        list(schema.fields) + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
    )
    try:
        log = spark.read.schema(with_batch).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in keys and c not in ("batch", "attempt")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values])


def _await(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _static_side(df: DataFrame) -> DataFrame:
    """Broadcast a static join side when its row count is proven small."""
    return F.broadcast(df) if is_bounded(df, BROADCAST_ROWS) else df


# ---------------------------------------------------------------------------
# Return signals per order
# ---------------------------------------------------------------------------

SIGNAL_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("_priority", T.IntegerType())])


def stream_return_signals_to(spark: SparkSession, source_dir: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one return signal per order while reviews and order updates stream in."""
    reviews = file_stream(spark, source_dir, MKT_FILES["reviews"], schemas.MKT_REVIEWS, max_files_per_trigger)
    orders = file_stream(spark, source_dir, MKT_FILES["orders"], schemas.MKT_ORDERS, max_files_per_trigger)
    negative = reviews.where(F.col("review_score") <= 2).select("order_id", F.lit(0).alias("_priority"))
    canceled = orders.where(F.col("order_status") == "canceled").select("order_id", F.lit(1).alias("_priority"))
    best = negative.unionByName(canceled).groupBy("order_id").agg(F.min("_priority").alias("_priority"))
    _await(best.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{root}/signals")),
           f"{root}/checkpoint")
    current = latest(spark, f"{root}/signals", ["order_id"], SIGNAL_SCHEMA)
    reason = F.when(F.col("_priority") == 0, F.lit("Negative review")).otherwise(F.lit("Order canceled"))
    return current.select("order_id", reason.alias("return_reason"))


def stream_return_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals from streamed marketplace reviews and orders of ``data_dir``."""
    root = run_folder(spark, "return_signals", data_dir, [MKT_FILES["reviews"], MKT_FILES["orders"]])
    return stream_return_signals_to(spark, data_dir, root)


# ---------------------------------------------------------------------------
# Returns against the last scored table
# ---------------------------------------------------------------------------


def _flagged_stream(spark: SparkSession, source_dir: str, scored: DataFrame, threshold: float,
                    max_files_per_trigger: int | None) -> DataFrame:
    returns = file_stream(spark, source_dir, SHOP_FILES["returns"], schemas.RETURNS, max_files_per_trigger)
    s = _static_side(scored.select("customer_id", "fraud_score"))
    joined = returns.select("order_id", "customer_id", "product_id", "return_date", "days_to_return").join(
        s, "customer_id", "inner"
    )
    return joined.select(
        "order_id", "customer_id", "product_id", "return_date", "days_to_return", "fraud_score",
        (F.col("fraud_score") >= F.lit(threshold)).alias("flagged"),
        X.month_of(F.col("return_date")).alias("month"),
    )


MONTH_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("returns", T.LongType()),
     T.StructField("flagged_returns", T.LongType()), T.StructField("unflagged_returns", T.LongType())]
)


def stream_monthly_return_trend_to(spark: SparkSession, source_dir: str, scored: DataFrame, root: str,
                                   threshold: float = X.DEFAULT_THRESHOLD,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly flagged and unflagged return totals, updated in place as returns stream in."""
    flagged = _flagged_stream(spark, source_dir, scored, threshold, max_files_per_trigger)
    totals = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(F.col("flagged")).cast("long").alias("flagged_returns"),
        F.count_if(~F.col("flagged")).cast("long").alias("unflagged_returns"),
    )
    _await(totals.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{root}/months")),
           f"{root}/checkpoint")
    return latest(spark, f"{root}/months", ["month"], MONTH_SCHEMA)


def stream_monthly_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_table(spark, data_dir)
    root = run_folder(spark, "monthly_return_trend", data_dir, [SHOP_FILES["returns"]])
    return stream_monthly_return_trend_to(spark, data_dir, scored, root)


def stream_flag_incoming_returns_to(spark: SparkSession, source_dir: str, scored: DataFrame, root: str,
                                    threshold: float = X.DEFAULT_THRESHOLD,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for every arriving return of a currently suspicious customer."""
    alerts = _flagged_stream(spark, source_dir, scored, threshold, max_files_per_trigger).where("flagged")
    _await(alerts.writeStream.format("parquet").option("path", f"{root}/alerts").outputMode("append"),
           f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/alerts")


def stream_flag_incoming_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_table(spark, data_dir)
    root = run_folder(spark, "flag_incoming_returns", data_dir, [SHOP_FILES["returns"]])
    return stream_flag_incoming_returns_to(spark, data_dir, scored, root)


# ---------------------------------------------------------------------------
# Customer features
# ---------------------------------------------------------------------------

# Additive pieces of the thirteen customer features (see operators.features).
SUMS = (
    ("total_orders", "long"), ("total_returns", "long"), ("spent_sum", "double"), ("spent_n", "long"),
    ("refund_sum", "double"), ("days_sum", "double"), ("days_n", "long"), ("quick_n", "long"),
    ("late_n", "long"), ("expensive_n", "long"), ("rejected_n", "long"), ("suspicious_n", "long"),
)

CHANGE_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("category", T.StringType())]
    + [T.StructField(n, T.LongType() if t == "long" else T.DoubleType()) for n, t in SUMS]
)

SUM_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType())]
    + [T.StructField(n, T.LongType() if t == "long" else T.DoubleType()) for n, t in SUMS]
    + [T.StructField("returned_categories", T.LongType())]
)


def _changes(customer: str, category=None, **values) -> list:
    """Columns of one change row in CHANGE_SCHEMA order; unnamed sums are 0."""
    cols = [F.col(customer).alias("customer_id"),
            (F.col(category) if category else F.lit(None).cast("string")).alias("category")]
    for n, t in SUMS:
        v = values.get(n)
        zero = F.lit(0.0) if t == "double" else F.lit(0).cast("long")
        cols.append((v if v is not None else zero).cast(t).alias(n))
    return cols


def _feature_changes(spark: SparkSession, source_dir: str, t, p: feat.FeatureParams,
                     max_files_per_trigger: int | None) -> DataFrame:
    """Additive changes to customer sums, from orders, returns and their matches.

    Every sum over the fact table J is either a sum over order rows or a sum
    over (order row, matching return row) pairs, which a stream-stream
    inner join emits exactly once whichever side arrives first.  The only
    non-linear piece, an order's spend counted once more per extra return,
    is spend over pairs minus spend over (order row, first return) matches.
    Distinct orders come from deduplicating order ids.
    """
    threshold = feat.price_threshold_value(t.products, p.expensive_quantile, p.quantile_accuracy)
    products = _static_side(t.products.select("product_id", "category", "price"))
    orders = file_stream(spark, source_dir, SHOP_FILES["orders"], schemas.ORDERS, max_files_per_trigger)
    returns = file_stream(spark, source_dir, SHOP_FILES["returns"], schemas.RETURNS, max_files_per_trigger)

    enriched = orders.select("order_id", "customer_id", "product_id", "total_amount").join(
        products, "product_id", "left"
    ).select(
        "order_id", "customer_id", "category", "total_amount",
        F.coalesce(F.col("price") >= F.lit(threshold).cast("double"), F.lit(False)).alias("expensive"),
    )
    amount = F.coalesce(F.col("total_amount"), F.lit(0.0))
    amount_n = F.col("total_amount").isNotNull().cast("long")

    order_rows = enriched.select(*_changes("customer_id", "category", spent_sum=amount, spent_n=amount_n))
    distinct_orders = orders.select("order_id", "customer_id").dropDuplicates(["order_id"]).select(
        *_changes("customer_id", total_orders=F.lit(1))
    )

    has_id = F.col("return_id").isNotNull()
    days = F.col("days_to_return")
    parts = returns.select(
        "order_id",
        has_id.cast("long").alias("_ret"),
        F.coalesce(F.col("refund_amount"), F.lit(0.0)).alias("_refund"),
        F.when(has_id & days.isNotNull(), days).otherwise(F.lit(0.0)).alias("_days"),
        (has_id & days.isNotNull()).cast("long").alias("_days_n"),
        F.coalesce(has_id & (days <= F.lit(p.quick_days)), F.lit(False)).cast("long").alias("_quick"),
        F.coalesce(has_id & (days >= F.lit(p.late_days)), F.lit(False)).cast("long").alias("_late"),
        F.coalesce(F.col("return_status") == F.lit(p.rejected_status), F.lit(False)).cast("long").alias("_rej"),
        F.coalesce(F.col("return_reason").isin(*p.suspicious_reasons), F.lit(False)).cast("long").alias("_sus"),
    )
    pairs = enriched.join(parts, "order_id", "inner").select(
        *_changes(
            "customer_id",
            total_returns=F.col("_ret"), spent_sum=amount, spent_n=amount_n, refund_sum=F.col("_refund"),
            days_sum=F.col("_days"), days_n=F.col("_days_n"), quick_n=F.col("_quick"), late_n=F.col("_late"),
            expensive_n=F.col("_ret") * F.col("expensive").cast("long"), rejected_n=F.col("_rej"),
            suspicious_n=F.col("_sus"),
        )
    )
    first_return = returns.select("order_id").dropDuplicates(["order_id"])
    once_more = enriched.join(first_return, "order_id", "inner").select(
        *_changes("customer_id", spent_sum=-amount, spent_n=-amount_n)
    )
    return order_rows.unionByName(distinct_orders).unionByName(pairs).unionByName(once_more)


def stream_customer_features_to(spark: SparkSession, source_dir: str, root: str, t=None,
                                p: feat.FeatureParams = feat.FeatureParams(),
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the thirteen customer features current as orders and returns stream in.

    Two chained queries: the first turns arriving rows into additive changes
    (append-only, exactly-once file sink), the second keeps the per-customer
    sums in the state store and logs updated customers per micro-batch.
    ``t`` supplies the static catalogue (default: the shop tables of
    ``source_dir``); the returns stream must carry days_to_return.
    """
    t = t or load_shop_tables(spark, source_dir)
    changes = _feature_changes(spark, source_dir, t, p, max_files_per_trigger)
    _await(changes.writeStream.format("parquet").option("path", f"{root}/changes").outputMode("append"),
           f"{root}/checkpoint_changes")

    arrived = spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{root}/changes")
    per_customer = arrived.groupBy("customer_id").agg(
        *[F.sum(n).alias(n) for n, _ in SUMS],
        F.size(F.collect_set("category")).cast("long").alias("returned_categories"),
    )
    _await(per_customer.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{root}/customers")),
           f"{root}/checkpoint_customers")
    current = latest(spark, f"{root}/customers", ["customer_id"], SUM_SCHEMA)
    return feat.select_features(current, feat.CUSTOMER_FEATURES)


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features from the streamed shop orders and returns of ``data_dir``."""
    root = run_folder(spark, "customer_features", data_dir, [SHOP_FILES["orders"], SHOP_FILES["returns"]])
    return stream_customer_features_to(spark, data_dir, root)


__all__ = [
    "stream_customer_features",
    "stream_return_signals",
    "stream_monthly_return_trend",
    "stream_flag_incoming_returns",
]
