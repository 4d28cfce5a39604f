"""Approximate, sampled and model-based analyses of the ledger.

These trade exactness for one cheap pass (sketches, samples) or answer
questions without a single right answer (segments, forecasts, intervals). All
of them run as Spark jobs over the whole ledger; the only data that reaches
the driver are a few model parameters or quantile boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.money import cents, from_cents, ratio_2dp
from retailflow.operators.relational import CENTS, ROWS, sales_measures
from retailflow.sources.staging import stage

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative error about ``rsd``)."""
    return sales.groupBy("year_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")
    )


def approx_order_value_quantiles(sales: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of order value per category (rank error about 1/``accuracy`` of the rows)."""
    per = sales.groupBy("category").agg(F.percentile_approx("total_spent", list(qs), accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per.select("category", F.posexplode("_v").alias("_i", "value_est")).select(
        "category", F.element_at(qarr, F.col("_i") + 1).alias("q"), F.col("value_est").cast("double")
    )


def heavy_hitter_customers(sales: DataFrame, share: float = 0.005) -> DataFrame:
    """Customers with at least ``share`` of all orders, with their order counts.

    Counting per customer is one partially aggregated pass (each map task
    sends one row per customer it saw), so the counts are exact, which is
    within any error an approximate sketch would be allowed.
    """
    counts = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        "customer_id", F.col("_n").cast("double").alias("orders_est")
    )


def sampled_category_estimate(sales: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Category orders and revenue estimated from a Bernoulli sample of rows, scaled up by 1/``fraction``.

    est_revenue_se is the Horvitz-Thompson standard error,
    sqrt((1 - f) / f^2 * sum of sampled totals squared).
    """
    sample = sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    f = float(fraction)
    g = sample.groupBy("category").agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        F.sum("total_spent").alias("_s"),
        F.sum(F.col("total_spent") * F.col("total_spent")).alias("_s2"),
    )
    return g.select(
        "category",
        F.col("sampled_orders").cast("long"),
        (F.col("sampled_orders") / F.lit(f)).alias("est_orders"),
        F.round(F.col("_s") / F.lit(f), 2).alias("est_revenue"),
        F.round(F.sqrt(F.col("_s2") * F.lit((1 - f) / (f * f))), 2).alias("est_revenue_se"),
        F.lit(f).alias("fraction"),
    )


SEGMENT_LABELS = ("top", "high", "mid", "low")


def customer_value_segments(sales: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Customers clustered by recency, frequency and spend with k-means, segments ranked by mean spend.

    Features are days since the last purchase (relative to the latest sale),
    log orders and log spend, standardised. Segment 1 has the highest mean
    spend; with four segments they are labelled top, high, mid and low.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    latest = sales.agg(F.max("transaction_date")).scalar()
    c = sales_measures(sales, ["customer_id"], F.max("transaction_date").alias("_last")).select(
        "customer_id",
        F.datediff(latest, F.col("_last")).alias("recency_days"),
        F.col(ROWS).alias("orders"),
        from_cents(F.col(CENTS)).alias("spend"),
    )
    feats = c.select(
        "*",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p("orders").alias("_f"),
        F.log1p("spend").alias("_m"),
    )
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="_cluster", maxIter=50).fit(scaled)
    assigned = model.transform(scaled)
    order = assigned.groupBy("_cluster").agg(F.avg("_m").alias("_mean_m"))
    ranked = order.select("_cluster", F.row_number().over(Window.orderBy(F.col("_mean_m").desc(), "_cluster")).alias("segment"))
    labels = F.array(*[F.lit(x) for x in SEGMENT_LABELS]) if k == len(SEGMENT_LABELS) else None
    out = assigned.join(F.broadcast(ranked), "_cluster")
    label = F.element_at(labels, F.col("segment")) if labels is not None else F.concat(F.lit("segment "), F.col("segment"))
    return out.select(
        "customer_id", "recency_days", "orders", "spend", F.col("segment").cast("int"), label.alias("segment_label")
    )


def _month_index(ym):
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def _month_name(idx):
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def _category_months(sales: DataFrame) -> DataFrame:
    """Revenue in cents ``c`` per category and month number ``t``."""
    return sales_measures(sales, ["category", "year_month"]).select(
        "category", _month_index(F.col("year_month")).alias("t"), F.col(CENTS).cast("double").alias("c")
    )


def _forecasts(history: DataFrame, horizon: int) -> DataFrame:
    """Level times season for ``horizon`` months from each ``origin`` on, learned from that origin's rows alone.

    ``history`` has (origin, category, t, c) with every t before its origin.
    """
    m = history.withColumn("cal", F.col("t") % 12)
    m = m.withColumn("_catmean", F.avg("c").over(Window.partitionBy("origin", "category")))
    index = m.groupBy("origin", "cal").agg(F.avg(F.col("c") / F.col("_catmean")).alias("_raw"))
    index = index.select("origin", "cal", (F.col("_raw") / F.avg("_raw").over(Window.partitionBy("origin"))).alias("season"))
    recent = F.when(F.col("t") >= F.col("origin") - 12, F.col("c") / F.col("season"))
    # A category without sales for a year is expected to sell nothing.
    level = m.join(F.broadcast(index), ["origin", "cal"]).groupBy("origin", "category").agg(F.coalesce(F.avg(recent), F.lit(0.0)).alias("level"))
    targets = level.withColumn("t", F.explode(F.sequence(F.col("origin"), F.col("origin") + horizon - 1)))
    # A calendar month that the history lacks counts as an average month.
    out = targets.withColumn("cal", F.col("t") % 12).join(F.broadcast(index), ["origin", "cal"], "left").fillna(1.0, ["season"])
    return out.select("category", "t", F.round(F.col("level") * F.col("season") / 100, 2).alias("forecast_revenue"), "season")


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 3, before_month: str | None = None) -> DataFrame:
    """Revenue per category for the ``horizon`` months after the last complete month.

    Level times season: a seasonal index per calendar month is estimated from
    every category and year together (each month's revenue over its category's
    mean month, averaged per calendar month and scaled to mean 1), and each
    category's level is its mean seasonally adjusted revenue over the last
    twelve months. The forecast for a month is level x index. All inputs are
    monthly aggregates, so the model is fitted on a few hundred rows whatever
    the size of the ledger.
    """
    cutoff = F.lit(before_month) if before_month is not None else sales.agg(
        F.date_format(F.max("transaction_date"), "yyyy-MM")
    ).scalar()
    history = _category_months(sales.where(F.col("year_month") < cutoff)).withColumn("origin", _month_index(cutoff))
    return _forecasts(history, horizon).select(
        "category", _month_name(F.col("t")).alias("year_month"), "forecast_revenue", F.round("season", 4).alias("seasonal_index")
    )


def forecast_backtest(sales: DataFrame, months: int = 12) -> DataFrame:
    """Forecasts for the last ``months`` complete months, each from earlier months only, beside what was sold.

    Last year's revenue of the same month is the figure to beat; it is null
    before the ledger's first month. The monthly totals are staged, so the
    ledger is read once.
    """
    sold, _ = stage(_category_months(sales), "category-months")
    first, last = sold.agg(F.min("t")).scalar(), sold.agg(F.max("t")).scalar()
    origins = F.sequence(F.greatest(F.col("t") + 1, last - months), last - 1)
    history = sold.where(F.col("t") < last - 1).withColumn("origin", F.explode(origins))
    now = sold.select("category", "t", F.col("c").alias("_now"))
    year_ago = sold.select("category", (F.col("t") + 12).alias("t"), F.col("c").alias("_ago"))
    both = _forecasts(history, 1).join(now, ["category", "t"], "left").join(year_ago, ["category", "t"], "left").fillna(0.0, ["_now", "_ago"])
    actual = from_cents(F.col("_now"))
    return both.select(
        "category",
        _month_name(F.col("t")).alias("year_month"),
        "forecast_revenue",
        actual.alias("actual_revenue"),
        F.when(F.col("t") - 12 >= first, from_cents(F.col("_ago"))).alias("last_year_revenue"),
        F.try_divide(100 * (F.col("forecast_revenue") - actual), actual).alias("error_pct"),
    )


def discount_effect_interval(
    sales: DataFrame, replicates: int = 1000, confidence: float = 0.95, blocks: int = 1000, seed: int = 11
) -> DataFrame:
    """Bootstrap interval for mean order value of discounted minus undiscounted orders.

    Rows are spread over ``blocks`` random blocks per group by a hash of the
    id, and each block is reduced to a count and a sum in one pass. Each
    replicate then resamples the blocks of each group with replacement, so the
    resampling works on 2 x ``blocks`` numbers instead of on the rows. The
    interval is the percentile interval of the replicate differences.
    """
    spark = sales.sparkSession
    yes_no = sales.where(F.col("discount_applied").isin("Yes", "No"))
    block = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(seed)), F.lit(blocks))
    stats = yes_no.groupBy(F.col("discount_applied").alias("grp"), block.alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("total_spent"))).alias("c")
    )
    draws = spark.range(replicates * blocks).select(
        (F.col("id") / blocks).cast("long").alias("rep"), (F.col("id") % blocks).alias("slot")
    )
    picks = draws.select(
        "rep",
        F.explode(F.array(F.lit("Yes"), F.lit("No"))).alias("grp"),
        "slot",
    ).select(
        "rep", "grp", F.pmod(F.xxhash64(F.col("rep"), F.col("slot"), F.col("grp"), F.lit(seed + 1)), F.lit(blocks)).alias("block")
    )
    resampled = picks.join(F.broadcast(stats), ["grp", "block"]).groupBy("rep").agg(
        (F.sum(F.when(F.col("grp") == "Yes", F.col("c"))) / F.sum(F.when(F.col("grp") == "Yes", F.col("n")))).alias("_y"),
        (F.sum(F.when(F.col("grp") == "No", F.col("c"))) / F.sum(F.when(F.col("grp") == "No", F.col("n")))).alias("_n"),
    )
    diffs = resampled.select(((F.col("_y") - F.col("_n")) / 100).alias("d"))
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    bounds = diffs.agg(F.percentile("d", lo).alias("lo"), F.percentile("d", hi).alias("hi"), F.count(F.lit(1)).alias("r"))
    point = yes_no.agg(
        F.sum(F.when(F.col("discount_applied") == "Yes", cents(F.col("total_spent")))).alias("cy"),
        F.count(F.when(F.col("discount_applied") == "Yes", F.lit(1))).alias("ny"),
        F.sum(F.when(F.col("discount_applied") == "No", cents(F.col("total_spent")))).alias("cn"),
        F.count(F.when(F.col("discount_applied") == "No", F.lit(1))).alias("nn"),
    )
    return point.select(
        ratio_2dp(F.col("cy"), F.col("ny") * 100).alias("aov_yes"),
        ratio_2dp(F.col("cn"), F.col("nn") * 100).alias("aov_no"),
        F.round(F.col("cy") / F.col("ny") / 100 - F.col("cn") / F.col("nn") / 100, 4).alias("diff"),
        F.round(bounds.select("lo").scalar(), 4).alias("ci_low"),
        F.round(bounds.select("hi").scalar(), 4).alias("ci_high"),
        bounds.select("r").scalar().alias("replicates"),
        F.lit(confidence).alias("confidence"),
    )
