"""Product and price analytics over the stored sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.analytics.sales import sales_aggregates
from tilth.functions.times import HOUR_MS, period_start
from tilth.operators.joins import join_lookup
from tilth.operators.keys import top_per_key
from tilth.operators.medians import lower_median
from tilth.operators.series import Series
from tilth.schemas import PRICE
from tilth.storage import materialize


def get_top_products(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products by revenue per category and hour, breaking ties by lowest id."""
    hour = period_start("inserted_at", HOUR_MS).alias("hour_start")
    totals = sales.groupBy("category", hour, "product_id").agg(*sales_aggregates())
    by_revenue = [F.desc("total_revenue"), "product_id"]
    top_products = top_per_key(
        totals, ["category", "hour_start"], by_revenue, top_n, "revenue_rank"
    )
    return top_products.select(
        "category",
        "hour_start",
        "revenue_rank",
        "product_id",
        "total_quantity",
        F.col("total_revenue").cast("double"),
    )


def rank_products_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank all products with positive revenue and compute their cumulative revenue share."""
    product_revenue = (
        sales.groupBy("product_id")
        .agg(F.expr("sum(quantity * price) AS revenue"))
        .where("revenue > 0")
        .selectExpr("*", "-revenue AS falling_revenue")
    )
    ranking = Series.balanced(product_revenue, [], ["falling_revenue", "product_id"])
    grand_total = ranking.rows.agg(F.sum("revenue").cast("double")).scalar()
    return ranking.with_running(
        revenue_rank=(F.sum, F.lit(1)), earned=(F.sum, F.col("revenue"))
    ).rows.select(
        "product_id",
        F.col("revenue").cast("double").alias("total_revenue"),
        "revenue_rank",
        (F.col("earned").cast("double") / grand_total).alias("cumulative_share"),
    )


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build each product's price history (SCD Type 2).

    A price is valid until the first sale at the next price.
    """
    prices = sales.select("product_id", "inserted_at", "transaction_id", "price")
    versions = (
        Series.balanced(prices, ["product_id"], ["inserted_at", "transaction_id"])
        .runs(same=["price"])
        .transform(materialize)
        .with_running(version_no=(F.sum, F.lit(1)))
        .with_neighbours(valid_to=("run_start", 1))
    )
    return versions.rows.selectExpr(
        "product_id",
        "version_no",
        "price",
        "run_start AS valid_from",
        "valid_to",
        "run_length AS sale_count",
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Find sales priced at least `factor` times above or below their product's median price.

    Only positive prices count towards the median.
    """
    price_cents = sales.where("price > 0").selectExpr(
        "product_id", "bigint(price * 100) AS cents"
    )
    median_prices = (
        lower_median(price_cents, ["product_id"], "cents")
        .where(F.col("value_count") >= min_sales)
        .select("product_id", F.expr("median * 0.01").cast(PRICE).alias("usual_price"))
    )
    return (
        join_lookup(sales.drop("category"), median_prices, ["product_id"])
        .where(f"price >= {factor} * usual_price OR {factor} * price <= usual_price")
        .selectExpr(
            "transaction_id",
            "inserted_at",
            "product_id",
            "price",
            "usual_price",
            "double(quantity * (price - usual_price)) AS revenue_effect",
        )
    )


def find_miscategorised_sales(sales: DataFrame) -> DataFrame:
    """Summarise sales whose category differs from their product's most frequent category."""
    category_totals = sales.groupBy(
        "product_id", F.col("category").alias("booked_category")
    ).agg(F.count("*").alias("sales"), F.expr("sum(quantity * price) AS revenue"))
    modal_categories = category_totals.groupBy("product_id").agg(
        F.expr(
            "min_by(booked_category, struct(-sales, booked_category)) AS usual_category"
        )
    )
    return (
        join_lookup(category_totals, modal_categories, ["product_id"])
        .where("booked_category != usual_category")
        .groupBy("usual_category", "booked_category")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.count("*").alias("products"),
            F.sum("revenue").cast("double").alias("total_revenue"),
        )
    )
