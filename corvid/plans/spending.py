"""Purchase analyses: spend per customer, id normalisation, parsing lines, folds, top prices.

Customer ids arrive as text. ``customer_spend`` keys on the text exactly as stored, so ``07``,
``7`` and `` 7 `` are three customers; ``top_customer_spend`` and ``customer_id_normalise``
read the text as an integer, so those three are one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.numeric import parse_int_text
from corvid.operators.joins import broadcast_if_small
from corvid.operators.quantiles import middle_sums
from corvid.operators.ranking import ranked, top_rows


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Unrounded total of non-null prices per raw customer id text, biggest first."""
    return (purchases.groupBy("customer_id").agg(F.sum("price").alias("total_spent"))
            .orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")))


def top_customer_spend(purchases: DataFrame, n: int | None = None) -> DataFrame:
    """Total per numeric customer id, rounded half away from zero to cents, then ranked.

    Texts that are not integers form one row with a null id.
    """
    totals = (purchases.groupBy(parse_int_text(F.col("customer_id")).alias("customer_id"))
              .agg(F.round(F.sum("price"), 2).alias("total_spent")))
    return ranked(totals, [F.desc_nulls_last("total_spent"), F.asc_nulls_last("customer_id")], n)


def customer_id_normalise(purchases: DataFrame) -> DataFrame:
    """Per distinct id text: its integer key (null when not an integer) and row count."""
    return (purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("customer_id", parse_int_text(F.col("customer_id")).alias("customer_key"),
                    "n_rows"))


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """Each purchase as a text line ``customer_id,item_id,price``, nulls as empty fields."""
    fields = [F.col("customer_id"), F.col("item_id").cast("string"), F.col("price").cast("string")]
    return purchases.select(F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields]).alias("value"))


def parse_purchase_lines(lines: DataFrame, strict: bool = True, value: str = "value") -> DataFrame:
    """Parse ``customer_id,item_id,price`` lines by position into typed columns.

    Field 0 is kept as text; fields 1 and 2 become BIGINT and DOUBLE, an empty field giving
    null. In strict mode a line with fewer than three fields or an unreadable number fails the
    job; in lenient mode it gives nulls.
    """
    parts = F.split(F.col(value), ",", -1)
    item, price = F.get(parts, 1), F.get(parts, 2)
    if strict:
        checked = lines.filter(F.assert_true(
            F.size(parts) >= 3, F.concat(F.lit("short purchase line: "), F.col(value))).isNull())
        return checked.select(
            F.get(parts, 0).alias("customer_id"),
            F.when(item != "", item.cast("long")).alias("item_id"),
            F.when(price != "", price.cast("double")).alias("price"))
    return lines.select(
        F.get(parts, 0).alias("customer_id"),
        F.when(item != "", item.try_cast("long")).alias("item_id"),
        F.when(price != "", price.try_cast("double")).alias("price"))


def reduce_all(purchases: DataFrame) -> DataFrame:
    """The whole table folded into one row of totals with associative, commutative functions."""
    return purchases.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("price").alias("n_priced"),
        F.sum("price").alias("total"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.max("item_id").alias("max_item"))


def top_prices(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest non-null prices, repeats kept, with their 1-based position."""
    prices = purchases.filter(F.col("price").isNotNull()).select("price")
    return top_rows(prices, [F.desc("price")], n, name="pos").select("pos", "price")


def price_quantiles(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per item: row count and approximate median and 95th percentile of its prices."""
    out = (purchases.filter(F.col("item_id").isNotNull() & F.col("price").isNotNull())
           .groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q")))
    return out.select("item_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


_KEY = ("CASE WHEN regexp_full_match(trim(customer_id), '-?[0-9]+') "
        "THEN TRY_CAST(trim(customer_id) AS BIGINT) END")

def unusual_prices(purchases: DataFrame, factor: int = 10) -> DataFrame:
    """Purchases whose price is more than ``factor`` spreads away from the item's median price.

    The spread is the median distance of the item's prices from their median. Prices count in whole
    cents and both medians as sums of two middle values, so every comparison is exact. Refunds and rows
    without item or price are left out.
    """
    cents = (F.col("price").try_cast("decimal(30,2)") * 100).cast("long")
    priced = purchases.filter("item_id is not null and price >= 0").withColumn("_cents", cents).filter("_cents is not null")
    usual = middle_sums(priced, ["item_id"], "_cents", "_usual2")
    with_usual = priced.join(broadcast_if_small(usual), "item_id").withColumn(
        "_away2", F.abs(2 * F.col("_cents") - F.col("_usual2")))
    spread = middle_sums(with_usual, ["item_id"], "_away2", "_spread4")
    return (with_usual.join(broadcast_if_small(spread), "item_id").filter(2 * F.col("_away2") > factor * F.col("_spread4"))
            .select("customer_id", "item_id", "price", (F.col("_usual2") / 200).alias("usual_price")))


UNUSUAL_PRICES_SQL = """
WITH p AS (SELECT customer_id, item_id, price, round(price * 100)::BIGINT AS cents
           FROM purchases WHERE item_id IS NOT NULL AND price >= 0),
u AS (SELECT item_id, median(cents) AS usual FROM p GROUP BY item_id),
s AS (SELECT item_id, usual, median(abs(cents - usual)) AS spread FROM p JOIN u USING (item_id) GROUP BY ALL)
SELECT customer_id, item_id, price, usual / 100 AS usual_price
FROM p JOIN s USING (item_id) WHERE abs(cents - usual) > 10 * spread
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_id, sum(price) AS total_spent FROM purchases GROUP BY customer_id
"""

TOP_CUSTOMER_SPEND_SQL = f"""
WITH t AS (SELECT {_KEY} AS customer_id, sum(price) AS s FROM purchases GROUP BY 1)
SELECT customer_id, round(s, 2) AS total_spent,
       row_number() OVER (ORDER BY round(s, 2) DESC NULLS LAST, customer_id NULLS LAST) AS rank
FROM t
"""

CUSTOMER_ID_NORMALISE_SQL = f"""
SELECT customer_id, {_KEY} AS customer_key, count(*) AS n_rows FROM purchases GROUP BY customer_id
"""

PURCHASES_AS_IS_SQL = "SELECT customer_id, item_id, price FROM purchases"

REDUCE_ALL_SQL = """
SELECT count(*) AS n_rows, count(price) AS n_priced, sum(price) AS total, min(price) AS min_price,
       max(price) AS max_price, max(item_id) AS max_item FROM purchases
"""

TOP_VALUES_SQL = """
SELECT row_number() OVER (ORDER BY price DESC) AS pos, price
FROM purchases WHERE price IS NOT NULL ORDER BY price DESC LIMIT 10
"""
