"""Market history, coverage and inventory jobs.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that write (snapshots, CSV) do so in a fresh folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge import schemas
from cardforge.operators import stats
from cardforge.operators.ordering import slice_in_order, top_n_per_group, with_position
from cardforge.operators.reconcile import distinct_keys, with_key
from cardforge.operators.upsert import latest_per_id
from cardforge.session import fresh_workspace
from cardforge.sources.csv_io import read_csv, write_csv
from cardforge.sources.parts import PartedTable
from cardforge.sources.store import TableStore
from cardforge.sources.tables import read_table, table_exists

UPSERT_COLUMNS = schemas.MARKET_COLUMNS + ["batch_id", "row_seq"]
RAW_TABLES = ["market_rows", "catalog_cards", "gallery_cards", "article_cards", "grade_rows", "sold_listings"]
TOP_N = 10
SLICE_OFFSET, SLICE_LIMIT = 1000, 100
UNKNOWN_SET = 2**31 - 1  # work-list position of slugs missing from the set list


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def latest_market(market: DataFrame) -> DataFrame:
    """The latest whole row per market id: highest (batch_id, row_seq)."""
    return latest_per_id(market, "pricecharting_id", ["batch_id", "row_seq"], UPSERT_COLUMNS)


def upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market batches folded into one table keeping the latest row per id,
    written as a new snapshot and returned as stored."""
    store = TableStore(spark, fresh_workspace(spark, "upsert"))
    version = store.write_snapshot("market", latest_market(_t(spark, tables_dir, "market_rows")))
    return spark.read.parquet(store.version_path("market", version))


def prune_versions(spark: SparkSession, tables_dir: str, commits: int = 10, keep: int = 3) -> DataFrame:
    """Market batches upserted in up to ``commits`` steps, of whose versions the newest ``keep`` remain.

    Returns the price of each product in each version that is left."""
    market = _t(spark, tables_dir, "market_rows").select(*UPSERT_COLUMNS)
    batches = with_position(market.select("batch_id").distinct(), ["batch_id"], "nth")
    steps = batches.withColumn("commit", F.ceil(F.col("nth") * commits / batches.count())).groupBy("commit").agg(
        F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).orderBy("commit").collect()
    table = PartedTable(spark, fresh_workspace(spark, "market-versions"), "pricecharting_id", ["batch_id", "row_seq"])
    for step in steps:
        table.upsert(market.filter(F.col("batch_id").between(step["first"], step["last"])), version=step["commit"])
    table.prune(keep)
    parts = [table.read(v).select(F.lit(v).alias("version"), "pricecharting_id", "row_seq", "price_ungraded") for v in table.versions()]
    return reduce(DataFrame.unionByName, parts) if parts else market.selectExpr("0 as version", "pricecharting_id", "row_seq", "price_ungraded")


def approx_distinct_cards_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimate of distinct market products per set."""
    return _t(spark, tables_dir, "market_rows").groupBy("set_slug").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("pricecharting_id", 0.01).cast("bigint").alias("approx_products"),
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of current ungraded prices per set."""
    cur = latest_market(_t(spark, tables_dir, "market_rows")).filter(F.col("price_ungraded").isNotNull())
    q = F.percentile_approx("price_ungraded", [0.5, 0.9], 10000)
    agg = cur.groupBy("set_slug").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select("set_slug", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_cards_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most valuable current market products of each set."""
    cur = latest_market(_t(spark, tables_dir, "market_rows"))
    cur = cur.filter((F.col("pricecharting_id") != "") & F.col("price_ungraded").isNotNull())
    top = top_n_per_group(cur, ["set_slug"], [F.desc("price_ungraded"), F.asc("pricecharting_id")], TOP_N)
    return top.select("set_slug", F.col("rank").cast("int"), "pricecharting_id", "card_name", "price_ungraded")


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest observed ungraded price per product and the change."""
    m = _t(spark, tables_dir, "market_rows")
    m = m.filter((F.col("pricecharting_id") != "") & F.col("price_ungraded").isNotNull()).dropDuplicates(["row_seq"])
    agg = m.groupBy("pricecharting_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.min_by("price_ungraded", "row_seq").alias("first_price"),
        F.max_by("price_ungraded", "row_seq").alias("last_price"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )
    change = F.when(F.col("first_price") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("last_price") - F.col("first_price")) * 100.0 / F.col("first_price"))
    return agg.select("pricecharting_id", "observations", "first_price", "last_price",
                      change.alias("change_pct"), "first_seen", "last_seen")


def catalog_market_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog market price against the latest market ungraded price, per
    card key that both sources carry."""
    cat = with_key(_t(spark, tables_dir, "catalog_cards"), "name", "set_name", "number").filter(F.col("card_key").isNotNull())
    cat = cat.groupBy("card_key").agg(F.min_by("tcgplayer_price_market", "row_seq").alias("catalog_price"))
    mk = with_key(_t(spark, tables_dir, "market_rows")).filter(F.col("card_key").isNotNull())
    priced = F.when(F.col("price_ungraded").isNotNull(), F.col("row_seq"))
    mk = mk.groupBy("card_key").agg(F.max_by("price_ungraded", priced).alias("market_price"))
    out = cat.join(mk, "card_key")
    ratio = F.when(F.col("market_price") != 0, F.col("catalog_price") / F.col("market_price"))
    return out.select("card_key", "catalog_price", "market_price", ratio.alias("ratio"))


def _stat_tables(spark: SparkSession, tables_dir: str):
    queue = _t(spark, tables_dir, "search_queue")
    return (stats.population_stats(_t(spark, tables_dir, "grade_rows"), queue),
            stats.sold_price_stats(_t(spark, tables_dir, "sold_listings"), queue))


def gem_rate_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of grade-10 copies among graded copies, per set."""
    pop, _ = _stat_tables(spark, tables_dir)
    agg = pop.filter(F.col("set_name").isNotNull()).groupBy("set_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.sum("total_graded").cast("bigint").alias("total_graded"),
        F.sum("psa_10_count").cast("bigint").alias("psa_10_count"),
    )
    pct = F.when(F.col("total_graded") == 0, F.lit(None).cast("double")).otherwise(
        F.col("psa_10_count") * 100.0 / F.col("total_graded"))
    return agg.select("set_name", "cards", "total_graded", "psa_10_count", pct.alias("gem_pct"))


def _card_keys(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "catalog": distinct_keys(with_key(_t(spark, tables_dir, "catalog_cards"), "name", "set_name", "number")),
        "market": distinct_keys(with_key(_t(spark, tables_dir, "market_rows"))),
        "gallery": distinct_keys(with_key(_t(spark, tables_dir, "gallery_cards"))),
        "articles": distinct_keys(with_key(_t(spark, tables_dir, "article_cards"))),
    }


def orphan_stats_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics keys that match no catalog or market card."""
    pop, sold = _stat_tables(spark, tables_dir)
    p = pop.select("card_key", F.struct("card_name", "set_name", "card_number").alias("_p"))
    s = sold.select("card_key", F.struct("card_name", "set_name", "card_number").alias("_s"))
    both = p.join(s, "card_key", "full")
    keys = _card_keys(spark, tables_dir)
    cards = keys["catalog"].unionByName(keys["market"]).distinct()
    orphans = both.join(cards, "card_key", "left_anti")
    ident = F.coalesce("_p", "_s")
    return orphans.select(
        "card_key", ident["card_name"].alias("card_name"), ident["set_name"].alias("set_name"),
        ident["card_number"].alias("card_number"),
        F.col("_p").isNotNull().alias("from_population"), F.col("_s").isNotNull().alias("from_sold"))


SOURCE_ORDER = ["catalog", "market", "gallery", "articles", "population", "sold"]


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every card key, which of the six sources carry it."""
    keys = _card_keys(spark, tables_dir)
    pop, sold = _stat_tables(spark, tables_dir)
    keys["population"] = pop.select("card_key")
    keys["sold"] = sold.select("card_key")
    tagged = None
    for name in SOURCE_ORDER:
        part = keys[name].select("card_key", F.lit(name).alias("_src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [F.max(F.col("_src") == name).alias(f"in_{name}") for name in SOURCE_ORDER]
    agg = tagged.groupBy("card_key").agg(*flags)
    n = sum(F.col(f"in_{name}").cast("int") for name in SOURCE_ORDER)
    return agg.select("card_key", *[f"in_{name}" for name in SOURCE_ORDER], n.cast("int").alias("n_sources"))


def slice_by_offset(spark: SparkSession, tables_dir: str, offset: int = SLICE_OFFSET,
                    limit: int = SLICE_LIMIT) -> DataFrame:
    """One page of market records by offset and limit, in work-list order
    (set position, then row_seq; sets missing from the list last)."""
    m = _t(spark, tables_dir, "market_rows").select("row_seq", "pricecharting_id", "set_slug")
    sets = _t(spark, tables_dir, "card_sets").select("set_slug", "list_seq")
    m = m.join(sets, "set_slug", "left").withColumn("_g", F.coalesce(F.col("list_seq"), F.lit(UNKNOWN_SET)))
    out = slice_in_order(m, "_g", ["row_seq"], offset, limit)
    return out.select("pos", "row_seq", "pricecharting_id", "set_slug")


def raw_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw source tables present and their row counts."""
    parts = [
        _t(spark, tables_dir, n).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(n).alias("table_name"), "rows")
        for n in RAW_TABLES if table_exists(spark, tables_dir, n)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population rows written as headed UTF-8 CSV and read back."""
    target = fresh_workspace(spark, "export") + "/grade_rows_csv"
    df = _t(spark, tables_dir, "grade_rows")
    cols = write_csv(df, target, mode="overwrite")
    return read_csv(spark, target, cols)


def price_history_by_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and month: how many products have an ungraded price, the median
    of their latest prices that month, and the distance between the quartiles."""
    rows = read_table(spark, tables_dir, "market_rows").filter("pricecharting_id <> '' AND price_ungraded IS NOT NULL")
    month = F.trunc(F.to_date("scraped_at"), "month").alias("month")
    latest = rows.groupBy("set_slug", month, "pricecharting_id").agg(F.max_by("price_ungraded", "row_seq").alias("price"))
    return latest.groupBy("set_slug", "month").agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile("price", 0.5).alias("median_price"),
        (F.percentile("price", 0.75) - F.percentile("price", 0.25)).alias("price_spread"))
