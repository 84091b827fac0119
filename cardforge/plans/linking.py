"""Linking the records of one card across the four card sources.

The card key compares set names as the sources spell them; here each record's
set is looked up in the set work list first, so different spellings meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardforge.functions.cleaning import canonical_number, strip
from cardforge.operators.merge_sql import _clean_select, _strip
from cardforge.sources.tables import clean_raw, read_optional, read_table

# Per source: its table, then its columns for id, card name, number and set, and the work-list column the set is found in.
SOURCES = {
    "market": ("market_rows", "pricecharting_id", "card_name", "card_number", "set_slug", "set_slug"),
    "catalog": ("catalog_cards", "id", "name", "number", "set_id", "set_code"),
    "gallery": ("gallery_cards", "card_id", "card_name", "card_number", "set_name", "set_name"),
    "articles": ("article_cards", "card_id", "card_name", "card_number", "set_code", "set_code"),
}


def card_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per set, name and number, with the ids each source gives that card.

    Sets match without regard to case and edge white space; where several
    match, the first in work-list order counts.  Records without a known set,
    a name or a number are left out."""
    sets = read_table(spark, tables_dir, "card_sets")
    stacked = None
    for source, (table, record_id, name, number, set_column, listed) in SOURCES.items():
        rows = read_optional(spark, tables_dir, table)
        if rows is None:
            continue
        slugs = sets.groupBy(F.lower(strip(listed)).alias("_set")).agg(F.min_by("set_slug", "list_seq").alias("set_slug"))
        cards = clean_raw(rows, table).select(
            F.lower(strip(set_column)).alias("_set"), F.nullif(F.lower(strip(name)), F.lit("")).alias("card_name"),
            F.nullif(canonical_number(F.regexp_replace(strip(number), r"\.0$", "")), F.lit("")).alias("card_number"),
            F.col(record_id).alias("record_id")).dropna(subset=["card_name", "card_number"])
        # Repeated crawls of a record go before the join.
        linked = cards.distinct().join(slugs, "_set").drop("_set").withColumn("source", F.lit(source))
        stacked = linked if stacked is None else stacked.unionByName(linked)
    if stacked is None:
        raise ValueError("no card source is present")
    cards = stacked.groupBy("set_slug", "card_name", "card_number")
    return cards.agg(
        *[F.array_sort(F.collect_set(F.when(F.col("source") == s, F.nullif("record_id", F.lit(""))))).alias(f"{s.removesuffix('s')}_ids")
          for s in SOURCES],
        F.count_distinct("source").cast("int").alias("n_sources"))


def _linked_sql(source: str) -> str:
    table, record_id, name, number, set_column, listed = SOURCES[source]
    plain = f"regexp_replace({_strip(number)}, '\\.0$', '')"
    return f"""SELECT s.set_slug, lower({_strip(name)}) AS card_name,
  CASE WHEN regexp_full_match({plain}, '[0-9]+') THEN regexp_replace({plain}, '^0+([0-9])', '\\1') ELSE {plain} END AS card_number,
  '{source}' AS source, {record_id} AS record_id
FROM (SELECT * EXCLUDE ({set_column}), lower({_strip(set_column)}) AS found FROM ({_clean_select(table)})) r
JOIN (SELECT lower({_strip(listed)}) AS found, arg_min(set_slug, list_seq) AS set_slug FROM card_sets GROUP BY ALL) s USING (found)"""


CARD_CROSSWALK_SQL = f"""WITH linked AS ({" UNION ALL ".join(_linked_sql(s) for s in SOURCES)})
SELECT set_slug, card_name, card_number,
  {", ".join(f"list_sort(coalesce(list(DISTINCT record_id) FILTER (WHERE source = '{s}' AND record_id <> ''), [])) AS {s.removesuffix('s')}_ids" for s in SOURCES)},
  CAST(count(DISTINCT source) AS INTEGER) AS n_sources
FROM linked WHERE card_name <> '' AND card_number <> '' GROUP BY ALL"""
