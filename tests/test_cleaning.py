"""Column rules on small rows built here, including odd values."""

from pyspark.sql import functions as F

from cardforge.functions import cleaning as C
from cardforge.operators import stats


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_price(spark):
    got = one_col(spark, ["$3,820.21", "-$5", "$10 - $20", ".5", "", "N/A", "1.2.3", ".", None, "US $3.10", "1."],
                  C.clean_price)
    assert got == [3820.21, 5.0, 1020.0, 0.5, None, None, None, None, None, 3.10, 1.0]


def test_listing_title(spark):
    titles = ["Ember Fox [1st Edition] #4", "Ember Fox #4 [Shadowless]", "Ember Fox #H12", "Ember #4 Promo",
              "Fox#7", None, "  Tab\tName #12  "]
    assert one_col(spark, titles, C.listing_name) == [
        "Ember Fox", "Ember Fox", "Ember Fox #H12", "Ember #4 Promo", "Fox", None, "Tab\tName"]
    assert one_col(spark, titles, C.listing_number) == ["4", "4", None, "4", "7", None, "12"]
    assert one_col(spark, titles, lambda c: C.listing_flag(c, "[1st Edition]")) == [
        True, False, False, False, False, False, False]
    assert one_col(spark, titles, lambda c: C.listing_flag(c, "[Shadowless]")) == [
        False, True, False, False, False, False, False]


def test_slug_name(spark):
    got = one_col(spark, ["pokemon-base-set-2", "pokemon-ex", "pokemon-o'neil-1st"], C.slug_name)
    assert got == ["Base Set 2", "Ex", "O'neil 1st"]


def test_first_listed(spark):
    assert one_col(spark, ["Fire,Water", "Basic", "", None, ",x"], C.first_listed) == ["Fire", "Basic", None, None, ""]


def test_lenient_number_and_date(spark):
    assert one_col(spark, ["120", " 60 ", "120?", "", None, "-3.5", "1e5"], C.lenient_number) == [
        120.0, 60.0, None, None, None, -3.5, None]
    years = one_col(spark, ["2000/01/09", "2000-10-10", "TBA", "2001/02/30", None, "1999/1/9", "2000-1-5"],
                    C.release_year)
    assert years == [2000, 2000, None, None, None, 1999, None]


def test_card_key(spark):
    df = spark.createDataFrame([("  Ember FOX\t", "Base Set", "4.0"), ("Ember Fox", "Base Set", None),
                                (None, "Base Set", "4"), ("Ember Fox", "Base Set", "004"), ("A", "B", "sv1.0")],
                               "n string, s string, k string")
    got = [r[0] for r in df.select(C.card_key("n", "s", "k")).collect()]
    assert got == ["ember fox|base set|4", "ember fox|base set|nan", None, "ember fox|base set|004", "a|b|sv1"]


def test_null_tokens_and_canonical_numbers(spark):
    got = one_col(spark, ["NA", "n/a", "", "Na", " NA", "004", "000", "4a"], lambda c: C.canonical_number(C.null_tokens(c)))
    assert got == [None, None, None, "Na", " NA", "4", "0", "4a"]


def test_grade_totals(spark):
    rows = spark.createDataFrame([(1, ["n", "1,200", "-", "7"]), (2, [str(i) for i in range(1, 12)]), (3, [])],
                                 "row_seq long, cells array<string>")
    got = {r["row_seq"]: r for r in stats.grade_totals(rows).collect()}
    assert (got[1]["total"], got[1]["grade_10"], got[1]["n_grades"], got[1]["grades"]) == (1207, 0, 2, {2: 1200, 4: 7})
    assert got[2]["total"] == sum(range(1, 12)) and got[2]["grade_10"] == 10 and got[2]["n_grades"] == 11
    assert (got[3]["total"], got[3]["grade_7"]) == (0, 0)


def test_first_five_before_validation(spark):
    # Six made-up candidates of one search; the second is priced 0.
    rows = [("q", "SOLD_LISTINGS", i, i, f"t{i}", "$0" if i == 2 else "$1.50") for i in range(1, 7)]
    df = spark.createDataFrame(rows, "search_query string, data_source string, item_pos int, row_seq long, "
                                     "listing_title string, price_text string")
    kept = stats.valid_listings(stats.first_candidates(df))
    assert sorted(r["item_pos"] for r in kept.collect()) == [1, 3, 4, 5]


def test_fallback_only_without_valid_sold_rows(spark):
    rows = [("a", "SOLD_LISTINGS", 1, 1, "s", "$2"), ("a", "PRICE_ESTIMATES", 1, 2, None, "$3"),
            ("b", "SOLD_LISTINGS", 1, 3, "s", "$0"), ("b", "PRICE_ESTIMATES", 1, 4, None, "$4")]
    df = spark.createDataFrame(rows, "search_query string, data_source string, item_pos int, row_seq long, "
                                     "listing_title string, price_text string")
    got = sorted((r["search_query"], r["data_source"], r["listing_title"]) for r in stats.sold_rows(df).collect())
    assert got == [("a", "SOLD_LISTINGS", "s"), ("b", "PRICE_ESTIMATES", "b")]
