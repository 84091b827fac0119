"""Column expressions that clean card fields.

Everything here builds Catalyst expressions, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a raw table treats as a missing value (the default
# missing-value markers of common CSV readers), matched exactly.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# White space at either end of a text: tabs, line breaks and no-break spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKEN_LIST = ", ".join(sql_literal(t) for t in MISSING_TOKENS)


def null_tokens_sql(expr: str) -> str:
    """SQL form of ``null_tokens`` (one expression for the whole rule)."""
    return f"CASE WHEN {expr} IN ({_TOKEN_LIST}) THEN NULL ELSE {expr} END"


def canonical_number_sql(expr: str) -> str:
    """SQL form of ``canonical_number``."""
    return f"CASE WHEN {expr} RLIKE '^[0-9]+\\\\z' THEN regexp_replace({expr}, '^0+(?=[0-9])', '') ELSE {expr} END"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space (not only spaces) from both ends."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def null_tokens(c: str | Column) -> Column:
    """A cell equal to a missing-value token becomes null."""
    c = col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def canonical_number(c: str | Column) -> Column:
    """All-digit card numbers lose leading zeros ('004' -> '4', '000' -> '0')."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), F.regexp_replace(c, r"^0+(?=[0-9])", "")).otherwise(c)


def clean_price(c: str | Column) -> Column:
    """Keep only ASCII digits and dots, then read a number.

    Signs are lost and ranges fuse ('-$5' is 5.0, '$10 - $20' is 1020.0); an
    empty remainder or one that is not a number ('1.2.3', '.') is null.
    """
    digits = F.regexp_replace(col(c), r"[^0-9.]", "")
    valid = digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(valid, digits.try_cast("double"))


def listing_number(full_name: str | Column) -> Column:
    """Digits of the first '#digits' anywhere in a listing title."""
    return F.nullif(F.regexp_extract(col(full_name), r"#([0-9]+)", 1), F.lit(""))


def listing_flag(full_name: str | Column, tag: str) -> Column:
    """True when the title carries the exact, case-sensitive tag."""
    return F.coalesce(col(full_name).contains(tag), F.lit(False))


def listing_name(full_name: str | Column) -> Column:
    """Card name of a listing title.

    Each bracket group with its padding becomes one space, a trailing
    '#digits' goes, and the result is trimmed.
    """
    no_tags = F.regexp_replace(col(full_name), r"(?U)\s*\[.*?\]\s*", " ")
    no_number = F.regexp_replace(no_tags, r"(?U)\s*#[0-9]+\s*$", "")
    return strip(no_number)


def slug_name(slug: str | Column) -> Column:
    """Display name of a set slug: 'pokemon-base-set-2' -> 'Base Set 2'."""
    return F.initcap(F.replace(F.replace(col(slug), F.lit("pokemon-"), F.lit("")), F.lit("-"), F.lit(" ")))


# A gallery caption: '#4 - Name'.
CAPTION_PATTERN = r"^#([0-9]+)\s*-\s*(.+)"
# An article link title: 'Name · Set (CODE) #4'; \w is Unicode-aware.
CITATION_PATTERN = r"(?U)^(.+?)\s*·\s*(.+?)\s*\((\w+)\)\s*#([0-9]+)"


def full_size_image(url: str | Column) -> Column:
    """Thumbnail links become full-size links; applying twice changes nothing."""
    return F.replace(col(url), F.lit(".thumb.png"), F.lit(".png"))


def first_listed(c: str | Column) -> Column:
    """Text before the first comma of a comma-joined list, untrimmed.

    Null or empty gives null; a value that starts with a comma gives ''.
    """
    c = col(c)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(F.substring_index(c, ",", 1))


def lenient_number(c: str | Column) -> Column:
    """A plain decimal number (sign, digits, fraction) or null ('120?' -> null)."""
    t = strip(col(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def lenient_date(c: str | Column) -> Column:
    """A calendar date written y/m/d with slashes, or ISO yyyy-MM-dd; else null."""
    c = col(c)
    slash = F.when(c.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_date(c, "yyyy/M/d"))
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(slash, iso)


def release_year(c: str | Column) -> Column:
    return F.year(lenient_date(c)).cast("int")


def exact_mean(c: str | Column) -> Column:
    """Mean of a column whose values carry at most six decimals (prices,
    scores), summed as exact decimals and divided once, so the result does
    not depend on the order rows are added in.  An aggregate expression."""
    c = col(c)
    return F.sum(c.cast("decimal(32,6)")).cast("double") / F.count(c)


def contains_word(c: str | Column, word: str) -> Column:
    """Case-insensitive substring test; null gives false."""
    return F.coalesce(F.lower(col(c)).contains(word.lower()), F.lit(False))


def card_key(name: str | Column, set_name: str | Column, number: str | Column) -> Column:
    """Canonical cross-source card key 'name|set|number'.

    Name and set are trimmed and lower-cased; the number is trimmed and loses
    one trailing '.0', keeping its case.  A missing number reads 'nan'; a
    missing name or set makes the whole key null, so such rows never match.
    """
    num = col(number)
    num_part = F.when(num.isNull(), F.lit("nan")).otherwise(F.regexp_replace(strip(num), r"\.0$", ""))
    return F.concat(F.lower(strip(name)), F.lit("|"), F.lower(strip(set_name)), F.lit("|"), num_part)
