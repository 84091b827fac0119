"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardforge.llm.texts import add_columns, strings

KINDS = ["email", "ip", "card", "phone", "iban", "national_id"]

# How likely a confirmed span is personal before its neighbourhood is read.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}

# Words near a span that speak for its kind, and words that speak against any.
FOR = {
    "email": "mail|contact|write|reach",
    "ip": "ip|address|server|host|login",
    "card": "card|visa|mastercard|credit|debit|payment|cvv",
    "phone": "phone|call|tel|mobile|fax|whatsapp",
    "iban": "iban|bank|account|transfer",
    "national_id": "ssn|social security|national id|passport|insurance",
}
AGAINST = "example|sample|dummy|version|isbn|order|tracking"
REACH = 40
FOR_WORDS = {kind: re.compile(rf"\b(?:{words})\b", re.I) for kind, words in FOR.items()}
AGAINST_WORDS = re.compile(rf"\b(?:{AGAINST})\b", re.I)

# Kinds beyond the four basic ones count only from this score on.
LEAST_SCORE = 0.5

# Possessive repeats and looks behind keep every pattern linear in the text; the matches are the
# leftmost ones that do not overlap, because each repeat takes whole runs of its characters.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")

# Countries by the length of their bank numbers, spaces not counted.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# What follows the country and check digits: groups of four and a shorter last one, with or without spaces.
IBAN_RESTS = {
    country: re.compile(rf"(?: ?[A-Z0-9]{{4}}){{{size // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{size % 4}}}" if size % 4 else "") + "(?![A-Za-z0-9])")
    for size, countries in IBAN_SIZES.items()
    for country in countries.split()
}
OTHER_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Every second digit from the right doubled, digits summed: a multiple of ten."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(code: str) -> bool:
    """The country and check digits moved to the end, letters as numbers: one more than a multiple of 97."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Spans around each @ sign, so a long run of letters is read once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        reversed_part = LOCAL_PART.match(text[free:at][::-1])
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if reversed_part.end() and domain:
            found.append((at - reversed_part.end(), domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def bank_numbers(text: str) -> list[tuple[int, int]]:
    """Spans of bank numbers, each as long as its country's are, whatever words or numbers follow."""
    found, free = [], 0
    for head in IBAN.finditer(text):
        start = head.start()
        rest = IBAN_RESTS.get(head[0][:2], OTHER_IBAN_REST).match(text, head.end())
        if start >= free and rest and mod_97(head[0] + rest[0]):
            free = rest.end()
            found.append((start, free))
    return found


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All (kind, start, end, score) of a text, by kind, then start; code points, end exclusive."""
    found = [("email", a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
        found += [("iban", *span) for span in bank_numbers(text)]
        found += [("national_id", *m.span()) for m in NATIONAL_ID.finditer(text)]
    scored = []
    for kind, start, end in found:
        near = text[max(0, start - REACH) : start] + " " + text[end : end + REACH]
        score = BASE_SCORE[kind] + 0.3 * bool(FOR_WORDS[kind].search(near)) - 0.3 * bool(AGAINST_WORDS.search(near))
        score = round(min(1.0, max(0.0, score)), 2)
        if kind in KINDS[:4] or score >= LEAST_SCORE:
            scored.append((kind, start, end, score))
    return scored


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Append ``spans``: kind, start, end and score of each piece of personal data.

    A null or empty text has no spans.  Rows are independent, so repeated rows get equal spans.
    An existing column ``spans`` is replaced.
    """

    def compute(part):
        names = ("kind", "start", "end", "score")
        return [pa.array([[dict(zip(names, s)) for s in find_spans(t)] for t in strings(part.column("text"))], _ARROW_SPANS)]

    return add_columns(docs, compute, [T.StructField("spans", SPANS)], keep)


def mask(text: str) -> str:
    """The text with each piece of personal data replaced by its kind; spans that overlap become one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:] if at else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``; a null text stays null.

    ``n_chars``, where the table has it, follows the new text.
    """

    def compute(part):
        return [pa.array([None if t is None else mask(t) for t in part.column("text").to_pylist()], pa.string())]

    masked = add_columns(docs, compute, [T.StructField("text", T.StringType())])
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)
