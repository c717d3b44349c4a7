"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monokey.llm.texts import map_texts

#: Kinds whose pattern and check alone decide; their spans are always reported.
CERTAIN = ("email", "ip", "card", "phone")
#: All kinds, in the order of the reported spans.
KINDS = (*CERTAIN, "iban", "national_id")
#: Score of a confirmed span before its context is read.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
#: Words within CONTEXT characters before a span that raise its score by RAISE.
HINTS = {
    "email": r"mail|contact|write|reach",
    "ip": r"ip|address|host|server|login",
    "card": r"card|visa|master|credit|debit|pay",
    "phone": r"phone|tel|call|mobile|fax|contact",
    "iban": r"iban|bank|account|transfer|konto",
    "national_id": r"ssn|social security|national id|tax id|passport",
}
CONTEXT, RAISE, LOWEST = 40, 0.3, 0.5

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# The possessive forms and look-behinds match what the plain patterns do, in linear time.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
#: Characters of an account number by its country, without spaces.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
HINT_WORDS = {kind: re.compile(words, re.I) for kind, words in HINTS.items()}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(iban: str) -> bool:
    """An account number with its first four characters at the end and letters as 10 to 35 leaves 1."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers, also with capitals or digits right before or after them.

    A number has its country's length; of other countries it is the longest that passes the check.
    """
    found, at = [], 0
    while start := IBAN.search(text, at):
        first, at = start.start(), start.start() + 1
        ends = [i + 1 for i in range(first, start.end()) if text[i] != " "]
        size = IBAN_SIZES.get(text[first : first + 2])
        for end in ends[size - 1 : size] if size else ends[:13:-1]:
            after = text[end : end + 1]
            if not (after.isascii() and after.isalnum()) and mod97(text[first:end]):
                found.append((first, end))
                at = end
                break
    return found


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long words cost nothing extra."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[last:at]
        name = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if name else None
        if domain:
            found.append((at - name, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    return found


def proposals(text: str) -> dict[str, list[tuple[int, int]]]:
    """Confirmed spans of each kind."""
    found = dict.fromkeys(KINDS, ())
    if "@" in text:
        found["email"] = emails(text)
    small = lambda part: len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255
    found["ip"] = [m.span() for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    found["card"] = [m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    found["iban"] = ibans(text)
    found["national_id"] = [m.span() for m in NATIONAL_ID.finditer(text)]
    return found


def find_spans(text: str) -> list[Span]:
    """All reported spans of a text, by kind and start; offsets are code points, ends exclusive."""
    spans = []
    for kind, places in proposals(text).items():
        for start, end in places:
            hinted = HINT_WORDS[kind].search(text, max(0, start - CONTEXT), start)
            score = min(1.0, PRIOR[kind] + RAISE * bool(hinted))
            if kind in CERTAIN or score >= LOWEST:
                spans.append(Span(kind, start, end, score))
    return spans


def mask(text: str) -> str:
    """The text with every reported span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``found``, an array of (kind, start, end, score), for every row.

    A null text counts as empty; a text without personal data has an empty array.
    """

    def make():
        return lambda texts: [[[s._asdict() for s in find_spans((t or b"").decode())] for t in texts]]

    return map_texts(docs, id_col, text_col, "found array<struct<kind: string, start: bigint, end: bigint, score: double>>", make)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text; null texts stay null."""

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(mask, na_action="ignore")

    return docs.withColumn(text_col, masked(F.col(text_col).cast("string")))


def span_list(found: Column) -> Column:
    """Spans as kind:start:end, joined with commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(*kinds))


def personal_data_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, span list and a digest of the pattern-decided spans for every document."""
    spans = personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in CERTAIN]
    return spans.select("doc_id", *counts, F.sha2(span_list(of_kinds(*CERTAIN)), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
