"""Personal data in texts, found with column expressions only.

A regular expression per kind proposes spans, a validator confirms them (digit
counts, address ranges, the Luhn check of card numbers, the mod-97 check of bank
accounts), and words near a span adjust its score.  Kinds that a pattern alone
identifies are always reported; the others need enough score.

Matches are marked by a control character on both sides and the text is split
there, which gives their places as running sums of lengths.  The patterns repeat
single characters, never groups, so long runs of digits or dots neither exhaust
the stack nor take quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm import corpus, spans

MARK, OTHER = "\x01", "\x02"
#: Characters before and after a span in which context words count.
BEFORE, AFTER = 48, 24
BLOCK = 64
MIN_SCORE = 0.6


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _address(value: Column) -> Column:
    """Every part is at most 255, however many zeros lead it."""
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"\A(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))


def _card(value: Column) -> Column:
    return F.length(digits(value)).between(16, 19) & F.call_function("luhn_check", digits(value))


def _mod_97(value: Column) -> Column:
    """Country and check digits move to the end, letters count from 10, and the whole number leaves 1."""
    account = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(account, 5, 34), F.substring(account, 1, 4))
    number = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
                       lambda left, c: ((left * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97).cast("int"))
    return F.length(account).between(15, 34) & (rest == 1)


class Kind(NamedTuple):
    """``needs`` is a character without which a text has no match; ``score`` is reached by pattern and validator alone."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    words: str
    score: float
    base: bool = True
    needs: str = ""


#: Characters of a bank account number by country.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Accounts as long as their country prescribes, so that a following word stays out; then any others of groups of four.

    Those others don't run on into an account of known length.
    """
    def known(size: int, countries: str) -> str:
        groups, rest = divmod(size - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"

    end = "(?![A-Za-z0-9])"
    exact = f"(?:{'|'.join(known(*c) for c in ACCOUNT_COUNTRIES.items())}){end}"
    other = rf"[A-Z]{{2}}[0-9]{{2}}(?:(?:\x20(?!{exact}))?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?{end}"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{exact}|{other})"


LOCAL, LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[{LABEL}]++\.[{LABEL}][{LABEL}.]*?(?<=[{LABEL}])(?![{LABEL}])(?!\.[{LABEL}])",
         lambda v: F.lit(True), "mail|contact|write", 0.9, needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address, "address|host|server|login", 0.7, needs="."),
    Kind("card", r"[0-9][0-9\x20-]*?(?<=[0-9])(?![0-9])(?![\x20-][0-9])", _card, "card|credit|visa|pay", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(8, 15), "phone|call|mobile|fax", 0.7, needs="+"),
    Kind("iban", _account_pattern(), _mod_97,
         "iban|account|bank|konto", 0.8, base=False),
    Kind("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"),
         "ssn|social|security|tax", 0.4, base=False, needs="-"),
)


def _sums(lengths: Column) -> Column:
    """Sums of ``lengths`` before each block of BLOCK; running sums of single lengths would take quadratic time."""
    blocks = F.transform(F.sequence(F.lit(0), F.size(lengths) - 1, F.lit(BLOCK)),
                         lambda i: _total(F.slice(lengths, i + 1, BLOCK)))
    return F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def _spans(kind: Kind, parts: Column, lengths: Column, sums: Column) -> Column:
    """Confirmed spans among ``parts``, whose odd places hold the matches."""

    def span(i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        start = F.get(sums, block) + _total(F.slice(lengths, block * BLOCK + 1, i % BLOCK))
        near = F.concat_ws(" ", F.right(F.get(parts, i - 1), F.lit(BEFORE)), F.left(F.get(parts, i + 1), F.lit(AFTER)))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.get(lengths, i)).alias("end"),
                        F.lit(kind.base).alias("base"), F.get(parts, i).alias("value"),
                        (F.lit(kind.score) + F.when(F.lower(near).rlike(kind.words), 0.3).otherwise(0.0)).alias("score"))

    matches = F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2))
    confirmed = F.filter(matches, lambda i: kind.valid(F.get(parts, i)))
    return F.filter(F.transform(confirmed, span), lambda s: s["base"] | (s["score"] >= MIN_SCORE))


SPAN = "array<struct<kind: string, start: long, end: long, base: boolean, value: string, score: double>>"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of every whole text, by kind, then start.

    Spans are in code points; ``base`` marks the kinds that are reported whatever their
    score.  A null or empty text has no spans; repeated rows give repeated rows; other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.translate(corpus.text_or_empty(), MARK, OTHER)
    marked = lambda k: F.split(F.regexp_replace("body", k.pattern, f"{MARK}$0{MARK}"), MARK)
    has = lambda k: F.contains("body", F.lit(k.needs)) if k.needs else F.lit(True)
    parts = documents.select(F.col("doc_id").cast("long"), text.alias("body")).select(
        "doc_id", *[F.when(has(k), marked(k)).alias(k.name) for k in KINDS])
    matched = lambda k, column: F.when(F.size(k.name) > 1, column)
    sized = parts.select("*", *[matched(k, F.transform(k.name, lambda part: F.length(part))).alias(f"{k.name}_lengths") for k in KINDS])
    placed = sized.select("*", *[matched(k, _sums(F.col(f"{k.name}_lengths"))).alias(f"{k.name}_sums") for k in KINDS])
    found = [F.coalesce(matched(k, _spans(k, *map(F.col, (k.name, f"{k.name}_lengths", f"{k.name}_sums")))).cast(SPAN),
                        F.array().cast(SPAN)) for k in KINDS]
    return placed.select("doc_id", F.concat(*found).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, checksum and places of the personal data in every document."""
    found = find_personal_data(corpus.read(spark, folder, "documents"))
    return spans.digest(found, [k.name for k in KINDS if k.base])
