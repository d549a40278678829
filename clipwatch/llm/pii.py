"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them.

All loops inside the patterns are possessive and start at the beginning of a run of digits, so long
runs of digits cost time in proportion to their length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.llm.text import indices, running_sum, total

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Characters of an account number by country, without spaces.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
#: The country, two check digits and as many letters or digits as it has, single spaces allowed.  A fixed
#: length keeps the match from running on into the word or number that follows.
IBAN = (
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())
    + r")(?![A-Za-z0-9])"
)
#: Cards shorter than those of the base rule, and phone numbers without a country code.
SHORT_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,14}+(?![\x20-]?[0-9])"
LOCAL_PHONE = r"(?<![0-9+(])(?<![0-9+(][\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])"

CARD_WORDS = r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b"
PHONE_WORDS = r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono)\b"
ACCOUNT_WORDS = r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"


def luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check."""
    digits = F.reverse(F.regexp_replace(text, "[^0-9]", ""))

    def value(i: Column) -> Column:
        digit = F.substring(digits, i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return total(F.transform(indices(F.length(digits)), value)) % 10 == 0


def mod97(text: Column) -> Column:
    """Whether an account number passes the mod-97 check: its first four characters moved to the
    end and letters read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i + 1, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(indices(F.length(turned)), F.lit(0), step) == 1


def _digits(least: int, most: int):
    return lambda text: F.length(F.regexp_replace(text, "[^0-9]", "")).between(least, most)


def _octets(text: Column) -> Column:
    """Whether all four parts are at most 255, whatever their number of leading zeros."""
    return ~text.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2(?:5[6-9]|[6-9][0-9]))(?:\.|$)")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match that passes ``valid`` scores ``score``; ``context`` words within ``CONTEXT_CHARS``
    characters before it add ``CONTEXT_SCORE``.  Spans that score at least ``LEAST_SCORE`` count.
    """

    name: str
    pattern: str
    valid: object
    score: float = 1.0
    context: str = ""


CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.5
LEAST_SCORE = 0.75

BASE_KINDS = (
    Kind("email", EMAIL, lambda text: F.lit(True)),
    Kind("ip", IP, _octets),
    Kind("card", CARD, luhn, context=CARD_WORDS),
    Kind("phone", PHONE, _digits(8, 15), context=PHONE_WORDS),
)
MORE_KINDS = (
    Kind("iban", IBAN, mod97, 0.8, ACCOUNT_WORDS),
    Kind("short_card", SHORT_CARD, luhn, 0.4, CARD_WORDS),
    Kind("local_phone", LOCAL_PHONE, _digits(10, 10), 0.4, PHONE_WORDS),
)


def spans_of(text: Column, kind: Kind) -> Column:
    """Accepted spans of one kind in order: structs of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``score``.  Matches do not overlap; a match that fails its check is passed over."""
    gaps = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    advance = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))

    def span(match: Column, at: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            first = F.greatest(F.lit(0), at - CONTEXT_CHARS)
            near = F.substring(text, (first + 1).cast("int"), (at - first).cast("int")).rlike(kind.context)
            score += F.when(near, CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.when(kind.valid(match), at).alias("start"),
            (at + F.length(match)).alias("end"),
            score.alias("score"),
        )

    # A match starts after all earlier gaps and matches and the gap before it.
    starts = F.zip_with(running_sum(advance), F.slice(gaps, F.lit(1), F.size(found)), lambda s, gap: s + F.length(gap))
    spans = F.filter(
        F.zip_with(found, starts, span), lambda s: s.start.isNotNull() & (s.score >= LEAST_SCORE)
    )
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return F.when(text.rlike(kind.pattern), spans).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text: ``doc_id``, ``base`` and ``more``, arrays of spans.

    ``base`` holds the kinds of ``BASE_KINDS``, found by pattern and checksum alone; ``more`` those of
    ``MORE_KINDS``, some of which need a context word.  Spans are in the order of kind, then start.
    A null or empty text has none.  Every row is judged by itself, so repeated rows repeat their result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    both = docs.select("doc_id", text.alias("_text"))
    column = F.col("_text")
    return both.select(
        "doc_id",
        F.concat(*(spans_of(column, k) for k in BASE_KINDS)).alias("base"),
        F.concat(*(spans_of(column, k) for k in MORE_KINDS)).alias("more"),
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
