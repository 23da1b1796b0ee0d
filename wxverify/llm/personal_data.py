"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their score.

Everything runs as Spark expressions on one document at a time, without a shuffle.  The patterns never try one
stretch of text twice: they use possessive repeats and begin only where a run begins, so a text that is a single
long run of digits or letters takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a span in which context words count.
CONTEXT_CHARS = 48
#: Matches whose lengths are summed together.
BLOCK = 256
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


#: How many characters an account number has without spaces, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])" for length, countries in ACCOUNT_LENGTHS.items()
)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, score before context, words that make it likelier, and a sign it can't do without.

    With ``step``, the pattern takes only so many characters and holds the whole span in its first group, so that a
    span that isn't confirmed doesn't hide one that begins inside it.
    """

    name: str
    pattern: str
    score: float
    words: tuple[str, ...]
    sign: str = ""
    step: int = 0


#: The order of the kinds is the order of their spans in a document.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("mail", "contact", "write"),
        "@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, ("ip", "address", "host", "server")),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        0.7,
        ("card", "visa", "credit", "payment"),
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, ("phone", "tel", "call", "mobile"), "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_ACCOUNTS})).{{4}}", 0.8, ("iban", "account", "bank"), step=4),
)
#: Kinds that the base counts and the base digest cover.
BASE = ("email", "ip", "card", "phone")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(match: Column) -> Column:
    """Whether the digits in ``match`` pass the Luhn checksum."""

    def worth(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    worths = F.transform(F.split(F.reverse(_digits(match)), ""), worth)
    return F.aggregate(worths, F.lit(0), lambda total, value: total + value) % 10 == 0


def mod97_valid(match: Column) -> Column:
    """Whether an account number in ``match`` passes the mod-97 checksum: letters count as 10 to 35, country last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def _confirmed(kind: Kind, match: Column) -> Column:
    digits = F.char_length(_digits(match))
    return {
        "email": F.lit(True),
        "ip": F.regexp_like(match, F.lit(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$")),
        "card": luhn_valid(match),
        "phone": digits.between(8, 15),
        "iban": mod97_valid(match),
    }[kind.name]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), 0)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind; starts and ends count code points, the end isn't part of the span.

    Splitting the text by the same pattern gives what lies between the matches, and the lengths of both add up to
    positions.  They are summed in blocks, so that the work doesn't grow with the square of the matches.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.step else 0))
    taken = lambda match: F.lit(kind.step) if kind.step else F.char_length(match)
    near = F.lit(rf"(?<![a-z])(?:{'|'.join(kind.words)})")

    def spans(parts: Column) -> Column:
        lengths = F.transform(parts["found"], lambda m, i: F.char_length(F.get(parts["gaps"], i)) + taken(m))
        return _let(lengths, lambda each: _let(
            F.transform(F.sequence(F.lit(0), F.floor(F.size(each) / BLOCK).cast("int")), lambda k: _sum(F.slice(each, k * BLOCK + 1, BLOCK))),
            lambda blocks: F.transform(parts["found"], lambda m, i: span(parts["gaps"], each, blocks, m, i)),
        ))

    def span(gaps: Column, each: Column, blocks: Column, match: Column, i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        more = F.char_length(match) - taken(match)
        end = _sum(F.slice(blocks, F.lit(1), block)) + _sum(F.slice(each, block * BLOCK + 1, i % BLOCK + 1)) + more
        after = F.substr(F.get(gaps, i + 1), more + 1, F.lit(CONTEXT_CHARS))
        around = F.lower(F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.lit(" "), after))
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(F.regexp_like(around, near), 0.2).otherwise(0.0))
        return F.when(_confirmed(kind, match), F.struct(
            F.lit(kind.name).alias("kind"), (end - F.char_length(match)).alias("start"), end.alias("end"), score.alias("score")
        ))

    proposed = _let(F.struct(found.alias("found"), F.split(text, kind.pattern).alias("gaps")), spans)
    possible = F.contains(text, F.lit(kind.sign)) if kind.sign else F.regexp_like(text, F.lit(kind.pattern))
    return F.when(possible, F.array_compact(proposed)).otherwise(F.array().cast(SPANS))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every span of personal data in the whole text of each document.

    Takes ``doc_id`` and ``text``; returns ``doc_id`` and ``spans``, an array of kind, start, end and score in the
    order of ``KINDS``, then of position.  Null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.concat(*[_spans(text, kind) for kind in KINDS]).alias("spans"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds per document, and its spans as text and as a digest."""
    spans = personal_data(docs)
    written = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return spans.select(
        "doc_id",
        *[count(name) for name in BASE],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )
