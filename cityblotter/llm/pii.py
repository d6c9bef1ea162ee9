"""Personal data in texts: where it stands, how sure it is, and texts without it.

Regular expressions propose spans, checksums confirm them (Luhn for card numbers,
mod 97 for bank accounts), and words close by raise the score.  All of it runs as
DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span in which context words count.
CONTEXT_CHARS = 40
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds the leftmost, non-overlapping proposals; ``hint`` is a short
    text or pattern without which there are none.  Look-behinds and possessive
    quantifiers keep matching linear on long runs without changing what matches.
    ``score`` is what a confirmed span has by itself; a word of ``context`` shortly
    before it adds 0.3.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str


EMAIL = Kind(
    "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"
)
IP = Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.7, "ip|address|host|server")
CARD = Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", 0.8, "card|visa|credit|payment|pay")
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax")
IBAN = Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", r"[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank")
NATIONAL_ID = Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", 0.3, "ssn|social|security|id")
BASE_KINDS = (EMAIL, IP, CARD, PHONE)
KINDS = (*BASE_KINDS, IBAN, NATIONAL_ID)

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn checksum."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return (F.length(digits) > 0) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def mod97_valid(account: Column) -> Column:
    """Whether an account number (letters A-Z and digits) passes the mod 97 check."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - F.lit(ord("A") - 10)
        return F.when(c.rlike("[0-9]"), rest * 10 + c.try_cast("int")).otherwise(rest * 100 + letter) % 97

    return F.aggregate(F.split(moved, "(?!^)(?=.)"), F.lit(0), step) == 1


def _account(value: Column) -> Column:
    """The longest run of groups from the start that passes the mod 97 check; NULL if none does.

    A short word in capitals after an account number looks like its last group.
    """
    groups = F.split(value, " ")
    runs = F.transform(F.sequence(F.size(groups), F.lit(1)), lambda n: F.array_join(F.slice(groups, F.lit(1), n), " "))
    return F.get(F.filter(runs, lambda run: (F.length(run) >= 12) & mod97_valid(F.replace(run, F.lit(" "), F.lit("")))), 0)


def _confirmed(kind: Kind, value: Column) -> Column:
    """What of a proposal is personal data, or NULL."""
    if kind is IBAN:
        return _account(value)
    return F.when(_passes(kind, value), value)


def _passes(kind: Kind, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind is IP:
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind is CARD:
        return count.between(14, 19) & luhn_valid(_digits(value))
    if kind is PHONE:
        return count.between(10, 15)
    return F.lit(True)


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind: ``start``, ``rank``, ``end`` (code points, exclusive), ``kind``, ``score``.

    The text between two matches and the matches themselves, in turn, give the
    positions.  Only confirmed spans are gathered, so long lists of other numbers cost
    no more than their length.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    empty = F.array().cast("array<struct<start:int,value:string,before:string>>")

    def place(held: Column, pair: Column) -> Column:
        start = held["at"] + F.length(pair["gap"])
        before = F.lower(F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS))
        item = F.struct(start.alias("start"), pair["confirmed"].alias("value"), before.alias("before"))
        spans = F.when(pair["confirmed"].isNull(), held["spans"]).otherwise(F.concat(held["spans"], F.array(item)))
        return F.struct((start + F.length(pair["value"])).alias("at"), spans.alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    checked = F.transform(pairs, lambda p: F.struct(p["gap"].alias("gap"), p["value"].alias("value"), _confirmed(kind, p["value"]).alias("confirmed")))
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    kept = F.aggregate(checked, start, place, lambda held: held["spans"])
    score = lambda s: F.lit(kind.score) + F.when(s["before"].rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
    spans = F.transform(
        kept,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), (s["start"] + F.length(s["value"])).alias("end"),
            F.lit(kind.name).alias("kind"), F.least(F.lit(1.0), score(s)).alias("score"),
        ),
    )
    hinted = F.contains(text, F.lit(kind.hint)) if kind.hint == "@" else text.rlike(kind.hint)
    return F.when(hinted, spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>"))


def with_personal_data(docs: DataFrame, text_column: str = "text", spans_name: str = "spans") -> DataFrame:
    """Add the personal data found in each whole text as an array of spans, by position.

    Spans of different kinds may overlap.  A NULL or empty text has none.  A column
    already named ``spans_name`` is replaced; all others are kept.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.withColumn(spans_name, F.array(*[spans_of(text, kind, rank) for rank, kind in enumerate(KINDS)]))
    sure = F.filter(F.flatten(spans_name), lambda s: s["score"] >= MIN_SCORE)
    return found.withColumn(spans_name, F.array_sort(sure))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def cut(held: Column, span: Column) -> Column:
        gap = F.substring(text, held["at"] + 1, span["start"] - held["at"])
        shown = F.concat(held["out"], gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(
            F.greatest(held["at"], span["end"]).alias("at"),
            F.when(span["start"] >= held["at"], shown).otherwise(held["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda held: F.concat(held["out"], F.substring(text, held["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
