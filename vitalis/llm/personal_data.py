"""Personal data in texts, found with SQL functions only.

Regular expressions propose spans, checksum and range tests confirm them, and words just
before a span adjust its score.  Spans of the base kinds (email, ip, card, phone) that pass
their test always count; the other kinds need a score of at least ``MIN_SCORE``.

All patterns are possessive and start at the edge of a run of their characters, so a
match takes time in proportion to its length also in long runs of digits or letters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.7
CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn checksum: from the right, every second one counts double."""
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        double = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number passes mod-97: the first four characters go last and letters count from 10."""
    text = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, 1, 4))

    def add(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """``hint`` is a plain string without which a text can't match; ``context`` a pattern for the words before a span.
    ``tails`` are patterns of what may follow a value and look like its end: a match that fails the test is tried without.
    """

    name: str
    pattern: str
    test: object = None
    hint: str | None = None
    score: float = 1.0
    context: str | None = None
    base: bool = True
    tails: tuple[str, ...] = ()


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", hint=".",
         test=lambda v: v.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")),
    # A run of single digits with at most one space or hyphen between them, taken whole.
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", test=passes_luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", hint="+",
         test=lambda v: F.length(_digits(v)).between(9, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         test=passes_mod97, score=0.8, context=r"(?i)\b(iban|account|konto|compte|cuenta)\b", base=False,
         tails=(r"\x20[A-Z0-9]{1,4}$", r"(?:\x20[A-Z]{1,4})+$")),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", hint="-", score=0.4,
         test=lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), context=r"(?i)\b(ssn|social security|tax id)\b", base=False),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+(?![A-Za-z0-9])", score=0.4,
         context=r"(?i)(password|passwd|secret|token|api[ _-]?key)[\x20\"']*[:=][\x20\"']*$", base=False),
    Kind("access_key", r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", hint="AKIA", score=0.8, base=False),
)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of a kind, left to right.  Their places follow from the lengths of the text between them."""
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")

    def with_places(own: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            start = state["at"] + F.length(F.element_at(own["gaps"], place))
            value = F.element_at(own["values"], place)
            return F.struct((start + F.length(value)).alias("at"), F.concat(state["found"], F.array(F.struct(
                F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                value.alias("value"), F.lit(kind.score).cast("double").alias("score")))).alias("found"))

        return F.aggregate(F.sequence(F.lit(1), F.size(own["values"])), F.struct(F.lit(0).alias("at"), none.alias("found")),
                           step, lambda state: state["found"])

    # As a lambda's argument, both lists are made once for a text, not once for every match.
    found = F.element_at(F.transform(F.array(F.struct(values.alias("values"), gaps.alias("gaps"))), with_places), 1)
    if kind.tails:
        def without_tail(span: Column) -> Column:
            value = F.when(kind.test(span["value"]), span["value"])
            for tail in kind.tails:
                shorter = F.regexp_replace(span["value"], tail, "")
                value = value.when(kind.test(shorter), shorter)
            return span.withField("value", value)

        found = F.filter(F.transform(found, without_tail), lambda span: span["value"].isNotNull())
        found = F.transform(found, lambda span: span.withField("end", span["start"] + F.length(span["value"])))
    elif kind.test:
        found = F.filter(found, lambda span: kind.test(span["value"]))
    if kind.context:
        def score(span: Column) -> Column:
            width = F.least(span["start"], F.lit(CONTEXT_CHARS))
            before = F.substring(text, span["start"] - width + 1, width)
            return span.withField("score", F.lit(kind.score) + F.when(before.rlike(kind.context), 0.4).otherwise(0.0))

        found = F.transform(found, score)
    if not kind.base:
        found = F.filter(found, lambda span: span["score"] >= MIN_SCORE)
    possible = text.rlike(kind.pattern) if kind.hint is None else F.contains(text, F.lit(kind.hint)) & text.rlike(kind.pattern)
    return F.when(possible, found).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``spans`` to documents: kind, start, end (code points, end exclusive), value and score of each span.

    Spans are ordered by kind as in ``KINDS``, then by start.  Spans of one kind don't
    overlap; those of different kinds may.  Needs ``text``; an input column ``spans`` is
    replaced.  Null and empty texts have none (an empty array).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("spans", F.concat(*[_spans(text, kind) for kind in KINDS]))


def span_list(spans: str | Column, base_only: bool = False) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    if base_only:
        spans = F.filter(spans, lambda s: s["kind"].isin([kind.name for kind in KINDS if kind.base]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_spans(spans: str | Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
