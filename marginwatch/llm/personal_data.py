"""Finding personal data: patterns propose spans, checksums confirm them, context scores them.

Every step is a built-in column expression, so texts never leave the JVM.  Repetitions in
the patterns are possessive and start at the edge of a run, so that a text of one very
long run is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A proposed span counts from this score on.
LEAST_SCORE = 0.5
# Code points before a span, and after it, in which context words are looked for.
CONTEXT = 48
# Spans gathered in one list before it joins the others: a list is copied whenever it grows.
RUN = 64


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid Luhn check digit."""
    digits = F.reverse(digits_of(value))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number's letters and digits leave 1 when divided by 97."""
    plain = F.upper(F.regexp_replace(value, "[^A-Za-z0-9]", ""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def fold(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), fold) == 1


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits_of(value)).between(least, most)


PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap test that a text may hold any; ``check`` drops proposed spans that
    fail it; ``score`` is what a checked span scores, and a context word nearby adds 0.3.
    """

    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] | None
    score: float
    context: str


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.7, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{PART}(?:\.{PART}){{3}}$"), 0.5, r"\bip\b|host|server|address|login"),
    Kind("card", r"[0-9][0-9\x20-]{10}", r"[0-9]++(?:[\x20-][0-9]++)*+", lambda v: has_digits(12, 19)(v) & passes_luhn(v), 0.7, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(9, 15), 0.6, "phone|call|tel|mobil|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", passes_mod_97, 0.7, "iban|account|bank|konto|cuenta|compte"),
    Kind("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", None, 0.3, r"\bssn\b|social security"),
    Kind("local_phone", r"[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}", r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[\x20.-]?\(?)[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", None, 0.3, "phone|call|tel|mobil|fax"),
)
# Spans of these kinds are reported on their own as well, whatever the context.
BASE = tuple(k.name for k in KINDS[:4])
SPAN = "array<struct<start:int,kind:int,end:int,score:double>>"


def _last(value: Column) -> Column:
    """The end of ``value`` that still counts as context."""
    return F.right(value, F.lit(CONTEXT))


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """The spans of one kind in ``text``, leftmost first, none overlapping another."""
    # Each match takes up where the last one ended, so the lengths add up to positions, and
    # what is kept of the text before a span comes from the matches before it.
    step = F.lit(rf"\G((?s:.*?))({kind.pattern})(?=((?s:.{{0,{CONTEXT}}})))")
    parts = [F.regexp_extract_all(text, step, F.lit(i)).alias(name) for i, name in enumerate(("gap", "hit", "after"), 1)]
    matches = F.arrays_zip(*parts)
    place = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["hit"])
        before = _last(F.concat(state["tail"], _last(match["gap"])))
        span = F.struct(start.alias("start"), end.alias("end"), match["hit"].alias("hit"), before.alias("before"), match["after"].alias("after"))
        return F.struct(end.alias("at"), _last(F.concat(before, match["hit"])).alias("tail"), F.concat(state["found"], F.array(span)).alias("found"))

    def gather(found: Column) -> Column:
        def add_run(runs: Column, first: Column) -> Column:
            last = F.element_at(runs, -1)
            state = F.struct(last["at"].alias("at"), last["tail"].alias("tail"), F.array().cast(place).alias("found"))
            return F.concat(runs, F.array(F.aggregate(F.slice(found, first, F.lit(RUN)), state, add)))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(place).alias("found"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(RUN))
        return F.flatten(F.transform(F.aggregate(firsts, F.array(start), add_run), lambda run: run["found"]))

    # As the only element of a list, the matches are extracted once and not for every run.
    found = F.transform(F.array(matches), gather)[0]
    if kind.check:
        found = F.filter(found, lambda s: kind.check(s["hit"]))

    def scored(s: Column) -> Column:
        near = F.lower(F.concat_ws("\n", s["before"], s["after"]))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), score.alias("score"))

    likely = F.filter(F.transform(found, scored), lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.hint), likely.cast(SPAN)).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``spans``, ordered by start, then kind.

    A span is (start, kind, end, score): code points from 0, the end exclusive, and the
    kind as its number in :data:`KINDS`.  Null and empty texts have no spans.  Repeated
    rows are judged alike, and other columns are ignored.
    """
    text = F.col("text")
    read = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    return read.select("doc_id", F.array_sort(F.concat(*[_spans(text, i, k) for i, k in enumerate(KINDS)])).alias("spans"))


def listed(spans: Column) -> Column:
    """``spans`` as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document, how many spans of each base kind it has, their digest, and all spans as text."""

    def number_of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    counts = [number_of(i).alias(f"n_{name}") for i, name in enumerate(BASE)]
    scores = F.array_join(F.transform("spans", lambda s: F.format_number(s["score"], 1)), ",")
    found = find_personal_data(docs)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), scores.alias("scores"))
