"""Personal data in text: patterns propose spans, checksums confirm them, words before them add to the score.

Everything is built from Spark SQL functions. The patterns only use repetitions that Java's
matcher runs in a loop and never tries twice from inside one run of characters, so a text that is
one long run of letters or digits costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = r"A-Za-z0-9._%+-"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a text of digits has a right Luhn check digit."""
    size = F.length(number)

    def add(total: Column, i: Column) -> Column:
        digit = number.substr(size - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``sure`` is its score without a context word; each adds 0.3."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    sure: float


#: In the order of the spans. The first four are found wherever their check passes.
KINDS = (
    # Starts where a run of address characters starts, or where the last address ended within one.
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
                  r"[A-Za-z0-9.-]+?(?=\.\.|\.?(?![A-Za-z0-9.-]))",
         lambda m: F.lit(True), "mail|contact|write|address", 0.7),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"), r"\bip\b|address|host|server|login", 0.6),
    Kind("card", r"[0-9](?=(?:[ -]?[0-9]){12})[0-9 -]*?(?![ -]?[0-9])",
         lambda m: F.when(F.length(digits(m)) <= 19, luhn(digits(m))).otherwise(False),
         "card|visa|master|amex|credit|pay", 0.6),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(9, 15), "phone|tel|call|mobile|fax|fon", 0.6),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod97, "iban|account|bank|konto|transfer", 0.7),
    # Its form alone proves nothing: it needs a context word to reach the threshold.
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), "ssn|social security|tax id|national id", 0.3),
)
BASE_KINDS = ("email", "ip", "card", "phone")
#: Score from which a span counts.
THRESHOLD = 0.5
#: Characters before a span that are searched for context words.
CONTEXT = 40


def _located(text: Column, found: Column, kind: Kind) -> Column:
    """The valid matches of ``kind`` with their places: the texts between matches give the offsets."""

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        near = F.lower(F.substring(pair["gap"], -CONTEXT, CONTEXT)).rlike(kind.context)
        score = F.lit(kind.sure) + F.when(near, 0.3).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        good = F.when(pair["match"].isNull(), False).otherwise(kind.valid(pair["match"]) & (score >= THRESHOLD))
        spans = F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.split(text, kind.pattern, -1), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    none = F.array().cast(SPAN_TYPE)
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) == 0, none).otherwise(F.aggregate(pairs, first, step, lambda s: s["spans"]))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` and an array ``into`` of ``kind, start, end, score``, by kind, then by start.

    Offsets count code points from 0, ``end`` exclusive. Matches of one kind never overlap; those
    of different kinds may. NULL and empty texts have an empty array. A column named ``into`` is
    replaced; all others stay as they are.
    """
    kept = [c for c in docs.columns if c != into]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.select("*", *(F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(k.name) for k in KINDS))
    spans = F.concat(*(_located(F.col("text"), F.col(k.name), k) for k in KINDS))
    return found.select("row", spans.alias("spans")).select("row.*", F.col("spans").alias(into))


def mask_personal_data(docs: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans become one mask, named for the first. Texts without any stay as they are,
    NULL included. In masked rows the column ``length``, if named, gets the new text's characters.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = find_personal_data(packed, "text", "spans")
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.col("text").substr(state["at"] + 1, span["start"] - state["at"])
        out = F.when(apart, F.concat(state["out"], gap, F.lit("<"), span["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    rest = F.aggregate(in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.col("text").substr(s["at"] + 1, F.length("text"))))
    masked = F.when(F.size("spans") == 0, F.col("text")).otherwise(rest)
    done = found.select("row", "spans", masked.alias("text"))
    values = {c: F.col("row")[c] for c in docs.columns} | {text: F.col("text")}
    if length in values:
        counted = F.length("text").cast(docs.schema[length].dataType)
        values[length] = F.when(F.size("spans") == 0, values[length]).otherwise(counted)
    return done.select(*(value.alias(c) for c, value in values.items()))
