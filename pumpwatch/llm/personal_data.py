"""Personal data in texts, as Spark expressions only.

Regular expressions propose spans, checksums (Luhn, ISO 7064 mod 97) and value
ranges confirm them, and words near a span adjust its score.

The patterns use possessive loops and start only where a match can start, so
that a very long run of digits or letters is read once.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.expressions import let

#: Characters before and after a span in which context words count, and the score from which a span is reported.
CONTEXT, REPORTED = 40, 0.7


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _within(found: Column, least: int, most: int) -> Column:
    return F.length(_digits(found)).between(least, most)


def mod_97(found: Column) -> Column:
    """True if an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    code = F.upper(F.regexp_replace(found, "[^0-9A-Za-z]", ""))
    moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(
        (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)) == 1


def letter_of_23(found: Column) -> Column:
    """True if the letter stands at the place that the number leaves modulo 23."""
    place = (_digits(found).cast("int") % 23 + 1).cast("int")
    return F.substring(F.lit("TRWAGMYFPDXBNJZSQVHLCKE"), place, F.lit(1)) == F.right(found, F.lit(1))


def key_of_97(found: Column) -> Column:
    """True if the last two of fifteen digits are 97 less the rest modulo 97."""
    digits = _digits(found)
    return F.substring(digits, 14, 2).cast("int") == 97 - F.substring(digits, 1, 13).cast("long") % 97


def weighted_11(found: Column) -> Column:
    """True if ten digits, weighted 10 to 1, have a sum divisible by 11."""
    digits = F.split(_digits(found), "")
    return F.aggregate(F.sequence(F.lit(1), F.lit(10)), F.lit(0),
                       lambda total, k: total + (11 - k) * F.coalesce(F.try_element_at(digits, k).try_cast("int"), F.lit(0))) % 11 == 0


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, validator, score of a valid match, and words that add to it."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    words: str | None = None


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Reported whenever they are valid.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda found: found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda found: _within(found, 16, 19) & F.call_function("luhn_check", _digits(found))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: _within(found, 8, 15)),
)
#: Reported if checksum and context together give enough certainty.
MORE_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", mod_97, 0.8, "iban|account|konto|compte|cuenta"),
    Kind("secret", r"\b[0-9a-f]{32,64}\b", lambda found: F.lit(True), 0.4, "token|secret|password|passwort|api.?key"),
    Kind("device", r"\b[0-9]{2}-?[0-9]{6}-?[0-9]{6}-?[0-9]\b", lambda found: F.call_function("luhn_check", _digits(found)), 0.4, "imei|device|handset|ger\u00e4t"),
    Kind("dni", r"\b[0-9]{8}-?[A-HJ-NP-TV-Z]\b", letter_of_23, 0.6, "dni|nif|identidad"),
    Kind("nir", r"\b[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}\b", key_of_97, 0.6, "s\u00e9curit\u00e9 sociale|insee|\\bnir\\b"),
    Kind("nhs", r"\b[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}\b", weighted_11, 0.4, "\\bnhs\\b|patient"),
)


def spans_of(text: Column, kind: Kind) -> Column:
    """Array of (kind, start, end, score, value) of one kind in ``text``, in order; places in code points, end exclusive.

    Splitting at the pattern gives the texts between the matches, and so the
    matches' places.
    """
    def place(found: Column) -> Column:
        between = F.split(text, kind.pattern, -1)
        empty = F.expr("array() :: array<struct<start: int, end: int, near: string, value: string>>")

        def add(done: Column, pair: Column) -> Column:
            start = done["at"] + F.length(pair["before"])
            end = start + F.length(pair["value"])
            near = F.concat(F.right(pair["before"], F.lit(CONTEXT)), F.lit("\n"), F.left(pair["after"], F.lit(CONTEXT)))
            span = F.struct(start.alias("start"), end.alias("end"), near.alias("near"), pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("before"), found.alias("value"),
                             F.slice(between, F.lit(2), F.size(found)).alias("after"))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])

    def scored(span: Column) -> Column:
        near = F.lit(0.0)
        if kind.words:
            near = F.when(span["near"].rlike(f"(?i)(?:{kind.words})"), 0.4).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        (F.lit(kind.score) + near).alias("score"), span["value"].alias("value"))

    nothing = F.expr("array() :: array<struct<kind: string, start: int, end: int, score: double, value: string>>")
    reported = lambda found: F.filter(F.transform(F.filter(place(found), lambda span: kind.valid(span["value"])), scored),
                                      lambda span: span["score"] >= REPORTED)
    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, reported(found)).otherwise(nothing))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """Return (id, one array of spans per kind) for each row of ``docs``.

    Matches of a kind are the leftmost ones that do not overlap; one that fails
    its validator is dropped and not tried again at another length. Null texts
    are empty; repeated rows are searched each; other columns are not read; an
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", *(spans_of(F.col("text"), kind).alias(kind.name) for kind in kinds))


def document_personal_data(spark, folder: str) -> DataFrame:
    """Per document of ``folder``: spans by kind, counted, hashed and listed."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda kinds: F.array_join(F.transform(
        F.concat(*(F.col(kind.name) for kind in kinds)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("id").alias("doc_id"), *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
                        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"), listed(BASE_KINDS + MORE_KINDS).alias("spans"),
                        sum((F.size(kind.name) for kind in BASE_KINDS + MORE_KINDS), F.lit(0)).cast("long").alias("n_spans"))
