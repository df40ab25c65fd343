"""Detection of personal data: patterns propose, checksums confirm, context adjusts.

Everything runs as Spark SQL expressions.  A kind's pattern cuts the text into the matches and
the pieces between them; running sums of their lengths give each match its position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantifiers are possessive and runs are entered at their start only (or where the last match
# ended), so that a pattern reads each character a bounded number of times.
_LOCAL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![+0-9A-Za-z.()-])\(?0[0-9]{1,4}\)?[\x20/-][0-9]{2,4}(?:[\x20-]?[0-9]{2,4}){1,3}(?![0-9A-Za-z])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Score of a confirmed match, and the words that raise it when they stand just before.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.95, "local_phone": 0.3}
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|address|server|host",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|call|mobile|fax|tel",
    "iban": "iban|account|konto|compte|cuenta",
    "local_phone": "phone|call|mobile|fax|tel",
}
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.4
THRESHOLD = 0.6
_BLOCK = 512


def _running_sums(values: Column) -> Column:
    """Sum of all earlier values, for each value; in blocks, so that long arrays stay cheap."""
    def sums(xs: Column) -> Column:
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(xs, start, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x))

    last = F.greatest(F.ceil(F.size(values) / F.lit(_BLOCK)) - 1, F.lit(0)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last),
                         lambda b: sums(F.slice(values, b * _BLOCK + 1, _BLOCK)))
    bases = sums(F.transform(blocks, lambda s: F.element_at(s, -1)))
    bases = F.slice(bases, 1, F.size(bases) - 1)
    return F.flatten(F.zip_with(blocks, bases, lambda s, base: F.transform(
        F.slice(s, 1, F.size(s) - 1), lambda x: x + base)))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    n = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: acc + F.when(
        (n - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.get(F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
              F.substring(digits, i, F.lit(1)).cast("int"))))
    return total % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an IBAN (spaces allowed) has remainder 1, letters counting from A = 10."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(acc: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, acc * 100 + code - 55).otherwise(acc * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        digits = _digits(match)
        return F.length(digits).between(12, 19) & luhn(digits)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod_97(match)
    return F.lit(True)


# What a text must contain for a kind's pattern to be worth running.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def spans_of_kind(text: Column, kind: str) -> Column:
    """array<struct<start, rank, end, kind, score>> of one kind's spans, in text order.

    Positions count code points; `end` is exclusive.
    """
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    before = F.slice(between, 1, F.size(between) - 1)
    steps = F.zip_with(found, before, lambda m, b: (F.length(m) + F.length(b)).cast("long"))
    items = F.arrays_zip(found.alias("match"), before.alias("before"), _running_sums(steps).alias("at"))
    rank = list(PATTERNS).index(kind)

    def span(x: Column) -> Column:
        start = x["at"] + F.length(x["before"])
        near = F.lower(F.right(x["before"], F.lit(CONTEXT_CHARACTERS)))
        score = SCORES[kind] + F.when(near.rlike(CONTEXT[kind]), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                        (start + F.length(x["match"])).alias("end"), F.lit(kind).alias("kind"),
                        F.least(score, F.lit(1.0)).alias("score"))

    good = F.filter(items, lambda x: x["match"].isNotNull() & _confirmed(kind, x["match"]))
    spans = F.transform(good, span)
    if kind not in BASE_KINDS:
        spans = F.filter(spans, lambda s: s["score"] >= THRESHOLD)
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>")
    possible = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else F.lit(True)
    return F.when(possible & text.rlike(pattern), spans).otherwise(none)


def find_personal_data(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add `spans`: all personal data in whole texts, by start and then kind.

    Kinds: email, ip (parts up to 255), card (12 to 19 digits passing Luhn), phone
    (international, 9 to 15 digits), and two more: iban (mod-97) and local_phone, which only
    counts after a word such as "phone".  Within a kind, matches are the leftmost ones that
    do not overlap; a match that fails its check is dropped without another try.

    A null or empty text has no spans.  Rows are neither dropped nor merged, so repeated rows
    repeat.  A column named `spans` is replaced.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    all_spans = reduce(lambda a, b: F.concat(a, b), [spans_of_kind(text, k) for k in PATTERNS])
    return docs.withColumn("spans", F.array_sort(all_spans))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
