"""People matched across registrations, against a comparison of all pairs."""

import datetime as dt
import random
import unicodedata

from strata.plans.people import match_duplicate_customers

REGISTRATIONS = "registration_id long, cst_key string, cst_firstname string, cst_lastname string"
DAYS = [dt.date(1980, 1, 1), dt.date(1990, 5, 5)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def people(rows, births):
    """The smallest registration each one reaches, by comparing all pairs."""
    def name(r):
        text = unicodedata.normalize("NFC", r[2] + r[3]).lower()
        return "".join(c for c in text if c not in " \u00a0\t\r\n")

    days = {r[0]: {d for k, d in births if k == r[1] and k and d} for r in rows}
    person = {r[0]: r[0] for r in rows}
    usable = [r for r in rows if r[2] is not None and r[3] is not None]
    links = [(a[0], b[0]) for a in usable for b in usable if days[a[0]] & days[b[0]] and one_edit(name(a), name(b))]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(person[a], person[b])
            changed |= person[a] != low or person[b] != low
            person[a] = person[b] = low
    return {(i, p, sum(q == p for q in person.values())) for i, p in person.items()}


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, f"K{rng.randrange(60)}", "".join(rng.choices("abé", k=rng.randrange(4))),
             "".join(rng.choices("ab C", k=rng.randrange(4)))) for i in range(120)]
    # Made-up names: decomposed accents, a space that doesn't break, missing parts and long chains.
    rows += [(200, "K1", "Ren\u00e9", "Blanc"), (201, "K1", "Rene\u0301", "Bla\u00a0nk"), (202, "K1", None, "Blanc"),
             (203, "K1", "Rene", None), (204, None, "Rene", "Blanc"), (205, "none", "Rene", "Blanc"), (206, "K1", "", "")]
    rows += [(300 + i, "K2", "x" * i, "yyyyy") for i in range(12)]
    births = [(f"K{i}", DAYS[i % 2]) for i in range(50)] + [("K3", DAYS[0]), ("K1", DAYS[1]), ("K50", None), (None, DAYS[0])]
    got = match_duplicate_customers(spark.createDataFrame(rows, REGISTRATIONS),
                                    spark.createDataFrame(births, "cid string, bdate date"))
    assert {tuple(r) for r in got.collect()} == people(rows, births)


def test_no_registrations(spark):
    births = spark.createDataFrame([("K1", DAYS[0])], "cid string, bdate date")
    assert match_duplicate_customers(spark.createDataFrame([], REGISTRATIONS), births).collect() == []
