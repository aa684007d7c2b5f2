"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Card numbers must pass their check digit, network addresses and dates must
exist; other digits stay.  A card number may stand among other numbers: every run
of digits is searched for it, from each start and in each length.  Where only
other digits bound it, it must also begin and be as long as an issuer's numbers,
as one in ten of all numbers passes the check digit.

Telephone numbers are those with a country code after a plus sign or before an
area code in brackets, North American ones in groups, and ones in groups that
begin with a zero.  Dates have a four-digit year first or last, a two-digit year
after slashes, or the month's English name.  In 05/06/2020 the month comes first,
in 13/06/2020 the day.

A value goes through a Feistel network: half of its
characters shift the other half by amounts that a keyed digest gives, in turns.
Digits stay digits and letters stay letters, different values stay different,
and equal values get equal pseudonyms in every document.  Card numbers get a new
check digit; dates and network addresses are permuted as numbers and stay valid.

Defined cases: null stays null and an empty text stays empty; texts without such
values stay as they are; repeated rows change alike; an empty table gives an
empty result.  Extra columns pass through ``pseudonymise`` untouched.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitflow.llm.matches import pieces

ROUNDS = 6
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PHONE = "|".join((
    r"(?<![0-9+])\+?[0-9]{1,3}[ .-]?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    r"(?:(?<![0-9+])\+?1[ .-]?)?(?:\([2-9][0-9]{2}\)[ .-]?|(?<![0-9])[2-9][0-9]{2}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    r"(?<![0-9+])\+[1-9](?:[ ./-]?\(?[0-9]\)?){7,14}(?![0-9])",
    r"(?:\(0[1-9][0-9]{0,4}\)|(?<![0-9.,])0[1-9][0-9]{0,4}(?=[ ./-]))(?:[ ./-]?[0-9]){5,8}(?![0-9])"))
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])(?!\.[0-9])"
_MONTH = "January|February|March|April|May|June|July|August|September|October|November|December"
_SHORT = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_YEAR, _TWO, _ONE = "(?:19|20)[0-9]{2}", "[0-9]{2}", "[0-9]{1,2}"
#: How dates are written, and the pattern that each is read and written by; the first that gives a date counts.
DATES = (
    *((f"{_YEAR}{c}{_TWO}{c}{_TWO}", f"yyyy{d}MM{d}dd") for c, d in (("-", "-"), ("/", "/"), (r"\.", "."))),
    *((f"{a}{c}{b}{c}{_YEAR}", f"{x}{d}{y}{d}yyyy")
      for c, d in (("/", "/"), ("-", "-"), (r"\.", "."))
      for a, b, x, y in ((_TWO, _TWO, "MM", "dd"), (_TWO, _TWO, "dd", "MM"), (_ONE, _ONE, "M", "d"), (_ONE, _ONE, "d", "M"))
      if d != "." or x[0] == "d"),
    *((f"{a}/{b}/{_TWO}", f"{x}/{y}/yy")
      for a, b, x, y in ((_TWO, _TWO, "MM", "dd"), (_TWO, _TWO, "dd", "MM"), (_ONE, _ONE, "M", "d"), (_ONE, _ONE, "d", "M"))),
    *((p.replace("@", f"(?:{names})"), f.replace("@", letters))
      for names, letters in ((_MONTH, "MMMM"), (_SHORT, "MMM"))
      for p, f in ((f"@ {_ONE}, {_YEAR}", "@ d, yyyy"), (f"@ {_ONE} {_YEAR}", "@ d yyyy"), (f"{_ONE} @ {_YEAR}", "d @ yyyy"),
                   (f"{_ONE}-@-{_YEAR}", "d-@-yyyy"))))
DATE = f"(?<![0-9A-Za-z/-])(?<![0-9][.])(?:{'|'.join(dict.fromkeys(p for p, _ in DATES))})(?![0-9/-])(?![.][0-9])"
DIGITS = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,}+"
#: Beginnings and lengths of issuers' numbers.
ISSUED = (r"4[0-9 -]*", (16, 19)), (r"(?:5[ -]?[1-5]|2[ -]?[2-7])[0-9 -]*", (16,)), (r"3[ -]?[47][0-9 -]*", (15,)), (
    r"3[ -]?[0689][0-9 -]*", (14,)), (r"(?:6|3[ -]?5)[0-9 -]*", (16, 19))
ANY = "|".join((EMAIL, DATE, PHONE, ADDRESS))
#: Dates are numbered from here; the range is a square, so two halves span it exactly.
FIRST_DATE, SIDES = "1900-01-01", (271, 271)
#: Dates with two digits for the year are numbered within their century.
FIRST_SHORT, SHORT_SIDES = "2000-01-01", (75, 487)


def _digest(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def _number(digest: Column, below: int) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % below


def _turns(left: Column, right: Column, step) -> Column:
    """Feistel turns: the right half goes left, the left half is shifted by it and goes right."""
    return F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))), F.struct(left.alias("left"), right.alias("right")),
        lambda s, turn: F.struct(s["right"].alias("left"), step(s["left"], s["right"], turn).alias("right")))


def permute_text(value: Column, key: str) -> Column:
    """Permute digits among digits and ASCII letters among letters; other characters stay in place."""

    def shifted(half: Column, digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, i % 31 * 2 + 1, 2), 16, 10).cast("int")
            kinds = ((r"^[0-9]$", 48, 10), (r"^[a-z]$", 97, 26), (r"^[A-Z]$", 65, 26))
            out = c
            for pattern, first, size in kinds:
                out = F.when(c.rlike(pattern), F.char((F.ascii(c) - first + by) % size + first)).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _turns(F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value)),
                    lambda a, b, turn: shifted(a, _digest(key, turn, b)))
    return F.concat(halves["left"], halves["right"])


def _check_sum(digits: Column) -> Column:
    """The weighted digit sum of a card number: every second digit from the right, after the last, counts twice."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
            i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda total, x: total + x)


def _new_card(value: Column, key: str) -> Column:
    new = permute_text(F.substring(value, F.lit(1), F.length(value) - 1), key)
    last = (10 - _check_sum(F.concat(F.regexp_replace(new, "[ -]", ""), F.lit("0"))) % 10) % 10
    return F.concat(new, last.cast("string"))


def _card_at(run: Column, at: Column) -> Column:
    """The longest card number that begins at a place of a run of digits, or null."""
    rest = F.substring(run, at, F.lit(40))
    before = F.when(at > 1, F.substring(run, at - 1, F.lit(1))).otherwise("")
    numbers = F.array(*[F.regexp_extract(rest, f"^[0-9](?:[ -]?[0-9]){{{n - 1}}}", 0) for n in range(19, 12, -1)])

    def valid(number: Column) -> Column:
        digits = F.regexp_replace(number, "[ -]", "")
        after = F.substring(rest, F.length(number) + 1, F.lit(1))
        issued = F.lit(False)
        for begins, lengths in ISSUED:
            issued = issued | (number.rlike(f"^{begins}$") & F.length(digits).isin(*lengths))
        alone = ~before.rlike("[0-9]") & ~after.rlike("[0-9]")
        return (F.length(number) > 0) & (alone | issued) & (_check_sum(digits) % 10 == 0)

    return F.get(F.filter(numbers, valid), F.lit(0))


def _cards(run: Column, key: str) -> Column:
    """A run of digits as (old, new) parts in order, where card numbers have a new one."""
    part = "array<struct<old:string,new:string>>"

    def step(done: Column, at: Column) -> Column:
        found = F.transform(F.array(F.when(at >= done["next"], _card_at(run, at))), lambda card: F.when(
            card.isNotNull(), F.struct(
                (at + F.length(card)).alias("next"),
                F.concat(done["parts"], F.array(
                    F.struct(*[F.substring(run, done["next"], at - done["next"]).alias(c) for c in ("old", "new")]),
                    F.struct(card.alias("old"), _new_card(card, key).alias("new")))).alias("parts"))).otherwise(done))
        return F.get(found, F.lit(0))

    start = F.struct(F.lit(1).alias("next"), F.array().cast(part).alias("parts"))
    return F.aggregate(F.sequence(F.lit(1), F.length(run) - 12), start, step, lambda done: F.concat(done["parts"], F.array(
        F.struct(*[F.substring(run, done["next"], F.length(run)).alias(c) for c in ("old", "new")]))))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    halves = _turns(part[0] * 256 + part[1], part[2] * 256 + part[3],
                    lambda a, b, turn: ((a + _number(_digest(key, turn, b), 65536)) % 65536).cast("int"))
    new = F.concat_ws(".", *[x.cast("int").cast("string") for h in (halves["left"], halves["right"])
                             for x in (F.floor(h / 256), h % 256)])
    return F.when(F.forall(part, lambda p: p < 256), new).otherwise(value)


def _new_day(day: Column, key: str, first: str, sides: tuple[int, int]) -> Column:
    """Permute the dates of a range; the halves take turns, so their sizes do too."""
    first = F.lit(first).cast("date")
    number = F.datediff(day, first)

    def step(a: Column, b: Column, turn: Column) -> Column:
        side = F.when(turn % 2 == 0, sides[0]).otherwise(sides[1])
        return ((a + _number(_digest(key, turn, b), side)) % side).cast("int")

    halves = _turns(F.floor(number / sides[1]).cast("int"), (number % sides[1]).cast("int"), step)
    return F.date_add(first, (halves["left"] * sides[1] + halves["right"]).cast("int"))


def _date(value: Column, key: str) -> Column:
    """The new date in the form of the old one; the value itself if there is no such date."""
    read = F.array(*[F.when(value.rlike(f"^{p}$"), F.struct(F.try_to_date(value, f).alias("day"), F.lit(k).alias("form")))
                     for k, (p, f) in enumerate(DATES)])
    short = [k for k, (_, f) in enumerate(DATES) if f.endswith("/yy")]
    moved = F.transform(F.slice(F.filter(read, lambda d: d["day"].isNotNull()), 1, 1), lambda d: F.struct(
        F.when(d["form"].isin(*short), _new_day(d["day"], key, FIRST_SHORT, SHORT_SIDES)).otherwise(
            _new_day(d["day"], key, FIRST_DATE, SIDES)).alias("day"), d["form"].alias("form")))
    written = F.transform(moved, lambda d: F.coalesce(*[
        F.when(d["form"] == k, F.date_format(d["day"], f)) for k, (_, f) in enumerate(DATES)]))
    return F.coalesce(F.get(written, F.lit(0)), value)


def pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym; the value itself if it fails its check."""
    local = F.substring_index(value, "@", 1)
    return (F.when(F.contains(value, F.lit("@")), F.concat(permute_text(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .otherwise(permute_text(value, key)))


def _replaced(text: Column, pattern: str, new_parts) -> Column:
    """The text as (old, new) parts in order; ``new_parts`` gives those of a match."""
    hits, around = pieces(text, pattern)
    gaps = F.transform(around, lambda gap: F.array(F.struct(gap.alias("old"), gap.alias("new"))))
    parts = F.transform(hits, new_parts)
    return F.flatten(F.zip_with(gaps, parts, lambda gap, hit: F.when(hit.isNull(), gap).otherwise(F.concat(gap, hit))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text`` and add ``n_replaced``."""
    text = F.col("text")
    parts = F.when(text.rlike(ANY), _replaced(text, ANY, lambda v: F.array(
        F.struct(v.alias("old"), pseudonym(v, key).alias("new"))))).otherwise(
        F.array(F.struct(text.alias("old"), text.alias("new"))))
    # Card numbers are looked for in what the other patterns left.
    both = F.flatten(F.transform("_found", lambda p: F.when(
        (p["old"] == p["new"]) & p["old"].rlike(DIGITS), _replaced(p["old"], DIGITS, lambda v: _cards(v, key))).otherwise(F.array(p))))
    found = docs.withColumn("_found", F.when(text.rlike(f"{ANY}|{DIGITS}"), parts)).withColumn(
        "_found", F.when(F.col("_found").isNotNull(), both))
    changed = F.size(F.filter("_found", lambda p: p["old"] != p["new"]))
    return found.withColumn("n_replaced", F.when(F.col("_found").isNotNull(), changed).otherwise(0).cast("long")).withColumn(
        "text", F.when(F.col("n_replaced") > 0, F.array_join(F.transform("_found", lambda p: p["new"]), "")).otherwise(
            F.col("text"))).drop("_found")


def pseudonymise_documents(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """The ``documents`` that hold personal values, with pseudonyms in their place.

    Whoever knows the key can undo the pseudonyms.  It is taken from the session's
    ``spark.unitflow.pseudonym.key``; without that a new one is drawn and
    forgotten, so values stay linked within this result only.
    """
    key = key or spark.conf.get("spark.unitflow.pseudonym.key", None) or secrets.token_hex(32)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key).filter("n_replaced > 0").select("doc_id", "n_replaced", "text")
