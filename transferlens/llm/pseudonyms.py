"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, network addresses,
dates and e-mail names are found by pattern and checked for validity.  Each is
read as a pair of numbers and put through a keyed Feistel network, which
permutes the valid values of its format: the result is a valid value of the
same shape, equal values get equal pseudonyms in every document, and whoever
lacks the key cannot go back.  All of it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# One pattern per format, tried in this order.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "address": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "date": r"(?:1[89]|20|21)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)",
    "social": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "card": r"\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
}
FOUND = r"(?<![A-Za-z0-9._%+-])(?:" + "|".join(PATTERNS.values()) + ")"


def keyed(key: str, *parts: Column) -> Column:
    """A 60-bit number that depends on the key and the parts."""
    secret = F.lit(key)
    return F.conv(F.substring(F.sha2(F.concat_ws("|", secret, *(p.cast("string") for p in parts), secret), 256), 1, 15), 16, 10).cast("long")


def feistel(key: str, kind: str, left: Column, right: Column, lefts: int | Column, rights: int | Column) -> Column:
    """Permute the pairs of ``left`` below ``lefts`` and ``right`` below ``rights``."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")),
        lambda pair, turn: F.when(
            turn % 2 == 1, F.struct(((pair.l + keyed(key, F.lit(kind), turn, pair.r)) % lefts).alias("l"), pair.r.alias("r"))
        ).otherwise(F.struct(pair.l.alias("l"), ((pair.r + keyed(key, F.lit(kind), turn, pair.l)) % rights).alias("r"))),
    )


def padded(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string, counted from its right end, whose last digit has weight 1."""
    return F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, i: total
        + F.when(i % 2 == 1, F.substring(F.reverse(digits), i, F.lit(1)).cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(F.reverse(digits), i, F.lit(1)).cast("int") + 1)
        ),
    )


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` in order."""
    return F.aggregate(
        F.split(shape, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda state, c: F.when(
            c.rlike(r"^\d$"), F.struct(F.concat(state.out, F.substring(digits, state.next, F.lit(1))).alias("out"), (state.next + 1).alias("next"))
        ).otherwise(F.struct(F.concat(state.out, c).alias("out"), state.next.alias("next"))),
        lambda state: state.out,
    )


def shifted_letters(text: Column, stream: Column) -> Column:
    """Move each ASCII letter or digit of ``text`` along its own alphabet by the matching pair of hex digits."""
    def moved(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(stream, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
        inside = lambda low, size: F.char(((F.ascii(c) - low + step) % size + low))
        return F.when(c.rlike("^[a-z]$"), inside(97, 26)).when(c.rlike("^[A-Z]$"), inside(65, 26)).when(c.rlike("^[0-9]$"), inside(48, 10)).otherwise(c)

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), moved), "")


def email_pseudonym(key: str, value: Column) -> Column:
    """Permute the letters and digits of the name before the @; the two halves key each other in turn."""
    name = F.substring_index(value, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")
    stream = lambda turn, other, length: F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), turn.cast("string"), length.cast("string"), other, F.lit(key)), 512)
    pair = F.aggregate(
        F.sequence(F.lit(1), F.lit(4)),
        F.struct(F.substring(name, F.lit(1), half).alias("l"), F.substring(name, half + 1, F.length(name)).alias("r")),
        lambda p, turn: F.when(turn % 2 == 1, F.struct(p.l.alias("l"), shifted_letters(p.r, stream(turn, p.l, F.length(p.r))).alias("r"))).otherwise(
            F.struct(shifted_letters(p.l, stream(turn, p.r, F.length(p.l))).alias("l"), p.r.alias("r"))
        ),
    )
    return F.concat(pair.l, pair.r, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value; a value that fails its format's check stays as it is."""
    is_kind = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    digits = F.regexp_replace(value, r"\D", "")

    octets = F.split(value, r"\.")
    word = lambda i: F.element_at(octets, i).cast("int") * 256 + F.element_at(octets, i + 1).cast("int")
    hosts = F.transform(
        F.array(feistel(key, "address", word(1), word(3), 65536, 65536)),
        lambda p: F.concat_ws(".", F.floor(p.l / 256), p.l % 256, F.floor(p.r / 256), p.r % 256),
    )[0]

    # A Gregorian cycle of 400 years has 146097 = 189 * 773 days; it covers 1800 to 2199.
    date = F.try_to_date(value, "yyyy-MM-dd")
    day = F.datediff(date, F.lit("1800-01-01").cast("date"))
    dates = F.transform(
        F.array(feistel(key, "date", F.floor(day / 773), day % 773, 189, 773)),
        lambda p: F.date_format(F.date_add(F.lit("1800-01-01").cast("date"), (p.l * 773 + p.r).cast("int")), "yyyy-MM-dd"),
    )[0]

    # Area 001 to 899 but not 666, group 01 to 99, serial 0001 to 9999.
    area = F.substring(digits, 1, 3).cast("int")
    group, serial = F.substring(digits, 4, 2).cast("int"), F.substring(digits, 6, 4).cast("int")
    social_ok = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = F.when(area > 666, area - 2).otherwise(area - 1)
    socials = F.transform(
        F.array(feistel(key, "social", rank * 99 + group - 1, serial - 1, 898 * 99, 9999)),
        lambda p: F.concat_ws(
            "-",
            padded(F.floor(p.l / 99) + F.when(F.floor(p.l / 99) >= 665, 2).otherwise(1), 3),
            padded(p.l % 99 + 1, 2),
            padded(p.r + 1, 4),
        ),
    )[0]

    # The issuer's first digit stays, the last digit is the check digit.
    size = F.length(digits)

    def card_body(n: int) -> Column:
        pair = feistel(key, f"card{n}", F.substring(digits, 2, n - 8).cast("long"), F.substring(digits, n - 6, 6).cast("long"), 10 ** (n - 8), 10**6)
        return F.transform(F.array(pair), lambda p: F.concat(F.substring(digits, 1, 1), padded(p.l, n - 8), padded(p.r, 6)))[0]

    bodies = F.coalesce(*(F.when(size == n, card_body(n)) for n in range(13, 20)))
    cards = F.transform(
        F.array(bodies), lambda body: refill(value, F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")))
    )[0]

    # Area and exchange of a valid number run from 200 to 999.  Those below 200 are replaced too, by others below
    # 200, so that valid numbers stay valid and no two numbers meet.  A leading country code stays.
    ten = F.right(digits, F.lit(10))
    area, exchange = F.substring(ten, 1, 3).cast("int"), F.substring(ten, 4, 3).cast("int")
    least = lambda part: F.when(part < 200, 0).otherwise(200)
    count = lambda part: F.when(part < 200, 200).otherwise(800)
    line = (exchange - least(exchange)) * 10000 + F.substring(ten, 7, 4).cast("int")
    numbers = F.transform(
        F.array(feistel(key, "phone", area - least(area), line, count(area), count(exchange) * 10000)),
        lambda p: refill(
            value,
            F.concat(
                F.when(F.length(digits) == 11, "1").otherwise(""),
                padded(p.l + least(area), 3),
                padded(F.floor(p.r / 10000) + least(exchange), 3),
                padded(p.r % 10000, 4),
            ),
        ),
    )[0]

    return (
        F.when(value.contains("@"), email_pseudonym(key, value))
        .when(is_kind("address"), hosts)
        .when(is_kind("date") & date.isNotNull(), dates)
        .when(is_kind("social") & social_ok, socials)
        .when(is_kind("phone"), numbers)
        .when(is_kind("card") & (luhn_sum(digits) % 10 == 0), cards)
        .otherwise(value)
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms under ``key``.

    Returns one row per input row: doc_id, text with every valid value
    replaced and all else untouched, and n_replaced.  A null text stays null
    with n_replaced 0.  Numbers that fail their check (a card's check digit, a
    date that does not exist) are left alone.  Repeated rows and null ids pass
    through; an empty table gives an empty result; other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    found = rows.withColumn("found", F.regexp_extract_all("text", F.lit(FOUND), F.lit(0)))
    made = found.withColumn("made", F.transform("found", lambda value: pseudonym(key, value)))
    gaps = F.split("text", FOUND, -1)
    text = F.when(F.size("found") > 0, F.array_join(F.flatten(F.zip_with(gaps, "made", lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), ""))
    return made.select(
        "doc_id",
        F.coalesce(text, "text").alias("text"),
        F.coalesce(F.size(F.filter(F.zip_with("found", "made", lambda a, b: a != b), lambda x: x)), F.lit(0)).cast("long").alias("n_replaced"),
    )
