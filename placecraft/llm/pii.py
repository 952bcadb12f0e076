"""Format-preserving pseudonyms for personal data, as SQL expressions.

Values are found by pattern and checked (card and bank account numbers by
their check digits, dates by the calendar, addresses by their range).  Each is
then permuted among the values of its own format by a Feistel network under a
secret key: half of the value is shifted by a keyed hash of the other half,
round after round.
Equal values get equal pseudonyms in every document, different values of one
format get different ones, and everything around them stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placecraft.llm.buffers import free_name

_ROUNDS = 8

EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = (
    r"(?<![\d/.-])(?:\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![/.-]?\d)"
)
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)"
CARD = r"(?<!\d)(?<!\d[.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![.-]?\d)"
#: A phone number ends where another value begins, so that both are found.
_OTHER_VALUE = rf" (?:{ADDRESS}|{DATE}|{SOCIAL})"
#: A space within a phone number, not the one before a card number.
_GAP = r"(?! \d{4}(?: \d{4} \d{4} \d{4}| \d{6} \d{5})(?! ?\d)) "
#: Numbers without a country code in the usual groups; all but the first start with 0.
_SPACED = (
    rf"(?:\d{{3}} \d{{3}}{_GAP}\d{{4}}|0\d{{1,2}}{_GAP}\d{{4}}{_GAP}\d{{4}}|0\d{{3}} \d{{3}}{_GAP}\d{{3,4}}"
    r"|0\d{4} \d{3} \d{3}|0\d(?: \d\d){4}|0\d{2,4} \d{6,8})(?![/.-]?\d)"
)
PHONE = (
    r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\d)"
    rf"|\+\d(?:(?!{_OTHER_VALUE})[ .()-]{{0,2}}\d){{9}}(?:(?!{_OTHER_VALUE}| {_SPACED})[ .()-]{{0,2}}\d){{0,5}}(?!\d)"
    rf"|\+\d(?:(?!{_OTHER_VALUE})[ .()-]{{0,2}}\d){{7,8}}(?!\d)"
    r"|(?<![\d.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![.-]?\d)"
    rf"|(?<![\d.-]){_SPACED}"
)
#: Countries by the length of their international bank account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = (
    r"(?<![0-9A-Za-z])(?=[A-Z]{2}\d\d)(?:"
    + "|".join(rf"(?:{names})\d\d(?: ?[0-9A-Z]){{{size - 4}}}" for size, names in _IBAN_COUNTRIES.items())
    + r")(?![0-9A-Za-z])"
)
ACCESS_KEY = r"(?<![0-9A-Za-z])A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])"
#: A password has a digit, which prose after the word seldom has.
PASSWORD = r"(?i:password|passwd|pwd) ?[=:] ?[\"']?(?=[^\s\"',;]*\d)[^\s\"',;]{5,}\w"
#: One pass finds them all; the last group starts only at a digit, a plus sign or a bracket.
ANY = rf"{EMAIL}|{SECRET}|{ACCESS_KEY}|{PASSWORD}|{IBAN}|(?=[\d+(])(?:{ADDRESS}|{DATE}|{SOCIAL}|{PHONE}|{CARD})"


def _keyed(key: str, *parts: Column | str) -> Column:
    return F.xxhash64(F.lit(key), *parts)


def permuted_text(value: Column, key: str, letters: int = 26) -> Column:
    """Permute digits among digits and letters among the first ``letters`` of their case; other signs stay."""

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def shift(sign: Column, place: Column) -> Column:
            by, code = _keyed(key, turn, other, place), F.ascii(sign)

            def within(first: int, size: int) -> Column:
                return F.char((code - first + F.pmod(by, F.lit(size))) % size + first)

            return (
                F.when(sign.between("0", "9"), within(48, 10))
                .when(sign.between("a", chr(96 + letters)), within(97, letters))
                .when(sign.between("A", chr(64 + letters)), within(65, letters))
                .otherwise(sign)
            )

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("l"), F.substr(value, middle + 1).alias("r"))
    turns = F.sequence(F.lit(1), F.lit(_ROUNDS))
    return F.aggregate(
        turns,
        start,
        lambda v, t: F.when(
            t % 2 == 0, F.struct(shifted(v["l"], v["r"], t).alias("l"), v["r"].alias("r"))
        ).otherwise(F.struct(v["l"].alias("l"), shifted(v["r"], v["l"], t).alias("r"))),
        lambda v: F.concat(v["l"], v["r"]),
    )


def permuted_number(value: Column, key: str, high: int, low: int) -> Column:
    """Permute the numbers from 0 to ``high * low`` - 1."""
    start = F.struct(F.floor(value / low).cast("long").alias("l"), (value % low).cast("long").alias("r"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)),
        start,
        lambda v, t: F.when(
            t % 2 == 0,
            F.struct(((v["l"] + F.pmod(_keyed(key, t, v["r"]), F.lit(high))) % high).alias("l"), v["r"].alias("r")),
        ).otherwise(
            F.struct(v["l"].alias("l"), ((v["r"] + F.pmod(_keyed(key, t, v["l"]), F.lit(low))) % low).alias("r"))
        ),
        lambda v: v["l"] * low + v["r"],
    )


def check_digit(payload: Column) -> Column:
    """The digit that completes a card number, as text; signs other than digits are ignored."""
    digits = F.split(F.reverse(F.regexp_replace(payload, r"\D", "")), "")

    def weighed(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(place % 2 == 0, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(digit.cast("int"))

    total = F.aggregate(F.transform(digits, weighed), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    payload = F.substr(value, F.lit(1), F.length(value) - 1)
    hidden = permuted_text(payload, key)
    return F.when(F.right(value, F.lit(1)) == check_digit(payload), F.concat(hidden, check_digit(hidden)))


def _account(value: Column, key: str) -> Column:
    country, own = F.left(value, F.lit(2)), F.substr(value, F.lit(5))

    def check(account: Column) -> Column:
        signs = F.split(F.regexp_replace(F.concat(account, country, F.lit("00")), " ", ""), "")

        def rest(so_far: Column, sign: Column) -> Column:
            code = F.ascii(sign)
            return F.when(code < 65, (so_far * 10 + code - 48) % 97).otherwise((so_far * 100 + code - 55) % 97)

        return F.lpad((98 - F.aggregate(signs, F.lit(0), rest)).cast("string"), 2, "0")

    hidden = permuted_text(own, key)
    return F.when(F.substr(value, F.lit(3), F.lit(2)) == check(own), F.concat(country, check(hidden), hidden))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    hidden = permuted_number(number, key, 65536, 65536)
    octets = F.transform(F.array(*[F.lit(256**i) for i in (3, 2, 1, 0)]), lambda unit: F.floor(hidden / unit) % 256)
    return F.when(~F.exists(parts, lambda x: x > 255), F.array_join(octets, "."))


def _date(value: Column, key: str) -> Column:
    """Dates are permuted among the 146,097 days from 1700 to 2099; one with a single digit is shown without zeros."""

    def as_(pattern: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        number = F.datediff(day, F.lit("1700-01-01").cast("date"))
        hidden = permuted_number(number.cast("long"), key, 27, 5411)
        shown = F.date_format(F.date_add(F.lit("1700-01-01").cast("date"), hidden.cast("int")), pattern)
        return F.when(number.between(0, 146_096), shown)

    def either(padded: str) -> Column:
        plain = padded.replace("MM", "M").replace("dd", "d")
        return F.when(value.rlike(r"(?<!\d)\d(?!\d)"), as_(plain)).otherwise(as_(padded))

    return (
        F.when(value.contains("-"), either("yyyy-MM-dd"))
        .when(value.rlike(r"^\d{4}/"), either("yyyy/MM/dd"))
        .when(value.contains("."), either("dd.MM.yyyy"))
        .otherwise(F.coalesce(either("MM/dd/yyyy"), either("dd/MM/yyyy")))
    )


def _phone(value: Column, key: str) -> Column:
    # A country code stays, and so does the leading 0 of groups that always have one.
    code = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D)|0(?=\d+ )(?!\d\d \d{3} \d{4}$))", 0)
    return F.concat(code, permuted_text(F.substr(value, F.length(code) + 1), key))


def _after(prefix: str, value: Column, key: str) -> Column:
    """``value`` with all but its ``prefix`` permuted, hexadecimal digits among themselves."""
    name = F.regexp_extract(value, f"^{prefix}", 0)
    own = F.substr(value, F.length(name) + 1)
    hexadecimal = own.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    return F.concat(name, F.when(hexadecimal, permuted_text(own, key, letters=6)).otherwise(permuted_text(own, key)))


def pseudonym(value: Column, key: str) -> Column:
    """What stands for one found value; a value that fails its check stays as it is."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    name = F.substring_index(value, "@", 1)
    hidden = (
        F.when(whole(PASSWORD), _after(r"\w+ ?[=:] ?[\"']?", value, key))
        .when(whole(ACCESS_KEY), F.concat(F.left(value, F.lit(4)), permuted_text(F.substr(value, F.lit(5)), key)))
        .when(whole(IBAN), _account(value, key))
        .when(value.contains("@"), F.concat(permuted_text(name, key), F.substr(value, F.length(name) + 1)))
        .when(whole(SECRET), permuted_text(value, key, letters=6))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(SOCIAL), permuted_text(value, key))
        .when(whole(PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )
    return F.coalesce(hidden, value)


def pseudonymize(documents: DataFrame, key: str, text_col: str = "text", count_col: str = "n_values") -> DataFrame:
    """``documents`` with personal values in ``text_col`` replaced, and ``count_col``, how many were.

    Covers e-mail names, hexadecimal secrets, access keys, passwords after
    their name, international bank account numbers, IPv4 addresses, numeric
    dates with a four-digit year, social security, phone and card numbers.  A
    null text stays null with count 0; a column already named ``count_col`` is
    replaced.
    """
    text, names = F.col(text_col), [c for c in documents.columns if c != count_col]
    values, shown, secret = (free_name(documents, name) for name in ("found", "hidden", "secret"))
    # Read from a table, the key stands in no plan, and so in no log of plans.
    own_key = documents.sparkSession.createDataFrame([(key,)], "key string").scalar()
    found = documents.select(
        *[F.col(f"`{c}`") for c in names], F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias(values), own_key.alias(secret)
    )
    hidden = found.withColumn(shown, F.transform(values, lambda x: pseudonym(x, F.col(secret))))
    between = F.split(text, ANY, -1)
    filled = F.array_join(
        F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(shown, i), F.lit("")))), ""
    )
    changed = F.size(F.filter(F.zip_with(values, shown, lambda a, b: a != b), lambda x: x))
    return hidden.select(
        *[F.when(F.size(values) > 0, filled).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`") for c in names],
        F.greatest(F.lit(0), changed).alias(count_col),
    )
