"""Surrogates for personal data in text.

Detected e-mail and IP addresses, telephone, card, bank account and social
security numbers, credentials and titled names are replaced by made-up values of the same kind. A value's surrogate
follows from a secret key, so the same person, number or address gets the same
surrogate everywhere, in whatever format it is written. Surrogates keep the
format, names also gender and script. Two values never share a surrogate, and no
surrogate equals a value of the input: whoever collides draws again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import stored

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа|Госпожа"
MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|господин|Господин"
ANY_GENDER = "Dr|Dra|Prof|Professor|Doctor|доктор|Доктор|профессор|Профессор"
#: One or more titles, and the initials that follow them.
TITLE = rf"(?:(?:{FEMALE}|{MALE}|{ANY_GENDER})(?!\p{{L}})\.? ){{1,3}}(?:\p{{Lu}}\. ){{0,3}}"
#: Offices, which follow a title without being a name.
OFFICE = (
    "President|Chairman|Chairwoman|Speaker|Secretary|Minister|Chancellor|Ambassador|Mayor|Judge|Justice|Director|"
    "Präsident|Präsidentin|Minister|Ministerin|Kanzler|Kanzlerin|Presidente|Presidenta|Président|Ministre|Президент|Министр"
)
#: Names that are months or days of the week too.
CALENDAR = "January|April|May|June|July|August|Monday|Friday|Sunday|Januar|Mai|Juni|Juli|Freitag|Sonntag|Abril|Julio|Domingo"
WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)*"
#: Where one part of a name ends and the next begins; a part keeps the space or hyphen after it.
CUT = r"(?<=[\p{L}\p{M}]{2}[ -])"
SECRET = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
#: A secret without quotation marks is no plain word, call or dotted name of program text.
UNQUOTED = (
    r"(?=[^\s\"',;]*(?:\d|[!@#$%^&*+=?~]|[A-Z][a-z][A-Z]))"
    r"(?!(?!eyJ)[\p{L}_]\w*(?:\.[\p{L}_]\w*)*(?:[(\[]|(?<=\.\w{1,40})(?:[\s\"',;)]|$)))"
)
KEY_START = r"(?:AKIA|gh[oprsu]_|github_pat_|glpat-|npm_|sk-|xox[abeoprs]-|AIza)"
PEM_START = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,4}"
HEX = "[0-9A-Fa-f]{1,4}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What may stand between the digits of a telephone number.
GAP = r"[ ./()-]{0,3}"
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
#: A word that says that a telephone number follows.
CALL = (
    r"(?=[tpfmTPFMтТ])(?i:(?<!\p{L})(?:tele(?:phone|fon)|phone|tel|fax|mobile|téléphone|tél|телефон|тел)(?!\p{L})"
    r"(?:\s(?:number|no|nr|is)(?!\p{L})){0,2}[.:]{0,2}\s{0,2})"
)
PHONES = (
    rf"(?=\+)(?<![\w+])\+(?:[17](?:{GAP}\d){{10}}|(?![17]){COUNTRY}(?:{GAP}\d){{7,12}})(?!\d)",
    r"(?=[\d(])(?<![\w+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    rf"{CALL}(?:\d{{7,12}}|\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]?\d{{4}}|\d{{3}}[ .-]\d{{4}}|\(?0(?:{GAP}\d){{7,11}})(?!\d)",
)
#: What precedes the national number, which is the same in every format: the word, the country code and a leading 0.
PREFIX = rf"^(?:{CALL})?\(?(?:\+{COUNTRY}{GAP}(?:0{GAP})?|0{GAP}|1(?=\d{{10}}$))?"
#: Marks what only its text tells: a national number also shown in a format known as a telephone
#: number, or a part of a name that has a title elsewhere, with that title.
AGAIN = "="
#: Each kind's pattern, the first that matches at a place counts. Most test the first character
#: before anything else, which makes the search through long texts faster.
PATTERNS = {
    "private_key": rf"(?=-){PEM_START}[A-Za-z0-9+/=]{{16,}}+(?:\s{{1,4}}[A-Za-z0-9+/=]{{16,}}+)*+(?:\s{{1,4}}[A-Za-z0-9+/=]++(?=\s{{0,4}}(?:-----END|$)))?",
    "secret": rf"{SECRET}(?:(?<=[\"'])|{UNQUOTED})[^\s\"',;]{{6,}}",
    "access_key": (
        r"(?=[Agnsx])(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?:gh[oprsu]_|npm_)[A-Za-z0-9]{30,}+|github_pat_\w{22,}+|AIza[\w-]{35}"
        r"|(?:glpat-|sk-|xox[abeoprs]-)(?=[\w-]*\d)[\w-]{20,}+)(?![A-Za-z0-9])"
    ),
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": rf"(?=\d)(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    # Global, unique local and link-local addresses.
    "ipv6": (
        r"(?=[23fF])(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:[23][0-9A-Fa-f]{3}|[fF](?:[cdCD][0-9A-Fa-f]{2}|[eE][89abAB][0-9A-Fa-f]))"
        rf"(?:(?::{HEX}){{7}}|(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\w:])"
    ),
    "iban": r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?![A-Za-z0-9])",
    "social_security": r"(?=\d)(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
    "phone": "|".join(PHONES),
    # Not the numbers of books, times in milliseconds and times written as 14 digits.
    "card": (
        r"(?=\d)(?<!\d)(?!(?:97[89]\d{10}|1\d{12}|(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])(?:[01]\d|2[0-3])[0-5]\d[0-5]\d)(?!\d))"
        r"\d{13,19}(?!\d)"
    ),
    # "12 Oak Dr. Springfield" is an address.
    "name": (
        rf"(?=[DFHMPSгГдДпП])(?<!\p{{L}})(?<!\d \p{{Lu}}\p{{L}}{{1,15}} ){TITLE}"
        rf"(?!(?:{OFFICE}|{FEMALE}|{MALE}|{ANY_GENDER})(?!\p{{L}})){WORD}(?: {WORD}){{0,2}}"
    ),
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Card numbers written in groups; none begins with 0 or like a year. Found at every place, so that a number before a card does not hide it.
GROUPS = (r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}[ -]\d{4}[ -]\d{5}", r"\d{4}(?:[ -]\d{4}){3}")
GROUPED = [rf"(?=[1-9])(?<!\d)(?!19|20)(?=({g})(?!\d))\d" for g in GROUPS]
#: A quick test that every text with a match passes.
HINT = rf"[0-9@]|{KEY_START}|{PEM_START}|{TITLE}|{SECRET}"
#: Kinds whose values are digits in any format; an account number is a card number whose check digit does not fit.
NUMBERS = ("phone", "card", "account", "social_security")
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Consonants, vowels and the endings of male, female and other names, by script.
SOUNDS = {
    "latin": ("bdfgklmnprstvz", "aeiou", "nrsk", "a", "eo"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", "нрск", "а", "ео"),
    "greek": ("βγδζκλμνπρστφ", "αειου", "ςν", "α", "ωι"),
    "armenian": ("բգդզկլմնպրստ", "աեիո", "նրսկ", "ա", "եո"),
}


def _pick(letters: str, digest: Column, *place: Column | int) -> Column:
    """A letter chosen by the digest and a place."""
    at = F.pmod(F.xxhash64(digest, *[p if isinstance(p, Column) else F.lit(p) for p in place]), F.lit(len(letters)))
    return F.substring(F.lit(letters), at.cast("int") + 1, F.lit(1))


def _chars(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))


def disguised(value: Column, digest: Column) -> Column:
    """``value`` with every digit and ASCII letter replaced by one of its class; hexadecimal text stays so."""
    hexadecimal = value.rlike("^[0-9a-f]+$")
    return F.array_join(
        F.transform(
            _chars(value),
            lambda c, i: F.when(c.rlike("[0-9]"), _pick("0123456789", digest, i))
            .when(hexadecimal, _pick("abcdef", digest, i))
            .when(c.rlike("[a-z]"), _pick(LETTERS, digest, i))
            .when(c.rlike("[A-Z]"), _pick(LETTERS.upper(), digest, i))
            .otherwise(c),
        ),
        "",
    )


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes a card number."""
    total = F.aggregate(
        F.reverse(_chars(digits)), F.struct(F.lit(0).alias("sum"), F.lit(2).alias("times")),
        lambda s, c: F.struct(
            (s["sum"] + F.floor(c.cast("int") * s["times"] / 10).cast("int") + c.cast("int") * s["times"] % 10).alias("sum"),
            (3 - s["times"]).alias("times"),
        ),
        lambda s: s["sum"],
    )
    return ((10 - total % 10) % 10).cast("string")


def _checked(digits: Column) -> Column:
    """True where the last digit is the check digit of those before."""
    length = F.length(digits)
    return luhn_digit(F.substring(digits, F.lit(1), length - 1)) == F.substring(digits, length, F.lit(1))


def _grouped_cards(text: Column) -> Column:
    """The card numbers in groups whose check digit fits, longer ones first."""
    shown = F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(g), F.lit(1)) for g in GROUPED]))
    return F.filter(F.array_distinct(shown), lambda card: _checked(F.regexp_replace(card, "[ -]", "")))


def _remainder(account: Column) -> Column:
    """The remainder by 97 of a bank account number, its first four characters moved to the end and letters read as 10 to 35."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(
        _chars(moved), F.lit(0),
        lambda s, c: F.when(c.rlike("[0-9]"), s * 10 + c.cast("int")).otherwise(s * 100 + F.ascii(c) - 55) % 97,
    )


def _national_numbers(text: Column) -> Column:
    """Patterns of the national numbers of the telephone numbers in a text, in any grouping.

    Numbers with the same first two digits share a pattern, so that a long list of
    numbers is not tried one by one at every place.
    """
    numbers = F.transform(
        F.regexp_extract_all(text, F.lit(PATTERNS["phone"]), F.lit(0)),
        lambda raw: F.regexp_replace(F.regexp_replace(raw, PREFIX, ""), "[^0-9]", ""),
    )
    rest = lambda number: F.regexp_replace(F.substring(number, F.lit(3), F.length(number)), r"(?=\d)", GAP)
    shared = lambda start, own: F.concat(
        F.substring(start, 1, 1), F.lit(GAP), F.substring(start, 2, 1), F.lit("(?:"), F.array_join(F.transform(own, rest), "|"), F.lit(")")
    )
    return F.transform(
        F.array(F.filter(F.array_distinct(numbers), lambda n: F.length(n) >= 7)),
        lambda long: F.transform(
            F.array_distinct(F.transform(long, lambda n: F.substring(n, 1, 2))),
            lambda start: shared(start, F.filter(long, lambda n: n.startswith(start))),
        ),
    )[0]


def _titled_parts(text: Column) -> Column:
    """The titled names in a text and their parts, each marked and with its title.

    Left out are parts that are ordinary words: those of the calendar, and those
    that the same text also has in lower case.
    """
    ordinary = lambda part: part.rlike(f"^(?:{CALENDAR})$") | F.regexp_like(
        text, F.concat(F.lit(r"(?<![\p{L}\p{M}])"), F.lower(part), F.lit(r"(?![\p{L}\p{M}])"))
    )
    forms = lambda name: F.array_append(F.transform(F.split(name, CUT), lambda part: F.regexp_replace(part, "[ -]$", "")), name)
    parts = F.transform(
        F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)),
        lambda raw: F.transform(
            F.filter(forms(F.regexp_replace(raw, f"^{TITLE}", "")), lambda part: part.rlike("[ -]") | ~ordinary(part)),
            lambda part: F.concat(F.lit(AGAIN), F.regexp_extract(raw, f"^{TITLE}", 0), part),
        ),
    )
    return F.array_distinct(F.flatten(parts))


def _one_of(before: str, words: Column, after: str) -> Column:
    """A further alternative of a pattern that matches any of ``words``; empty without words."""
    return F.when(F.size(words) > 0, F.concat(F.lit(f"|{before}(?:"), F.array_join(words, "|"), F.lit(f"){after}"))).otherwise("")


def _name(digest: Column, kind: Column, script: str, syllables: Column) -> Column:
    consonants, vowels, male, female, other = SOUNDS[script]
    body = F.array_join(
        F.transform(F.sequence(F.lit(1), syllables), lambda i: F.concat(_pick(consonants, digest, i), _pick(vowels, digest, i, 1))), ""
    )
    last = lambda ends: F.concat(_pick(consonants, digest, 0), _pick(ends, digest, 2))
    end = F.when(kind.startswith("male"), _pick(male, digest, 0)).when(kind.startswith("female"), last(female)).otherwise(last(other))
    return F.initcap(F.concat(body, end))


def candidate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of a normalised value at an attempt. Every eighth attempt allows longer surrogates."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256)
    more = F.floor(attempt / 8).cast("int")
    longer = F.substring(F.regexp_replace(digest, "[^0-9]", ""), F.lit(1), more)
    domain = F.sha2(F.concat_ws("|", F.lit(key), F.lit("domain"), F.substring_index(value, "@", -1)), 256)
    host = F.regexp_extract(value, "@([^.]+)", 1)
    email = F.concat(disguised(F.substring_index(value, "@", 1), digest), longer, F.lit("@"), disguised(host, domain), F.lit(".example.com"))
    octet = lambda i: F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(256)).cast("string")
    first = F.when(more == 0, F.lit("10")).otherwise((240 + F.pmod(F.xxhash64(digest, F.lit(0)), F.lit(16))).cast("string"))
    number = disguised(value, digest)
    phone = F.concat(
        _pick("23456789", digest, -1), F.substring(number, 2, 2), _pick("23456789", digest, -2), F.substring(number, F.lit(5), F.length(value))
    )
    card = F.concat(F.substring(value, 1, 1), F.substring(number, F.lit(2), F.length(value) - 2))
    names = reduce(
        lambda rest, script: F.when(
            kind.endswith(script), F.concat(F.regexp_extract(value, r"^\p{L}['’]", 0), _name(digest, kind, script, 2 + more))
        ).otherwise(rest),
        SOUNDS, F.lit(None).cast("string"),
    )
    address = F.regexp_replace(F.concat(F.lit("fd"), F.substring(digest, 1, 30)), "(.{4})(?=.)", "$1:")
    country, account = F.substring(value, 1, 2), disguised(F.substring(value, F.lit(5), F.length(value)), digest)
    check = F.lpad((98 - _remainder(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
    return (
        F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", first, octet(1), octet(2), octet(3)))
        .when(kind == "phone", phone).when(kind == "card", F.concat(card, luhn_digit(card)))
        .when(kind == "ipv6", address).when(kind == "iban", F.concat(country, check, account))
        # Numbers that begin with 9 are never issued.
        .when(kind == "social_security", F.concat(F.lit("9"), F.substring(number, 2, 8)))
        .when(kind == "secret", F.concat(number, longer)).when(kind.isin("account", "access_key", "private_key"), number).otherwise(names)
    )


def _parts(found: DataFrame) -> DataFrame:
    """(raw, head, part, kind, text, value): what to replace in each distinct match, and its normal form."""
    raw = F.col("raw")
    kind = reduce(lambda rest, k: F.when(raw.rlike(f"^(?:{PATTERNS[k]})$"), F.lit(k)).otherwise(rest), reversed(PATTERNS), F.lit("card"))
    kind = F.when(raw.rlike(rf"^{AGAIN}\d"), "phone").when(raw.startswith(AGAIN), "name").otherwise(kind)
    head = (
        F.when(raw.startswith(AGAIN), F.regexp_extract("raw", f"^{AGAIN}(?:{TITLE})?", 0)).when(kind == "phone", F.regexp_extract("raw", PREFIX, 0))
        .otherwise(F.regexp_extract("raw", f"^(?:{SECRET}|{TITLE}|{KEY_START}|{PEM_START})", 0))
    )
    rest = F.substring(raw, F.length(head) + 1, F.length(raw))
    texts = F.when(F.col("kind") == "name", F.split("rest", CUT)).otherwise(F.array("rest"))
    parts = found.select("raw", head.alias("head"), rest.alias("rest"), kind.alias("kind")).select(
        "raw", "head", "kind", F.posexplode(texts).alias("part", "text")
    )
    titled = lambda titles: F.col("head").rlike(rf"(?<!\p{{L}})(?:{titles})(?!\p{{L}})")
    gender = F.when(titled(FEMALE), "female").when(titled(MALE), "male").otherwise("any")
    script = reduce(lambda rest, s: F.when(F.col("text").rlike(rf"\p{{Is{s.title()}}}"), s).otherwise(rest), SOUNDS, F.lit("latin"))
    numbers = F.col("kind").isin(*NUMBERS)
    value = F.when(numbers, F.regexp_replace("text", "[^0-9]", "")).when(F.col("kind").isin("email", "ipv6"), F.lower("text"))
    value = value.when(F.col("kind") == "iban", F.replace("text", F.lit(" "), F.lit(""))).when(F.col("kind") == "name", F.regexp_replace("text", "[ -]$", ""))
    value = value.otherwise(F.col("text"))
    parts = parts.withColumn("value", value).filter((F.col("kind") != "iban") | (_remainder(F.col("value")) == 1))
    kind = F.when(F.col("kind") == "name", F.concat_ws(" ", gender, script)).when((F.col("kind") == "card") & ~_checked(F.col("value")), "account")
    return parts.select("raw", "head", "part", "text", "value", F.coalesce(kind, F.col("kind")).alias("kind"))


def surrogates(found: DataFrame, key: str) -> DataFrame:
    """(raw, new) for the distinct matches ``found`` (raw)."""
    parts = stored(_parts(found), "entities")
    values = parts.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    taken = parts.select("kind", F.col("value").alias("new")).distinct()
    settled = []
    while not settled or not values.isEmpty():
        drawn = values.withColumn("new", candidate(F.col("kind"), F.col("value"), key, F.col("attempt")))
        order = F.row_number().over(Window.partitionBy("kind", "new").orderBy("value"))
        drawn = drawn.withColumn("place", order).join(taken.withColumn("taken", F.lit(True)), ["kind", "new"], "left")
        again = (F.col("place") > 1) | F.col("taken").isNotNull()
        drawn = stored(drawn.select("kind", "value", "attempt", "new", again.alias("again")), "surrogates")
        settled.append(drawn.filter("not again").select("kind", "value", "new"))
        taken = taken.unionByName(settled[-1].select("kind", "new"))
        values = drawn.filter("again").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
    drawn = reduce(DataFrame.unionByName, settled)
    shows = lambda c: c.rlike("[0-9]") | ((F.col("kind") == "iban") & (c != " "))
    digits = F.aggregate(
        _chars(F.col("text")), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda s, c: F.when(
            shows(c), F.struct(F.concat(s["out"], F.substring(F.col("new"), s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
        lambda s: s["out"],
    )
    shown = parts.join(drawn.select("kind", "value", "new"), ["kind", "value"]).select(
        "raw", "head", "part", F.when(F.col("kind").isin(*NUMBERS, "iban"), digits)
        .when(F.col("kind").contains(" "), F.concat("new", F.regexp_extract("text", "[ -]$", 0))).otherwise(F.col("new")).alias("new")
    )
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("part", "new"))), lambda p: p["new"])
    return shown.groupBy("raw", "head").agg(F.array_join(ordered, "").alias("new")).select("raw", F.concat("head", "new").alias("new"))


def without_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced, and ``n_replaced``, how many places changed.

    Texts without a match, null and empty ones come back as they are and skip the
    joins. Equal texts are looked up once. A name is found where a title
    introduces it, then also without the title in the same text, its single parts
    only if they are no ordinary words there. 13 to 19 unbroken digits count as a
    card or account number unless they are a book's number or a time, digits in
    groups only where the groups and the check digit are a card's. A secret without
    quotation marks needs a digit, a sign or mixed case.
    Telephone numbers are found with a country code after ``+``, in groups of 3, 3
    and 4 digits, after a word such as "phone", and wherever the same text repeats
    the digits of one found so.
    """
    docs = docs.drop("n_replaced")
    text, columns = F.col(text_col), docs.columns
    hit = F.coalesce(text.rlike(HINT) & text.rlike("|".join([ANY, *GROUPED])), F.lit(False))
    clean = docs.filter(~hit).withColumn("n_replaced", F.lit(0))
    cards = _one_of(r"(?<!\d)", _grouped_cards(text), r"(?!\d)")
    numbers = _one_of(rf"(?:(?<![\w+])|(?<=(?<![\w+])(?:{COUNTRY}|0)))", _national_numbers(text), r"(?!\d)")
    parts = F.transform(_titled_parts(text), lambda part: F.regexp_replace(part, f"^{AGAIN}{TITLE}", ""))
    names = _one_of(r"(?<![\p{L}\p{M}\p{N}_])", F.sort_array(F.array_distinct(parts), asc=False), r"(?![\p{L}\p{M}\p{N}_])")
    own = docs.filter(hit).withColumn("_own", F.concat(cards, numbers, names))
    pattern = F.concat(F.lit(ANY), F.col("_own"))
    again = lambda raw: raw.rlike(r"^\d[\d ./()-]+$") & ~raw.rlike("|".join(f"^(?:{p})$" for p in (ANY, *GROUPS)))
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # The names are bound once for each text, not read again for each match.
    matches = F.transform(
        F.array(_titled_parts(text)),
        lambda titled: F.transform(
            found,
            lambda raw: F.when(again(raw), F.concat(F.lit(AGAIN), raw)).otherwise(
                F.coalesce(F.get(F.filter(titled, lambda part: part.endswith(F.concat(F.lit(" "), raw))), F.lit(0)), raw)
            ),
        ),
    )[0]
    marked = stored(own.withColumns({"_found": matches, "_key": F.sha2(text, 256)}), "matches")
    per_text = marked.select("_key", "_found").dropDuplicates(["_key"]).select("_key", F.posexplode("_found").alias("at", "raw"))
    new = stored(surrogates(per_text.select("raw").distinct(), key), "replacements")
    in_order = F.sort_array(F.collect_list(F.struct("at", "raw", "new")))
    joined = marked.join(per_text.join(new, "raw", "left").groupBy("_key").agg(in_order.alias("_new")), "_key", "left")
    gaps = F.split(text, pattern, -1)
    filled = F.transform("_new", lambda m: F.regexp_replace(F.coalesce(m["new"], m["raw"]), f"^{AGAIN}(?:{TITLE})?", ""))
    pieces = F.flatten(F.zip_with(gaps, F.coalesce(filled, F.array().cast("array<string>")), lambda gap, value: F.array(gap, F.coalesce(value, F.lit("")))))
    changed = F.size(F.filter("_new", lambda m: m["new"].isNotNull()))
    replaced = joined.select(
        *[F.array_join(pieces, "").alias(c) if c == text_col else F.col(c) for c in columns],
        F.greatest(changed, F.lit(0)).alias("n_replaced"),
    )
    return clean.unionByName(replaced)


def session_key(spark: SparkSession) -> str:
    """The secret key that the session names in ``spark.casebook.surrogateKey``. Whoever knows it can recompute surrogates."""
    return spark.conf.get("spark.casebook.surrogateKey", "change this key")


def surrogates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced."""
    return without_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), session_key(spark))
