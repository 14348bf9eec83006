"""Replace personal data by format-preserving pseudonyms.

Found values are e-mail addresses, payment card numbers, phone and social
security numbers, IPv4 addresses, dates and hexadecimal keys. Each is permuted
within its own format by a keyed Feistel network: digits stay digits, letters
stay letters of the same case, in any script, punctuation stays where it is. So
the text keeps its shape, two different values never become one, and a value has
the same pseudonym in all documents, whatever its punctuation or case.

Values are validated first, and results stay valid:

* card numbers have 13 to 19 digits and a right check digit, which is worked out anew;
  they are found among other numbers too, such as a security code or an expiry date;
* address parts are at most 255;
* dates exist in the calendar, and map to dates of the same years 1900 to 2099;
* phone numbers keep their country code and e-mail addresses their top-level domain.

Other numbers are left alone. Null and empty texts stay as they are. Anyone with
the key can undo the permutation, so it has to be kept secret.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.words import let

ROUNDS = 8  # even, so both halves end where they began

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
PLAIN = [DIGITS, LETTERS, LETTERS.upper()]
PAGE = 128  # Unicode gives each script one or more whole pages of this size, or nearly
HEX_DIGITS = [DIGITS, "abcdef", "ABCDEF"]
HEX_NUMBER = ["0123456789ABCDEF"]

# An e-mail's run of name characters is read once: it can't begin within the run.
# Many scripts write vowels as marks, which stay in place. A domain has 127 parts at most.
NAME = r"[\p{L}\p{M}\p{N}._%+-]"
TOP_DOMAIN = r"\.\p{L}[\p{L}\p{M}]+"
EMAIL = rf"(?<!{NAME}){NAME}++@[\p{{L}}\p{{M}}\p{{N}}-]+(?:\.[\p{{L}}\p{{M}}\p{{N}}-]+){{0,126}}{TOP_DOMAIN}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
HEX_KEY = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])"
DATE = r"(?<![\d./-])(?:\d{4}([/.-])\d{2}\1\d{2}|\d{2}([/.-])\d{2}\2\d{4})(?![/-]?\d)"
# Card numbers as they are printed, the commonest first: a card and its security
# code also look like a number of 19 digits.
CARDS = [r"\d{4}(?:[ -]?\d{4}){3}", r"\d{4}[ -]?\d{6}[ -]?\d{4,5}", r"\d{4}(?:[ -]?\d{3}){3}", r"\d{13,19}",
         r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}(?![ -]?\d)"]
# Digits in any other groups, without further numbers beside them.
DIGIT_RUN = r"(?<!\d)(?<!\d[ .-])\d(?:[ -]?\d){12,18}+(?![ .-]?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
COUNTRY = r"\+\d{1,3}[ .-]?"
# The international calling codes, none of which begins another.
CALLING_CODE = (r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
                r"|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d)")
# Without a country code, a number has groups of 3, 3 and 4 digits; amounts have threes only.
PHONE = (rf"(?:{COUNTRY}(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?\d{{3,4}}){{2}}"
         r"|(?:(?<![\d(])\(\d{3}\)|(?<![\d.-])\d{3}(?=[.-]))[ .-]?\d{3}[ .-]?\d{4})(?!\d)")
OTHER_KINDS = "|".join([EMAIL, ADDRESS, HEX_KEY, DATE, SOCIAL, PHONE])

FIRST_DAY, LAST_DAY = "1900-01-01", "2099-12-31"
DAY_PARTS = (17, 4297)  # whose product is the number of days between, both included


def characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))


def keyed_number(*parts: Column) -> Column:
    """A number below 2^48 that depends on all ``parts``."""
    digest = F.sha2(F.concat_ws("|", *parts), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


@cache
def other_alphabets() -> str:
    """A line per page of Unicode with the alphabets, divided by spaces, of its letters and numbers.

    A small letter has the same place in its alphabet as its capital in theirs.
    Pages full of letters without case, such as most Chinese ones, have an empty line.
    """
    chars = [c for c in map(chr, range(PAGE, 0x33480)) if unicodedata.category(c)[0] in "LN"]
    capitals = {c: c.upper() for c in chars if c != c.upper() and c.upper().lower() == c and len(c.upper()) == 1}
    single = set(chars) - set(capitals) - set(capitals.values())
    groups: dict[tuple, str] = {}
    for char in chars:
        if char in capitals or char in single:
            group = ord(char) // PAGE, "small" if char in capitals else unicodedata.category(char)
            groups[group] = groups.get(group, "") + char
    alphabets = [g for (_, kind), g in groups.items() if len(g) > 1 and (kind != "Lo" or len(g) < PAGE)]
    for kind in sorted({k for _, k in groups}):  # letters alone of their kind in a page
        alphabets.append("".join(g for (_, k), g in groups.items() if k == kind and len(g) == 1))
    alphabets += ["".join(map(capitals.get, a)) for a in alphabets if a and a[0] in capitals]
    pages: dict[int, list[str]] = {}
    for alphabet in alphabets:
        for page in {ord(c) // PAGE for c in alphabet}:
            pages.setdefault(page, []).append(alphabet)
    return "\n".join(" ".join(pages.get(p, [])) for p in range(max(pages) + 1))


def moved_elsewhere(char: Column, by: Column) -> Column:
    """``char``, a letter or number beyond ASCII, moved on within its alphabet or full page."""
    code = F.ascii(char)
    page = F.get(F.split(F.lit(other_alphabets()), "\n"), F.floor(code / PAGE).cast("int"))
    to = code - code % PAGE + F.pmod(code + by, F.lit(PAGE))
    in_page = F.decode(F.unhex(F.lpad(F.hex(to), 8, "0")), "UTF-32")

    def in_alphabet(alphabet: Column) -> Column:
        at = F.pmod(F.position(char, alphabet) - 1 + by, F.length(alphabet)) + 1
        return F.substr(alphabet, at.cast("int"), F.lit(1))

    alphabet = F.filter(F.split(page, " "), lambda a: F.contains(a, char))
    return F.coalesce(F.get(F.transform(alphabet, in_alphabet), F.lit(0)),
                      F.when(F.coalesce(page, F.lit("")) == "", in_page), char)


def moved(char: Column, by: Column, alphabets: list[str]) -> Column:
    """``char`` moved on within its alphabet."""
    cases = []
    for alphabet in alphabets:
        at = F.position(char, F.lit(alphabet))
        to = F.pmod(at - 1 + F.pmod(by, F.lit(len(alphabet))), F.lit(len(alphabet))) + 1
        cases.append(F.when(at > 0, F.substr(F.lit(alphabet), to.cast("int"), F.lit(1))))
    if alphabets is PLAIN:
        cases.append(moved_elsewhere(char, by))
    return F.coalesce(*cases, char)


def scrambled(value: Column, key: str, alphabets: list[str]) -> Column:
    """``value`` with its characters of the alphabets permuted, the others in place.

    With ``PLAIN``, letters and numbers of all other scripts are permuted too.
    """
    known = r"[\p{L}\p{N}]" if alphabets is PLAIN else f"[{''.join(alphabets)}]"

    def one_round(halves: Column, turn: Column) -> Column:
        other = F.lower(F.array_join(halves["right"], ""))
        return let(F.sha2(F.concat_ws("|", F.lit(key), turn, other), 256), lambda digest: F.struct(
            halves["right"].alias("left"), F.transform(
                halves["left"], lambda c, i: moved(c, keyed_number(digest, i), alphabets)).alias("right")))

    def permuted(chars: Column) -> Column:
        half = F.floor(F.size(chars) / 2).cast("int")
        halves = F.struct(F.slice(chars, F.lit(1), half).alias("left"),
                          F.slice(chars, half + 1, F.size(chars)).alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, one_round,
                           lambda s: F.concat(s["left"], s["right"]))

    def put_back(done: Column) -> Column:
        return F.array_join(F.zip_with(F.split(value, known, -1), done, lambda between, c: F.concat(
            between, F.coalesce(c, F.lit("")))), "")

    return let(let(F.regexp_extract_all(value, F.lit(known), F.lit(0)), permuted), put_back)


def check_sum(digits: Column) -> Column:
    """Sum of the digits where every second one from the right, but for the last, counts double."""
    def add(total: Column, digit: Column) -> Column:
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    doubled = F.transform(characters(F.reverse(digits)), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), add)


def card_numbers(text: Column) -> Column:
    """All card numbers in ``text`` with a right check digit, those in usual groups first.

    A number may begin within another that fails the check, so each is looked for
    from every group of digits on.
    """
    right = lambda v: check_sum(F.regexp_replace(v, r"\D", "")) % 10 == 0
    printed = F.concat(*(F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=({c})(?!\d))"), F.lit(1)) for c in CARDS))
    runs = F.regexp_extract_all(text, F.lit(DIGIT_RUN), F.lit(0))

    def with_runs(cards: Column) -> Column:
        alone = lambda r: ~r.rlike(OTHER_KINDS) & ~F.exists(cards, lambda c: F.contains(r, c))
        return F.concat(cards, F.filter(runs, lambda r: right(r) & alone(r)))

    return F.array_distinct(let(F.filter(printed, right), with_runs))


def card_pseudonym(value: Column, key: str) -> Column:
    """A valid card number for another."""
    new = scrambled(F.substr(value, F.lit(1), F.length(value) - 1), key, [DIGITS])
    check = lambda v: F.pmod(-check_sum(F.concat(F.regexp_replace(v, r"\D", ""), F.lit("0"))), F.lit(10))
    return let(new, lambda v: F.concat(v, check(v).cast("string")))


def address_pseudonym(value: Column, key: str) -> Column:
    """An address with four parts up to 255 for another; others stay."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    number = F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p), 2, "0")), "")
    new = let(scrambled(number, key, HEX_NUMBER), lambda v: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(3)),
        lambda i: F.conv(F.substr(v, 2 * i + 1, F.lit(2)), 16, 10)), "."))
    return F.when(F.forall(parts, lambda p: p <= 255), new).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """A date of 1900 to 2099 for another, in the same order and punctuation."""
    mark = F.regexp_extract(value, r"\D", 0)
    numbers = F.split(value, r"\D")
    year_first = F.length(numbers[0]) == 4
    date = lambda y, m, d: F.try_to_date(F.concat_ws("-", numbers[y], numbers[m], numbers[d]), "yyyy-MM-dd")
    day_first = date(2, 1, 0)
    read = F.when(year_first, date(0, 1, 2)).otherwise(F.coalesce(day_first, date(2, 0, 1)))

    def one_round(at: Column, turn: Column) -> Column:
        low = F.pmod(at["low"] + keyed_number(F.lit(key), turn, at["high"]), F.lit(DAY_PARTS[0]))
        return F.struct(low.alias("low"), F.pmod(
            at["high"] + keyed_number(F.lit(key), turn, low), F.lit(DAY_PARTS[1])).alias("high"))

    def permuted(day: Column) -> Column:
        since = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
        start = F.struct((since % DAY_PARTS[0]).alias("low"),
                         F.floor(since / DAY_PARTS[0]).alias("high"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda at: F.date_add(
            F.lit(FIRST_DAY).cast("date"), (at["high"] * DAY_PARTS[0] + at["low"]).cast("int")))

    def written(day: Column) -> Column:
        y, m, d = (F.date_format(day, p) for p in ("yyyy", "MM", "dd"))
        return (F.when(year_first, F.concat(y, mark, m, mark, d))
                .when(day_first.isNotNull(), F.concat(d, mark, m, mark, y))
                .otherwise(F.concat(m, mark, d, mark, y)))

    new = let(read, lambda day: F.when(day.between(FIRST_DAY, LAST_DAY), let(permuted(day), written)))
    return F.coalesce(new, value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    kept_end = F.regexp_extract(value, rf"{TOP_DOMAIN}$", 0)
    kept_start = F.regexp_extract(value, rf"^\+{CALLING_CODE}[ .-]?(?=[(\d])", 0)
    inner = F.substr(value, F.length(kept_start) + 1,
                     F.length(value) - F.length(kept_start) - F.length(kept_end))
    return (F.when(whole(ADDRESS), address_pseudonym(value, key))
            .when(whole(HEX_KEY), scrambled(value, key, HEX_DIGITS))
            .when(whole(DATE), date_pseudonym(value, key))
            .when(whole(r"\d(?:[ -]?\d){12,18}"), card_pseudonym(value, key))
            .otherwise(F.concat(kept_start, scrambled(inner, key, PLAIN), kept_end)))


def pseudonymised(text: Column, key: str) -> Column:
    """A struct of ``text`` with pseudonyms and ``n_replaced``, the number of values changed."""
    # A pattern can't tell a right check digit, so it lists the text's valid card numbers.
    pattern = F.when(text.rlike(r"\d(?:[ -]?\d){12}"), let(card_numbers(text), lambda cards: F.when(
        F.size(cards) > 0, F.concat(F.lit(rf"{OTHER_KINDS}|(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)")))))
    pattern = F.coalesce(pattern, F.lit(OTHER_KINDS))

    def replaced(pattern: Column) -> Column:
        return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: rebuilt(values, pattern))

    def rebuilt(values: Column, pattern: Column) -> Column:
        new = F.transform(values, lambda v: pseudonym(v, key))
        return let(new, lambda n: F.struct(
            F.array_join(F.flatten(F.zip_with(F.split(text, pattern, -1), n, lambda between, v:
                                              F.array(between, F.coalesce(v, F.lit(""))))), "").alias("text"),
            F.size(F.filter(F.zip_with(values, n, lambda a, b: a != b), lambda x: x)).cast("long")
            .alias("n_replaced")))

    # Every kind of value has a digit or an @, which most texts lack.
    return F.when(text.rlike("[0-9@]"), let(pattern, replaced)).otherwise(
        F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced")))


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with pseudonyms in ``text``; all other columns as they are."""
    return documents.withColumn("text", pseudonymised(F.col("text"), key)["text"])
