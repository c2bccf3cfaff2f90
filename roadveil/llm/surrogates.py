"""Personal data and secrets replaced by keyed surrogates of the same kind, with Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import stored

#: Titles before a name; they stay in the text.
TITLE = (
    r"(?:(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Mr|Herr|Monsieur|Señor|Sr|Господин"
    r"|Dr|Doctor|Doktor|Prof|Professor)(?:\.\s{0,3}|\s{1,3}))++"
)
#: One word of a name, with inner capitals and apostrophes but no ending as in "Smith's".
PART = r"\p{Lu}(?=['’]?[\p{L}\p{M}])[\p{L}\p{M}]*+(?:['’](?!(?:s|d|m|ll|re|ve)(?!\p{L}))[\p{L}\p{M}]++)*+"
#: What may stand between those words: initials and small words.
LINK = r"(?:\p{Lu}\. ?|(?:von|van|der|den|ter|ten|zu|zum|zur|de|da|di|do|du|dos|das|del|della|la|le|al|el|bin|ibn|ben)[ -]|d['’])*+"
#: Words in capitals after a name that do not belong to it.
OTHER = r"(?!(?:The|An?|And|Or|But|In|On|At|Of|To|For|By|With|From|Is|Was|Has|Had|He|She|It|They|We|You|I|His|Her|Who|When|As|If)(?!\p{L}))"
NAME = rf"{TITLE}{LINK}{PART}(?:[ -]{OTHER}{LINK}{PART})*+"
#: Begins only where no character of its own kind stands before, so a long line of dashes is read once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
#: All eight groups, or fewer around "::"; the latter with a digit, unlike names in program text.
GROUP, LAST = "[0-9A-Fa-f]{1,4}", rf"(?:{ADDRESS}|[0-9A-Fa-f]{{1,4}})(?![\p{{L}}\p{{N}}:])"
ADDRESS_6 = rf"(?:{GROUP}:){{6}}(?:{GROUP}:)?{LAST}|(?=[A-Fa-f:]{{0,39}}\d)(?:(?:{GROUP}:){{1,6}}(?::{GROUP}){{0,5}}:{LAST}|::(?:{GROUP}:){{0,6}}{LAST}|(?:{GROUP}:){{1,7}}:(?![\p{{L}}\p{{N}}:]))"
PHONE = (
    r"(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,5}(?!\d)"
)
NUMBER = r"\d(?:[ -]?\d){12,18}(?!\d)|\d{3}-\d{2}-\d{4}(?!\d)"
ACCOUNT = r"[A-Z]{2}\d{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])"
CLOUD_KEY = r"AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
LABEL = r"""(?i:passw(?:or)?d|passphrase|pwd|token|api[_-]?key|(?:secret|private|access)[_-](?:access[_-])?key|secret)\\?["']?\s{0,3}[=:]\s{0,3}"""
#: A secret in quotes may hold blanks; one without ends before closing punctuation, the next URL parameter or a tag.
INNER, CLOSING = r"""[^\s"'.,;:)\]}\\&<>]""", r"""[.,;:)\]}\\&<>]"""
SECRET = rf"""{LABEL}(?:"[^"\n\\]{{4,}}+(?=")|'[^'\n\\]{{4,}}+(?=')|\\?["']?(?=[^\s"']{{8}}){CLOSING}*+{INNER}++(?:(?!&\w++=|</?\w){CLOSING}++{INNER}++)*+)"""
START, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{M}\p{N}])"
UNNAMED = f"{SECRET}|{CLOUD_KEY}|{ACCOUNT}|{EMAIL}|{ADDRESS_6}|{ADDRESS}|{PHONE}|{NUMBER}"
PRIVATE = f"{START}(?:{UNNAMED}|{NAME})"

SOUNDS = {"latin": ("bdfgjklmnprstvzh", "aeiou"), "cyrillic": ("бвгджзклмнпрстфх", "аеиоу"), "greek": ("βγδζθκλμνξπρστφχ", "αεηιο")}
#: Letters by script, for initials.
ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþčšžłś", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω"]
#: Digits of a secret's surrogate, at least: shorter ones would clash in a large corpus.
SHORTEST = 16
#: Surrogates that had to be derived anew, at most; more of them would mean too short a kind of surrogate.
EXCEPTIONS = 1000


def _number(text: Column) -> Column:
    """Sixty bits of a hexadecimal digest."""
    return F.conv(F.substring(text, 1, 15), 16, 10).cast("long")


def _shuffled(left: Column, right: Column, left_size: Column, right_size: Column, digest: Callable[[Column], Column]) -> Column:
    """A keyed permutation of the pairs below the two sizes, so different pairs stay different."""
    half = lambda a, b: F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    change = lambda i, other, own, size: (own + _number(digest(F.concat_ws(":", i, size, other)))) % size
    turn = lambda acc, i: F.when(i % 2 == 1, half(change(i, acc["b"], acc["a"], left_size), acc["b"])).otherwise(half(acc["a"], change(i, acc["a"], acc["b"], right_size)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), half(left, right), turn)


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")


def _digits(value: Column, digest: Callable[[Column], Column]) -> Column:
    """All digits changed, everything between them kept."""

    def filled(digits: Column) -> Column:
        size = F.length(digits)
        left = F.ceil(size / 2).cast("int")
        new = F.transform(
            F.array(_shuffled(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, size), _power_of_ten(left), _power_of_ten(size - left), digest)),
            lambda x: F.concat(F.lpad(x["a"].cast("string"), left, F.lit("0")), F.lpad(x["b"].cast("string"), size - left, F.lit("0"))),
        )
        put = lambda acc, c: F.when(c.between("0", "9"), F.struct(F.concat(acc["text"], F.substring(acc["new"], acc["at"], F.lit(1))).alias("text"), (acc["at"] + 1).alias("at"), acc["new"].alias("new"))).otherwise(
            F.struct(F.concat(acc["text"], c).alias("text"), acc["at"].alias("at"), acc["new"].alias("new"))
        )
        return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at"), new[0].alias("new")), put, lambda acc: acc["text"])

    return F.transform(F.array(F.regexp_replace(value, r"\D", "")), filled)[0]


def _spoken(digest: Column, syllables: int, script: str = "latin") -> Column:
    """A pronounceable word."""
    consonants, vowels = SOUNDS[script]
    at = lambda i: F.conv(F.substring(digest, i, F.lit(1)), 16, 10).cast("int")
    pick = lambda letters, n: F.substring(F.lit(letters), n + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2 * syllables - 1), F.lit(2)), lambda i: F.concat(pick(consonants, at(i)), pick(vowels, at(i + 1) % len(vowels)))), "")


def _other_letter(letter: Column, key: str) -> Column:
    """Another letter of the same script, a different one for each."""
    orders = [sorted(x, key=lambda c: sha256(f"{key}\n{c}".encode()).digest()) for x in ALPHABETS]
    return F.translate(letter, "".join(c for x in orders for c in x), "".join(c for x in orders for c in (*x[1:], x[0])))


def _names_pattern(found: Column) -> Column:
    """The pattern of all spellings of the names that have a title somewhere in ``found``; empty without any."""
    titled = F.filter(found, lambda v: v.rlike(f"^{NAME}$"))
    words = F.flatten(F.transform(titled, lambda v: F.regexp_extract_all(F.regexp_replace(v, f"^{TITLE}", ""), F.lit(START + PART), F.lit(0))))
    spelled = F.flatten(F.transform(F.filter(words, lambda w: F.length(w) > 1), lambda w: F.array(w, F.upper(w), F.initcap(F.lower(w)))))
    return F.array_join(F.transform(F.array_distinct(spelled), lambda w: F.regexp_replace(w, "['’]", "['’]")), "|")


def _identity(value: Column) -> Column:
    """What all spellings of a value share: a secret without its label, names and e-mail addresses in small letters."""
    label = F.regexp_extract(value, rf"""^{LABEL}\\?["']?""", 0)
    return (
        F.when(label != "", F.concat(F.lit("="), F.substr(value, F.length(label) + 1)))
        .when(value.contains("@"), F.lower(value))
        .when(value.rlike(rf"^(?!{CLOUD_KEY})[\p{{L}}\p{{M}}'’]+$"), F.translate(F.lower(value), "’", "'"))
        .otherwise(value)
    )


def _written(value: Column, identity: Column, new: Column) -> Column:
    """The surrogate ``new`` as ``value`` is written: after its label, or with a name's capitals."""
    name = F.when(value == F.upper(value), F.upper(new)).otherwise(F.initcap(new))
    return F.when(identity.startswith("="), F.concat(F.substr(value, F.lit(1), F.length(value) - F.length(identity) + 1), new)).when(identity.rlike(r"^\p{Ll}[\p{L}\p{M}']*$"), name).otherwise(new)


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """What stands for ``value``, an identity: of the same kind, script and format, and the same wherever it occurs.

    Names ending in "a" have surrogates that do so too; the titles, which stay, tell the gender.
    """
    digest = lambda text: F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), text).cast("binary"), 256)
    own = digest(value)
    octet = lambda i: F.split(value, r"\.")[i].cast("long")
    address = F.transform(
        F.array(_shuffled(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), F.lit(65536), F.lit(65536), digest)),
        lambda x: F.concat_ws(".", *((n / d % 256).cast("int").cast("string") for n in (x["a"], x["b"]) for d in (256, 1))),
    )[0]
    ending = lambda she, he: F.when(value.rlike("[aаяαά]$"), she).otherwise(he)
    name = F.when(value.rlike(r"^\p{IsCyrillic}"), F.concat(_spoken(own, 8, "cyrillic"), ending("на", "н"))).when(value.rlike(r"^\p{IsGreek}"), F.concat(_spoken(own, 8, "greek"), ending("να", "ν"))).otherwise(F.concat(_spoken(own, 8), ending("na", "n")))
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    return (
        F.when(value.startswith("="), F.substring(F.repeat(own, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.greatest(F.length(value) - 1, F.lit(SHORTEST))))
        .when(value.contains("@"), F.concat(_spoken(own, 6), F.lit("."), F.lpad((_number(F.reverse(own)) % 10**10).cast("string"), 10, "0"), F.lit("@mail.example.com")))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(own, 1, 16))))
        .when(value.contains(":"), F.concat(F.lit("2001:db8"), F.regexp_replace(F.substring(own, 1, 24), "(.{4})", ":$1")))
        .when(value.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), address)
        .when(value.rlike(r"^\p{Ll}$"), _other_letter(value, key))
        .when(value.rlike(r"^\p{Ll}"), name)
        .when(value.rlike("^[A-Z]"), F.concat(F.substring(value, 1, 2), F.upper(F.substring(own, F.lit(1), F.length(value) - 2))))
        .otherwise(F.concat(country, _digits(F.substr(value, F.length(country) + 1), digest)))
    )


def _clashes(found: DataFrame, key: str, bits: Callable[[Column], Column]) -> dict[str, int]:
    """Values whose surrogate another value has already, with the attempt that gives each one of its own."""
    values = stored(found.select(F.explode("__identity").alias("value")).distinct(), "private")
    attempts: dict[str, int] = {}
    while True:
        named = values.withColumn("surrogate", bits(surrogate(F.col("value"), key, _attempt(F.col("value"), attempts))))
        first = named.groupBy("surrogate").agg(F.min("value").alias("first"), F.max("value").alias("last")).where("first < last")
        again = [r.value for r in named.join(first, "surrogate").where("value != first").select("value").limit(EXCEPTIONS + 1).collect()]
        if not again:
            return attempts
        attempts |= {v: attempts.get(v, 0) + 1 for v in again}
        if len(attempts) > EXCEPTIONS:
            raise ValueError(f"over {EXCEPTIONS} surrogates clash")


def _attempt(value: Column, attempts: dict[str, int]) -> Column:
    if not attempts:
        return F.lit(0)
    known = F.create_map(*(F.lit(x) for pair in attempts.items() for x in pair))
    return F.coalesce(known[value], F.lit(0))


def replace_private_data(docs: DataFrame, key: str, text_col: str = "text", shorten: Callable[[Column], Column] = lambda s: s) -> DataFrame:
    """``docs`` with every private value in ``text_col`` replaced.

    Found are e-mail and network addresses (IPv4 and IPv6), phone, card, account
    and social security numbers, cloud keys, labelled passwords and tokens, and
    names after a title.  Each word of such a name is also replaced wherever
    else the same document has it, with a title or without.  One value has one
    surrogate in the whole corpus, however it is titled, labelled or
    capitalised, and different values have different ones: digits go through a
    keyed permutation, and all distinct values are checked for clashes, which
    get another attempt.  Texts stay in place; only the distinct values are
    shuffled.  Null and empty texts are returned as they are.  ``shorten`` is
    applied to surrogates.
    """
    names = F.col("__names")
    with_names = F.concat(F.lit(f"{START}(?:{UNNAMED}|(?:"), names, F.lit(rf"){END}|\p{{Lu}}(?=\. ?{LINK}(?:"), names, F.lit(f"){END}))"))
    found = (
        docs.withColumn("__found", F.regexp_extract_all(text_col, F.lit(PRIVATE), F.lit(0)))
        .withColumn("__names", _names_pattern(F.col("__found")))
        .withColumn("__pattern", F.when(names != "", with_names).otherwise(F.lit(PRIVATE)))
        .withColumn("__found", F.when(names != "", F.regexp_extract_all(text_col, F.col("__pattern"), F.lit(0))).otherwise(F.col("__found")))
        .withColumn("__identity", F.transform("__found", _identity))
    )
    attempts = _clashes(found.select("__identity"), key, shorten)
    between = F.split(text_col, F.col("__pattern"), -1)
    instead = F.zip_with("__found", "__identity", lambda v, i: _written(v, i, shorten(surrogate(i, key, _attempt(i, attempts)))))
    joined = F.array_join(F.zip_with(between, instead, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return found.withColumn(text_col, F.when(F.size("__found") > 0, joined).otherwise(F.col(text_col))).drop("__found", "__names", "__pattern", "__identity")
