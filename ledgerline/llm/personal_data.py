"""Replacement of personal data with keyed surrogates of the same kind and form.

E-mail and IP addresses, phone and card numbers, secrets in hexadecimal or with
a known prefix, and names after a title are found by patterns, as are later
mentions of such a name's surname in the same text.  A surrogate depends on a
secret key and on the entity, whatever its case or, for numbers, the way its
digits are grouped, so an entity has the same surrogate wherever it stands.
Letters stay letters of their script and case, digits stay digits, card numbers
stay valid, and names keep their title and are built of syllables with an ending
for its gender.  Surrogates of all entities are compared with each other and with
the entities; where two clash, one is drawn again, from a larger range each time.

All of it is column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerline.llm import tables
from ledgerline.llm.expressions import once

WOMEN = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа"
MEN = "Mr|Herr|Señor|Monsieur|Господин"
ANYONE = "Dr|Prof|Professor|Doctor|Доктор"
TITLE = rf"^(?:{WOMEN}|{MEN}|{ANYONE})\.? "
_NAME = r"\p{Lu}[\p{L}'-]{1,40}"
# Beginnings of the access keys and tokens of common services.
KEY_PREFIX = (r"(?:A[KS]IA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[a-z]-|sk-|[prs]k_(?:live|test)_|hf_|npm_|SG\.|eyJ)")
_HEX = "[0-9A-Fa-f]{1,4}"
_PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"(?<!\d[.-])(?:\+?1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)",
    r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"(?:\+[1-9]|00[1-9]\d{0,2}[ .-]\d)(?:[ ./-]{0,2}(?:\(\d{1,5}\)|\d)){7,14}(?!\d)",
    # With the leading 0 of calls within a country.
    r"0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}(?![ -]?\d{4}|\d)",
    r"0\d(?:[ .]\d\d){4}(?![ .]?\d)",
]
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "phone": rf"(?=[\d+(])(?<![\p{{L}}\p{{N}}+])(?:{'|'.join(_PHONES)})",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    # With "::" a digit is needed, as names in program code are joined by it too.
    "ip6": rf"(?=[0-9A-Fa-f:]{{0,4}}:)(?<![\p{{L}}\p{{N}}:])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,6}}::{_HEX}"
           rf"(?::{_HEX}){{0,6}}|{_HEX}(?::{_HEX}){{1,6}}::|::(?:{_HEX}:){{1,6}}{_HEX})(?![\p{{L}}\p{{N}}:]|\.\d)",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])",
    "key": rf"(?=[AESaeghnprsx])(?<![\p{{L}}\p{{N}}]){KEY_PREFIX}(?=[A-Za-z_.-]*\d)[\w-]{{16,}}(?:\.[\w-]+){{0,2}}",
    "name": rf"(?<!\p{{L}})(?:{WOMEN}|{MEN}|{ANYONE})\.? {_NAME}(?: {_NAME})?",
}
PATTERN = "|".join(KINDS.values())
# Alphabets from which letters are drawn; a letter of another one gets a Latin letter.
ALPHABETS = {
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшщэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

# Consonants and vowels of surrogate names, and their endings for women and men.
SYLLABLES = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстфх", "аеиоу", "ина", "ин"),
    r"\p{IsGreek}": ("βγδζκλμνπρστφχ", "αειοω", "α", "ος"),
    r"\p{L}": ("bcdfgklmnprstvz", "aeiou", "a", "o"),
}
IP = r"^(?:\d{1,3}\.){3}\d{1,3}$"
NUMBER = r"^[+(\d][\d ()./-]*$"
# The country of a phone number, or the prefix of a key, stays.
KEPT = (r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|"
        r"1[ .-](?=\d{3}[ .-]\d{3}[ .-]\d{4}$)|" + KEY_PREFIX + ")")


def _identity(form: Column) -> Column:
    """What all forms of an entity have in common: digits of a number, gender and words of a name, or lower case."""
    gender = F.when(form.rlike(f"^(?:{WOMEN})"), "w ").when(form.rlike(f"^(?:{MEN})"), "m ").otherwise("")
    return (F.when(form.rlike(TITLE), F.concat(gender, F.lower(F.regexp_replace(form, TITLE, ""))))
            .when(form.rlike(NUMBER) & ~form.rlike(IP), F.regexp_replace(F.regexp_replace(form, KEPT, ""), "[^0-9]", ""))
            .otherwise(F.lower(form)))


def _disguise(text: Column, seed: Column, letters: dict[str, str] = ALPHABETS) -> Column:
    """Each letter and digit replaced by one drawn from ``seed`` and its place, the case kept."""
    def swap(digest: Column, c: Column, i: Column) -> Column:
        drawn = F.conv(F.substring(digest, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")
        out = F.when(c.rlike("[0-9]"), (drawn % 10).cast("string"))
        for script, alphabet in letters.items():
            letter = F.substring(F.lit(alphabet), drawn % len(alphabet) + 1, F.lit(1))
            out = out.when(c.rlike(script), F.when(c.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter))
        return out.otherwise(c)

    return once(F.sha2(seed, 512), lambda digest: F.array_join(
        F.transform(F.split(text, ""), lambda c, i: swap(digest, c, i)), ""))


def _number(form: Column, seed: Callable[[Column], Column]) -> Column:
    """Other digits in the same groups; if the check sum of a card number holds, it holds again."""
    def valid(digits: Column) -> Column:
        return (F.length(digits) >= 13) & F.call_function("luhn_check", digits)

    def checked(old: Column, new: Column) -> Column:
        endings = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(
            F.regexp_replace(new, r"\d$", ""), d.cast("string")))
        return F.when(valid(old), F.filter(endings, valid)[0]).otherwise(new)

    def grouped(digits: Column) -> Column:
        def place(i: Column) -> Column:
            return F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), "[^0-9]", ""))
        return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(
            c.rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")

    return once(F.regexp_replace(form, "[^0-9]", ""), lambda old: once(
        _disguise(old, seed(old)), lambda new: once(checked(old, new), grouped)))


def _name(word: Column, title: Column, attempt: Column, seed: Column) -> Column:
    """A name of open syllables in the script of ``word``, one more with each attempt."""
    def build(digest: Column, consonants: str, vowels: str, woman: str, man: str) -> Column:
        def letter(letters: str, i: Column) -> Column:
            drawn = F.conv(F.substring(digest, 2 * (i % 64) + 1, F.lit(2)), 16, 10).cast("int")
            return F.substring(F.lit(letters), drawn % len(letters) + 1, F.lit(1))

        syllables = F.transform(F.sequence(F.lit(1), attempt + 2), lambda i: F.concat(
            letter(consonants, 2 * i), letter(vowels, 2 * i + 1)))
        ending = F.when(title.rlike(f"^(?:{WOMEN})"), woman).when(title.rlike(f"^(?:{MEN})"), man).otherwise("")
        return F.concat(F.array_join(syllables, ""), letter(consonants, F.lit(0)), ending)

    def cased(new: Column) -> Column:
        return F.when(word == F.upper(word), F.upper(new)).otherwise(F.initcap(new))

    def in_script(digest: Column) -> Column:
        out = F
        for script, parts in SYLLABLES.items():
            out = out.when(word.rlike(script), build(digest, *parts))
        return out

    return once(once(F.sha2(seed, 512), in_script), cased)


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity that one of the patterns has found."""
    def seed(part: Column) -> Column:
        return F.concat_ws("\n", F.lit(key), attempt.cast("string"), F.lower(part))

    def after(pattern: str) -> Column:
        return F.regexp_replace(entity, pattern, "")

    def byte(i: int) -> Column:
        return F.conv(F.substring(F.sha2(seed(entity), 256), 2 * i + 1, 2), 16, 10).cast("int")

    hosts = 100 * F.pow(F.lit(10), F.least(attempt, F.lit(15))).cast("long")
    host = F.pmod(F.xxhash64(seed(after("^[^@]*@"))), hosts).cast("string")
    # A private network, and beyond it the reserved ones.
    network = F.when(attempt == 0, 10).otherwise(240 + byte(3) % 15)
    groups = [F.substring(F.sha2(seed(entity), 256), 4 * i + 1, 4) for i in range(7)]
    return (F.when(entity.contains("@"), F.concat(_disguise(F.regexp_replace(entity, "@.*$", ""), seed(entity)),
                                                  F.lit("@mail"), host, F.lit(".example.net")))
            .when(entity.rlike(TITLE), F.concat(F.regexp_extract(entity, TITLE, 0), F.array_join(
                F.transform(F.split(after(TITLE), " "), lambda word: _name(word, entity, attempt, seed(word))), " ")))
            .when(entity.rlike(IP), F.concat_ws(".", *[part.cast("string") for part in (network, byte(0), byte(1), byte(2))]))
            .when(entity.rlike("^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*$"), F.concat_ws(":", F.lit("fd00"), *groups))  # a private network
            .when(entity.rlike(r"^[0-9A-Fa-f]{32,}$"), _disguise(entity, seed(entity), {r"\p{L}": "abcdef"}))
            .when(entity.rlike(NUMBER), F.concat(F.regexp_extract(entity, KEPT, 0), _number(after(KEPT), seed)))
            .otherwise(F.concat(F.regexp_extract(entity, KEPT, 0), _disguise(after(KEPT), seed(entity)))))


def _attempts(entities: DataFrame, key: str) -> DataFrame:
    """For each entity, the number of the draw that gives it a surrogate of its own."""
    attempts = entities.select("entity", F.lit(0).alias("attempt"))
    while True:
        new = _identity(surrogate(F.col("form"), F.col("attempt"), key))
        drawn = tables.staged(attempts.join(entities, "entity").select("entity", "attempt", new.alias("surrogate")),
                              "surrogates")
        # The first entity with a surrogate keeps it, unless the surrogate is itself an entity of the texts.
        owner = drawn.groupBy("surrogate").agg(F.min("entity").alias("owner")).join(
            drawn.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti")
        clashing = drawn.join(owner, (drawn["surrogate"] == owner["surrogate"]) & (drawn["entity"] == owner["owner"]),
                              "left_anti").select("entity")
        clashing = tables.staged(clashing, "surrogate-clashes")
        if clashing.isEmpty():
            return drawn.select("entity", "attempt")
        attempts = drawn.join(clashing.withColumn("again", F.lit(1)), "entity", "left").select(
            "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    ``n_chars``, if there, is set to the new length where a text changes.  NULL
    and empty texts, and texts without personal data, stay as they are and are not shuffled.
    Names are found after a title, and from there on by their surname in the whole text.
    """
    forms = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    marked = tables.staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                                       forms.alias("forms")), "personal-data")
    holds = F.coalesce(F.size("forms") > 0, F.lit(False))
    found = marked.where(holds).select("row", F.posexplode("forms").alias("at", "form")).withColumn("entity", _identity(F.col("form")))
    attempts = _attempts(tables.staged(found.groupBy("entity").agg(F.min("form").alias("form")), "entities"), key)
    new = (found.join(attempts, "entity").withColumn("new", surrogate(F.col("form"), F.col("attempt"), key))
           .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "form", "new"))).alias("news"))
           .withColumn("surnames", F.array_distinct(F.transform(
               F.filter("news", lambda n: n["form"].rlike(TITLE)),
               lambda n: F.struct(*[F.substring_index(n[c], " ", -1).alias(c) for c in ("form", "new")])))))
    text = F.array_join(F.flatten(F.transform(F.split("doc.text", PATTERN, -1), lambda part, i: F.array(
        _without_surnames(part, F.col("surnames")), F.coalesce(F.get("news", i)["new"], F.lit(""))))), "")
    changed = marked.where(holds).join(new, "row").select("doc", text.alias("changed"))
    values = {"text": F.col("changed"), "n_chars": F.length("changed").cast("long")}
    return marked.where(~holds).select("doc.*").unionByName(changed.select(
        *[values.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]))


def _without_surnames(part: Column, surnames: Column) -> Column:
    """A piece of text with the surnames (form, new) that stand in it replaced."""
    def replaced(pattern: Column) -> Column:
        return once(F.regexp_extract_all(part, pattern, F.lit(0)), lambda found: F.array_join(F.flatten(F.transform(
            F.split(part, pattern, -1), lambda rest, i: F.array(rest, F.coalesce(
                F.get(F.filter(surnames, lambda s: s["form"] == F.get(found, i)), F.lit(0))["new"], F.lit(""))))), ""))

    names = F.array_join(F.transform(surnames, lambda s: s["form"]), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?=\p{Lu})(?:"), names, F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(surnames) == 0, part).otherwise(once(pattern, replaced))


def anonymous_documents(spark: SparkSession, tables_dir: str, key: str = "change-me") -> DataFrame:
    """All documents with their personal data replaced. Keep ``key`` secret: it ties surrogates to entities."""
    return replace_personal_data(tables.read(spark, tables_dir, "documents"), key)
