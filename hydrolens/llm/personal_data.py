"""Personal data in texts, replaced by surrogates of the same kind and format.

Only Spark's own functions are used.  Entities are found with one pattern and
replaced in place, without a shuffle: a surrogate depends on the key and the
entity alone, so an entity has the same one in all documents, and as the map is
one to one, different entities stay different.  Where new letters would give one
of the listed names, they are replaced again until they do not, so that unlisted
and listed names stay apart as well.  Each text is still checked for clashes,
which are counted.  The parts of the names found in a text are also
replaced where they stand alone in it, each by the surrogate it has in the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.surrogates import BYTES, DIGITS, HEX, WORDS, let, refilled, surrogate

# Common given names by gender and script.  A name is replaced by another of its row.
GIVEN_NAMES = {
    "female Latin": "Alice Amelia Ana Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma Eva Hannah "
                    "Isabel Jennifer Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Nancy Olivia Patricia "
                    "Sandra Sarah Sofia Sophie Susan Ursula",
    "male Latin": "Andreas Antonio Carlos Charles Daniel David Francisco Hans Henry Jack James Jean Jorge Joseph Juan "
                  "Jürgen Klaus Louis Luis Manuel Mark Martin Michael Miguel Paul Pedro Peter Pierre Richard Robert "
                  "Stefan Thomas Wolfgang John William",
    "female Cyrillic": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "male Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    "female Greek": "Αικατερίνη Άννα Βασιλική Ελένη Μαρία Σοφία",
    "male Greek": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
TITLES = "Mr Mrs Ms Miss Mister Dr Prof Herr Frau Señor Señora Sr Sra Monsieur Madame Mme".split()

# What follows a given name in the names of places and institutions.
PLACES = ("Airport Avenue Bay Beach Bridge Castle Cathedral Church City College County Court Drive Falls Gardens Hall Harbor "
          "Harbour Hospital Hotel Institute International Island Lake Lane Library Museum Park Place River Road School Square "
          "Station Street Tower University").split()

_NAMES = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_NAME = r"\p{Lu}(?:[\p{L}-]|['’](?!s(?!\p{L})))*+"
# Words that follow a name in headlines and are not taken for a part of it elsewhere in the text.
_NO_NAMES = "A And As At By For From Has He His Her I In Is It Of On Or Says She The To Was Who With".split()
# Scripts without spaces between words.  All their letters come after U+0DFF, so Java need not look up the script of those before.
_TOUCHING = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}ー"
# Letters and digits of scripts that put spaces between words; in others an entity may touch the words around it.
_SPACED = rf"[\p{{L}}\p{{M}}\p{{N}}&&[\x{{0}}-\x{{DFF}}[^{_TOUCHING}]]]"
# A mailbox in such a script has no certain beginning, so the letters before the sign are all taken for it.
_UNSPACED = rf"[\x{{E00}}-\x{{10FFFF}}&&[{_TOUCHING}]]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Numbers without a country code: an area code with its leading 0 and the rest in common groups, a
# number in pairs, one without gaps, the Spanish groups that no amount has, and any after a word for phone.
_REST = r"(?:\d{5,8}(?:-\d{1,4})?|\d{3,4}[ -]\d{3,5}|\d{2,4}(?:[ -]\d{2,4}){2,3})"
_NATIONAL = (r"(?<!\d[.,/-])(?:"
             rf"\(0\d{{1,5}}\) ?{_REST}|0[1-9]\d{{1,3}}(?: ?[/-] ?| ){_REST}"
             r"|0[1-9](?<pair>[ .-])\d\d(?:\k<pair>\d\d){3}|0[1-9](?: \d{6,8}|(?<gap>[ -])\d{3,4}\k<gap>\d{4})"
             r"|(?<!ISBN[-: 10]{0,6})(?!0123456789)0[1-9]\d{7,9}"
             r"|[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d"
             r"|(?<=(?i:tel|phone|fono|fon|fax|mobile?|cell|тел|телефон|τηλ|móvil|电话|手机|電話)[.: :]{0,3})"
             r"\d(?:[ ./-]?\d){6,12})")

# Tried in this order where a word, number or sign begins.  Long patterns first look at one character, as most places fail there.
PATTERNS = {
    "email": rf"(?<![._%+-])(?:[{_SPACED}._%+-]++|{_UNSPACED}{{1,16}}+)@[{_SPACED}-]++(?:\.[{_SPACED}-]++)+",
    "ip": rf"(?=\d)(?<!\d\.)(?<!(?i:version|release|build)[ :]{{1,2}}){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" rf"(?!{_SPACED})",
    "secret": r"(?=[A-Fa-f]{0,31}\d)[0-9A-Fa-f]{32,}+" rf"(?!{_SPACED})",
    "card": r"(?:\d{13,19}+|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?=[+(\d])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|[2-9]\d\d [2-9]\d\d \d{4}"
             rf"|{_NATIONAL})(?!\d)",
    "social security": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\b\.? {_NAME}(?: {_NAME})?"
            rf"|(?:{_NAMES}) (?!(?:{'|'.join(PLACES)})(?!\p{{L}})){_NAME})",
}
ANY = rf"(?<!{_SPACED})(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern matches the whole entity; other words are parts of names."""
    kind = F.when(entity.rlike(r"^\p{Lu}"), "name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _digit_sum(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right, last one excluded, counts double."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        double = (F.length(digits) - place) % 2 == 1
        return total + F.when(double & (digit > 4), 2 * digit - 9).when(double, 2 * digit).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits) - 1), F.lit(0), add)


def _card(entity: Column, key: Column) -> Column:
    """The first digit stays, and a number whose last digit checks keeps one that does."""
    def replace(digits: Column) -> Column:
        inner = F.substring(digits, F.lit(2), F.length(digits) - 2)
        start = F.concat(F.substring(digits, 1, 1), surrogate(inner, key, [DIGITS]))
        last = let(F.concat(start, F.lit("0")), lambda new: F.pmod(
            F.substring(digits, -1, 1).cast("int") + _digit_sum(digits) - _digit_sum(new), F.lit(10)))
        return F.concat(start, last.cast("string"))
    return refilled(entity, let(F.regexp_replace(entity, r"\D", ""), replace), r"\d")


def _number(entity: Column, key: Column) -> Column:
    """All digits after a country code, whatever stands between them."""
    code = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substring(entity, F.length(code) + 1, F.length(entity))
    return F.concat(code, refilled(rest, surrogate(F.regexp_replace(rest, r"\D", ""), key, [DIGITS]), r"\d"))


def _account(entity: Column, key: Column) -> Column:
    """An account number keeps its country."""
    rest = F.substring(entity, F.lit(3), F.length(entity))
    return F.concat(F.substring(entity, 1, 2), refilled(
        rest, surrogate(F.regexp_replace(rest, " ", ""), key, WORDS), "[^ ]"))


def _email(entity: Column, key: Column) -> Column:
    """The mailbox and the domain each have a surrogate; the top-level domain stays."""
    domain = F.regexp_extract(entity, r"@(.*)\.[^.]*$", 1)
    return F.concat(surrogate(F.substring_index(entity, "@", 1), key, WORDS), F.lit("@"),
                    surrogate(domain, key, WORDS), F.lit("."), F.substring_index(entity, ".", -1))


def _address(entity: Column, key: Column) -> Column:
    """Network addresses are replaced as four values of a byte."""
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda o: F.substring(
        F.lit(BYTES), o.cast("int") + 1, F.lit(1))), "")
    return F.array_join(F.transform(F.split(surrogate(octets, key, [BYTES]), ""), lambda c: (
        F.instr(F.lit(BYTES), c) - 1).cast("string")), ".")


def _new_letters(part: Column, key: Column) -> Column:
    """The surrogate of a name that is not listed, taken again for as long as it is a listed one."""
    listed = TITLES + [name for names in GIVEN_NAMES.values() for name in names.split()]
    return F.aggregate(F.sequence(F.lit(0), F.lit(len(listed))), part, lambda name, step: F.when(
        (step == 0) | name.isin(listed), surrogate(name, key, WORDS)).otherwise(name))


def _person(entity: Column, key: Column) -> Column:
    """Titles stay, known given names become others of their gender and script, other names get new letters."""
    def word(part: Column) -> Column:
        out = _new_letters(part, key)
        for group, names in GIVEN_NAMES.items():
            row = F.array(*map(F.lit, names.split()))
            size = len(names.split())
            by = F.pmod(F.xxhash64(key, F.lit(group)), F.lit(size - 1)) + 1
            at = F.array_position(row, part)
            out = F.when(at > 0, F.element_at(row, (F.pmod(at - 1 + by, F.lit(size)) + 1).cast("int"))).otherwise(out)
        return F.when(F.regexp_replace(part, r"\.$", "").isin(TITLES), part).otherwise(out)
    return F.array_join(F.transform(F.split(entity, " "), word), " ")


def entity_surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity, by its kind."""
    secret = F.lit(key)
    return let(kind_of(entity), lambda kind: (
        F.when(kind == "email", _email(entity, secret)).when(kind == "ip", _address(entity, secret))
        .when(kind == "iban", _account(entity, secret)).when(kind == "secret", surrogate(entity, secret, HEX))
        .when(kind == "card", _card(entity, secret)).when(kind == "name", _person(entity, secret))
        .otherwise(_number(entity, secret))))


def name_parts(entities: Column) -> Column:
    """The distinct words, titles left out, of the names among the entities."""
    names = F.filter(entities, lambda e: e.rlike(f"^(?:{PATTERNS['name']})$"))
    words = F.array_distinct(F.flatten(F.transform(names, lambda e: F.split(e, " "))))
    return F.filter(words, lambda w: ~F.regexp_replace(w, r"\.$", "").isin(TITLES + _NO_NAMES))


def replace_personal_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text`` and add n_entities and n_clashes.

    ``n_entities`` counts the replaced places and ``n_clashes`` how many
    different entities of a text lost their difference, which is always 0.
    Null texts stay null and count 0.  Columns of those names are replaced, all
    others and texts without personal data stay as they are.
    """
    def entities(pattern: Column) -> Column:
        return F.coalesce(F.regexp_extract_all(F.col(text), pattern, F.lit(0)), F.array().cast("array<string>"))

    first = documents.withColumn("_found", entities(F.lit(ANY))).withColumn("_parts", name_parts(F.col("_found")))
    named = F.size("_parts") > 0
    again = F.concat(F.lit(ANY[:-1] + "|(?:"), F.array_join("_parts", "|"), F.lit(rf")(?!{_SPACED}))"))
    found = (first.withColumn("_pattern", F.when(named, again).otherwise(ANY))
             .withColumn("_found", F.when(named, entities(F.col("_pattern"))).otherwise(F.col("_found"))))
    made = found.withColumn("_made", F.transform("_found", lambda e: entity_surrogate(e, key)))
    between = F.split(F.col(text), F.col("_pattern"), -1)
    filled = F.array_join(F.zip_with(between, "_made", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return made.withColumns({
        text: F.when(F.size("_found") > 0, filled).otherwise(F.col(text)),
        "n_entities": F.size("_found").cast("long"),
        "n_clashes": (F.size(F.array_distinct("_found")) - F.size(F.array_distinct("_made"))).cast("long"),
    }).drop("_found", "_made", "_parts", "_pattern")
