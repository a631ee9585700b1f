"""Keyed one-to-one replacement of strings, as Spark column expressions.

A replaced string keeps its length and the kind of every character: digits stay
digits, vowels stay vowels of the same script and case, and letters of other
scripts become letters near them.  The characters at even and odd places are
moved within their alphabets by amounts that depend on the key and on the other
half, in steps that can be undone.  So two different strings never get the same
surrogate, no string keeps its own value, and a string has the same surrogate
wherever it occurs.  Whoever has the key can undo the replacement.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâãåéèêëíìîïóòôõúùûäöü", "ñçß",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ",
]
# The other small letters of Latin, Greek, Cyrillic and Armenian that have a capital of their own.
LETTERS += ["".join(c for c in map(chr, codes) if c not in "".join(LETTERS) and len(c.upper()) == 1 and c.upper() != c == c.upper().lower())
            for codes in (range(0x100, 0x250), range(0x370, 0x400), range(0x400, 0x530), range(0x560, 0x588))]
DIGITS = "0123456789"
WORDS = [DIGITS, *LETTERS, *[a.upper() for a in LETTERS if len(a.upper()) == len(a)]]
HEX = [DIGITS, "abcdef", "ABCDEF"]
# One character, without upper or lower case, for each value of a byte.
BYTES = "".join(chr(0x4E00 + value) for value in range(256))

# All other letters, marks and numbers: stretches of neighbouring code points, counted through.
NEAR = 32


def _other_stretches() -> list[tuple[int, int]]:
    """First code point and length of each stretch of letters, marks and numbers outside ``WORDS``."""
    listed, found = set("".join(WORDS)), []
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] in "LMN" and chr(code) not in listed:
            if found and found[-1][0] + found[-1][1] == code:
                found[-1] = (found[-1][0], found[-1][1] + 1)
            else:
                found.append((code, 1))
    return found


_STRETCHES = _other_stretches()
_FIRST = [first for first, _ in _STRETCHES]
_BEFORE = [0, *accumulate(size for _, size in _STRETCHES)]
_OTHER = r"[\p{L}\p{M}\p{N}]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _half(chars: Column, parity: int) -> Column:
    return F.lower(F.array_join(F.filter(chars, lambda c, i: i % 2 == parity), ""))


def _numbers(values: list[int]) -> Column:
    """A constant array, given to Spark as one string instead of a literal for each value."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<int>")


def _place_in(starts: list[int], value: Column) -> Column:
    """How many of the rising ``starts`` are not above ``value``."""
    return F.size(F.filter(_numbers(starts), lambda start: start <= value))


def _other_moved(char: Column, by: Callable[[Column], Column]) -> Column:
    """A letter of any script moved among the ``NEAR`` letters around it."""
    def number(code: Column) -> Column:
        return let(_place_in(_FIRST, code), lambda at: code - F.element_at(_numbers(_FIRST), at)
                   + F.element_at(_numbers(_BEFORE), at))

    def letter(number: Column) -> Column:
        code = let(_place_in(_BEFORE, number), lambda at: number - F.element_at(_numbers(_BEFORE), at)
                   + F.element_at(_numbers(_FIRST), at))
        return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")

    # The last letters, fewer than NEAR, belong to the group before them.
    last = _BEFORE[-1] // NEAR - 1

    def moved(number: Column) -> Column:
        group = F.least(F.floor(number / NEAR), F.lit(last))
        size = F.when(group == last, F.lit(_BEFORE[-1] - last * NEAR)).otherwise(F.lit(NEAR))
        return letter((group * NEAR + F.pmod(number - group * NEAR + by(size), size)).cast("int"))
    return let(number(F.ascii(char)), moved)


def _moved(chars: Column, parity: int, key: Column, step: str, alphabets: list[str], way: int) -> Column:
    """The characters at places of ``parity`` moved by amounts drawn from the other half."""
    joined = F.lit("".join(alphabets))
    sizes = _numbers([len(a) for a in alphabets for _ in a])
    starts = _numbers([start for a, start in zip(alphabets, accumulate(map(len, alphabets), initial=1)) for _ in a])

    def move(stream: Column) -> Column:
        def one(char: Column, place: Column) -> Column:
            def by(size: Column) -> Column:
                drawn = F.xxhash64(stream, place)
                # The middle step moves every character, by 1 to size - 1 places.
                return F.pmod(drawn, size - 1) + 1 if way == 0 else way * F.pmod(drawn, size)

            def listed(at: Column) -> Column:
                size, start = F.element_at(sizes, at), F.element_at(starts, at)
                new = F.substring(joined, (start + F.pmod(at - start + by(size), size)).cast("int"), F.lit(1))
                other = F.when(char.rlike(_OTHER), _other_moved(char, by)).otherwise(char) if alphabets is WORDS else char
                return F.when(at > 0, new).otherwise(other)
            return F.when(place % 2 == parity, let(F.instr(joined, char), listed)).otherwise(char)
        return F.transform(chars, one)

    return let(F.sha2(F.concat_ws("\u0000", key, F.lit(step), _half(chars, 1 - parity)), 256), move)


def surrogate(value: Column, key: Column, alphabets: list[str]) -> Column:
    """The surrogate of a string.

    Characters outside ``alphabets`` stay as they are, but with ``WORDS`` all
    letters, marks and numbers of any script are replaced.
    """
    odd_first = let(F.split(value, ""), lambda chars: _moved(chars, 1, key, "outer", alphabets, 1))
    even = let(odd_first, lambda chars: _moved(chars, 0, key, "inner", alphabets, 0))
    return F.array_join(let(even, lambda chars: _moved(chars, 1, key, "outer", alphabets, -1)), "")


def refilled(template: Column, payload: Column, kept: str) -> Column:
    """``template`` with its characters of class ``kept`` replaced, in order, by those of ``payload``."""
    place = F.sequence(F.lit(1), F.length(template))
    return F.array_join(F.transform(place, lambda i: let(
        F.substring(template, i, F.lit(1)), lambda char: F.when(
            char.rlike(kept), F.substring(payload, F.length(F.regexp_replace(
                F.substring(template, F.lit(1), i), F.lit(f"(?!{kept})(?s:.)"), F.lit(""))), F.lit(1)))
        .otherwise(char))), "")
