"""Personal data and secrets, replaced by surrogates of the same kind and format.

Numbers, addresses and tokens go through a keyed permutation of all values with
the same format. So equal values get equal surrogates in every document, two
different values never share one, and no value stays as it is. Card numbers
keep their check digit right, or wrong.

Name words go through such a permutation letter by letter: vowels become vowels
and consonants consonants of the same script, and accents and apostrophes stay.
Names that end like women's (Anna, Анна) keep such an ending, and no others get
one. So a name's surrogate depends on the key and the name alone, not on its
title or on other documents. Initials become other letters, and particles such
as "van der" stay.

A name is found behind a title. Its words are then replaced wherever they stand
in the same text with a capital, so later mentions without a title lead to the
same surrogate. An office behind a title ("Mr President") is taken for a name,
and people who never have a title in a text are not found.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.tables import read_table, texts_of

DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
ROUNDS = 6

# Titles before a name.
TITLES = [
    "Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Professor", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme",
    "Señor", "Señora", "Sr", "Sra", "Dra", "Господин", "Госпожа", "Κύριος", "Κυρία",
]
ANY_TITLE = "|".join(sorted(TITLES, key=len, reverse=True))
LETTER = r"[^\W\d_]"
CAPITAL = rf"[^\W\d_{''.join(char for char in map(chr, range(0x2000)) if char.islower() and char.isalpha())}]"
# An apostrophe belongs to the name in O'Brien, but not in Smith's or Smith'll.
APOSTROPHES = rf"(?:['’](?!(?:s|d|ll|re|ve)\b){LETTER}+)*"
WORD = re.compile(rf"(?<!\w){CAPITAL}{LETTER}*{APOSTROPHES}")
INITIAL = rf"{CAPITAL}(?:\.[ ]?|[ ])(?={CAPITAL}|{LETTER}+[ ]{CAPITAL})"
# Articles alone are none: they stand before offices and things (Monsieur le Directeur).
PARTICLE = r"(?:v[ao]n(?: de[mnr]?)?|von und zu|de(?: l[ao]s?)?|del|della|di|da|dos|du|ter|ten|bin|ibn)[ ]|(?:al|el)-|d['’]"
NAME_WORD = rf"(?:{INITIAL})*(?:{PARTICLE})?(?!(?:{ANY_TITLE})\b){CAPITAL}(?:{LETTER}+|(?=['’]{LETTER}{{2}})){APOSTROPHES}"
GAP = r"(?:\.[ \t]*|[ \t]+)"
NAME = re.compile(rf"\b((?:{ANY_TITLE})(?:{GAP}(?:{ANY_TITLE})\b)*)({GAP})({NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}|{CAPITAL}(?![\w'’]))")
NAME_OR_WORD = re.compile(rf"{NAME.pattern}|{WORD.pattern}")
# Vowels and consonants of each script.
ALPHABETS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
# Last letters of women's names, with the letter that surrogates have before them.
FEMININE = {"a": "n", "а": "н", "я": "н", "α": "ν", "η": "ν"}

ENTITY = re.compile(
    r"""(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?P<secret>\bAKIA[A-Z0-9]{16}\b|\b[0-9a-f]{32,64}\b)
    |(?P<ssn>\b\d{3}-\d{2}-\d{4}\b)
    |(?P<card>\b[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b)
    |(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}\b|\(\d{3}\)[ ]?\d{3}-\d{4}\b|\b\d{3}-\d{3}-\d{4}\b)
    |(?P<ip>\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b)""",
    re.X,
)


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\x1f".join(map(str, parts)).encode(), key=key, digest_size=32).digest(), "big")


def permute(key: bytes, kind: str, values: list[int], sizes: list[int]) -> list[int]:
    """Another list of numbers below `sizes`, by a keyed permutation that moves every list.

    A Feistel network maps the list to a number, a fixed number is added, and
    the network is run backwards.
    """
    half = len(sizes) // 2
    low, high = prod(sizes[:half]), prod(sizes[half:])
    if low * high < 2:
        return values

    def joined(numbers: list[int], limits: list[int]) -> int:
        total = 0
        for number, limit in zip(numbers, limits, strict=True):
            total = total * limit + number
        return total

    def mix(a: int, b: int, sign: int) -> tuple[int, int]:
        for i in range(ROUNDS) if sign > 0 else reversed(range(ROUNDS)):
            if i % 2:
                b = (b + sign * _number(key, kind, sizes, i, a)) % high
            else:
                a = (a + sign * _number(key, kind, sizes, i, b)) % low
        return a, b

    a, b = mix(joined(values[:half], sizes[:half]), joined(values[half:], sizes[half:]), 1)
    step = 1 + _number(key, kind, sizes) % (low * high - 1)
    a, b = mix(*divmod((a * high + b + step) % (low * high), high), -1)
    out = []
    for total, limits in ((b, sizes[half:]), (a, sizes[:half])):
        for limit in reversed(limits):
            total, number = divmod(total, limit)
            out.append(number)
    return out[::-1]


def _characters(key: bytes, kind: str, text: str, alphabet: Callable[[int, str], str]) -> str:
    """`text` with each character replaced within its alphabet; characters without one stay."""
    chars = list(text)
    places = [(i, letters) for i, char in enumerate(chars) if char in (letters := alphabet(i, char))]
    shape = kind + "".join("x" if char in alphabet(i, char) else char for i, char in enumerate(chars))
    moved = permute(key, shape, [letters.index(chars[i]) for i, letters in places], [len(letters) for _, letters in places])
    for (i, letters), number in zip(places, moved, strict=True):
        chars[i] = letters[number]
    return "".join(chars)


def _same_class(_: int, char: str) -> str:
    return next((letters for letters in (DIGITS, LOWER, UPPER) if char in letters), "")


def _luhn(digits: str) -> int:
    """Sum of a card number's digits, every second from the right doubled, modulo 10."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, value: str) -> str:
    """The replacement of an email address, secret, phone, card, social security or IP number."""
    if kind == "email":
        user, _, host = value.rpartition("@")
        hosts, _, top = host.rpartition(".")
        if not re.search(r"(^|\.)example\.(com|org|net)$", host):  # nobody owns these
            host = f"{_characters(key, 'host', hosts, _same_class)}.{top}"
        if not any(_same_class(0, char) for char in user):
            user = f"u{_number(key, 'user', user):x}"[:20]
        return f"{_characters(key, kind, user, _same_class)}@{host}"
    if kind == "secret":
        if value.startswith("AKIA"):
            return "AKIA" + _characters(key, kind, value[4:], lambda *_: DIGITS + UPPER)
        return _characters(key, kind, value, lambda *_: HEX)
    if kind == "ip":
        parts = list(map(int, value.split(".")))
        return ".".join(map(str, permute(key, kind, parts, [256] * 4)))
    if kind == "card":
        *_, last = (i for i, char in enumerate(value) if char.isdigit())
        moved = _characters(key, kind, value[1:last], lambda _, char: DIGITS if char.isdigit() else "")
        head = value[0] + moved
        plain = re.sub(r"\D", "", value)
        check = (_luhn(plain) - _luhn(re.sub(r"\D", "", head) + "0")) % 10
        return f"{head}{check}"
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
        rest = value[len(country) :]
        fictional = rest.find("555")  # an exchange that is never given out stays
        return country + _characters(key, kind + country, rest, lambda i, char: DIGITS if char.isdigit() and not 0 <= i - fictional < 3 or char.isdigit() and fictional < 0 else "")
    return _characters(key, kind, value, lambda _, char: DIGITS if char.isdigit() else "")


def folded(word: str) -> str:
    """A name word as it is compared: in lower case, with a straight apostrophe."""
    return word.casefold().replace("’", "'")


@functools.cache
def _letters_like(letter: str) -> str:
    """The letters that may replace a small letter; of a rare script, those near it."""
    for alphabet in ALPHABETS:
        if letter in alphabet:
            return alphabet
    near = map(chr, range(ord(letter) & ~127, (ord(letter) | 127) + 1))
    plain = (char for char in near if char.upper() != char == char.upper().lower() == char.casefold() and not unicodedata.decomposition(char))
    return "".join(char for char in plain if not any(char in alphabet for alphabet in ALPHABETS))


def invented_name(key: bytes, word: str) -> str:
    """The replacement of a name word, which no other name word gets; upper case stays upper case."""
    plain = unicodedata.normalize("NFD", folded(word))
    ending = FEMININE.get(plain[-1], "") and FEMININE[plain[-1]] + plain[-1]
    stem = plain[:-1] if ending else plain

    def alphabet(i: int, char: str) -> str:
        letters = _letters_like(char)
        return letters if ending or i < len(stem) - 1 else "".join(letter for letter in letters if letter not in FEMININE)

    name = unicodedata.normalize("NFC", _characters(key, "name", stem, alphabet) + ending)
    name = name.upper() if word.isupper() else re.sub(r"(?:^|(?<='))\w", lambda match: match[0].upper(), name)
    return name.replace("'", "’") if "’" in word else name


def new_initial(key: bytes, letter: str) -> str:
    """Another capital of the same alphabet."""
    alphabet = next((letters for letters in (UPPER, "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ") if letter in letters), "")
    return _characters(key, "initial", letter, lambda *_: alphabet) if alphabet else UPPER[_number(key, "initial", letter) % len(UPPER)]


def names_in(text: str) -> set[str]:
    """Every word of the names that stand behind a title, as they are compared."""
    return {folded(word) for match in NAME.finditer(text) for word in WORD.findall(match[3]) if len(word) > 1}


def _holds_title(text: str) -> bool:
    return any(title in text for title in TITLES)


def replace_private_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Every document with surrogates for what is private in it.

    Columns: doc_id, text, n_replaced, kinds (sorted, comma-joined). The same
    key gives the same surrogates in every run and for any other documents. One
    row per row; null texts come back empty.
    """

    def replace(text: str) -> tuple[str, int, str]:
        kinds: list[str] = []
        known: set[str] = set()
        end = -1

        def entity(match: re.Match) -> str:
            kinds.append(match.lastgroup)
            return surrogate(key, match.lastgroup, match[0])

        def new_word(match: re.Match) -> str:
            return invented_name(key, match[0]) if len(match[0]) > 1 else new_initial(key, match[0])

        def name(match: re.Match) -> str:
            nonlocal end
            if match[1]:
                new = match[1] + match[2] + WORD.sub(new_word, match[3])
            elif len(match[0]) > 1 and folded(match[0]) in known:
                new = new_word(match)
            else:
                return match[0]
            # Words of one mention, such as a given and a last name, count once.
            if match[1] or end < 0 or text[end : match.start()] not in (" ", "-"):
                kinds.append("name")
            end = match.end()
            return new

        if re.search(r"[\d@]", text):
            text = ENTITY.sub(entity, text)
        if _holds_title(text):
            known, end = names_in(text), -1
            if known or NAME.search(text):
                text = NAME_OR_WORD.sub(name, text)
        return text, len(kinds), ",".join(sorted(set(kinds)))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [replace(text.as_py()) for text in batch.column("text")]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            new = [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int32(), pa.string()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *new], ["doc_id", "text", "n_replaced", "kinds"])

    return texts_of(documents).mapInArrow(rewrite, "doc_id bigint, text string, n_replaced int, kinds string")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without private data. A production run passes a secret key of its own."""
    return replace_private_data(read_table(spark, data_dir, "documents"), key=b"surrogates")
