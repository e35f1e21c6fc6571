"""Replace personal data by pseudonyms of the same format.

Card, account (IBAN), phone and US social security numbers, IP addresses, dates
and e-mail addresses are found by pattern and validated.  A value's digits or
letters are read as one number below the count of all values of its format, and
a keyed Feistel network permutes these numbers.  So a pseudonym is a valid value
of the same format, equal values get equal pseudonyms in every document, however
they are written, different values get different ones, and only the key's holder
can undo it.  Phone and account numbers keep their country.
"""

from __future__ import annotations

import datetime
import ipaddress
import re
import sys
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillroll.llm.frames import text_slices

cloudpickle.register_pickle_by_value(sys.modules[text_slices.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 8
LETTERS = "abcdefghijklmnopqrstuvwxyz"
DIGIT = "0123456789"

# Country codes of phone numbers that have one or two digits; all others have three.
SHORT_COUNTRY_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
# The first three digits that a social security number may have.
SOCIAL_AREAS = [area for area in range(1, 900) if area != 666]

# Values that start with a letter, as some of their kind do.
LETTER_FORMS = tuple((kind, re.compile(form)) for kind, form in (
    ("email", r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}(?!\w)"),
    ("iban", r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
))
# Values whose form shows where they end, the likeliest first.
CLEAR_FORMS = LETTER_FORMS + tuple((kind, re.compile(form)) for kind, form in (
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"),
    ("date", r"(?<![\d/-])(?<!\d\.)(?:\d{4}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:/\d\d?/|\.\d\d?\.)\d{4})(?![\d/-]|\.\d)"),
    ("card", r"(?<!\d)\d{4}(?:[ -]\d{4}){3}(?!\d)"),
    ("card", r"(?<!\d)(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3})(?!\d)"),
    ("phone", r"(?<![\d+])(?:\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"),
    ("phone", r"(?<![\w.+-])[2-9]\d\d[2-9]\d{6}(?!\w|[.-]\d)"),
    ("social", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
))
# Values in groups of any size, which may run on into the digits beside them.
OPEN_FORMS = tuple((kind, re.compile(form)) for kind, form in (
    ("card", r"(?<!\d)(?:\d[ -]?){12,18}\d(?!\d)"),
    ("phone", r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"),
))
# Most characters start no value: one look at a character rules out all forms but those that start with a letter.
PATTERN = re.compile(
    rf"(?=[\d(+])(?:{'|'.join(form.pattern for _, form in CLEAR_FORMS[len(LETTER_FORMS):] + OPEN_FORMS)})"
    f"|(?=[A-Za-z0-9])(?:{'|'.join(form.pattern for _, form in LETTER_FORMS)})"
)
DIGITS = re.compile(r"\d+")


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of the numbers below ``size``.

    The network permutes numbers of an even count of bits.  A result of ``size``
    or more is permuted again until it is below."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mixed(n: int, part: int) -> int:
        digest = blake2b(f"{kind} {size} {n} {part}".encode(), key=key, digest_size=(half + 7) // 8)
        return int.from_bytes(digest.digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for n in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if undo:
                left, right = right ^ mixed(n, left), left
            else:
                left, right = right, left ^ mixed(n, right)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that makes a card number of ``digits`` and itself valid."""
    doubled = (int(d) * 2 if n % 2 == 0 else int(d) for n, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def account_check(country: str, account: str) -> str:
    """The two digits that make an IBAN of ``country`` and ``account`` valid."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def country_code(digits: str) -> str:
    """The country code with which an international phone number starts."""
    return next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_COUNTRY_CODES), digits[:3])


def refill(shape: str, characters: str) -> str:
    """``shape`` with its digits and capitals replaced by ``characters`` in order."""
    left = iter(characters)
    return "".join(next(left) if c.isdigit() or c.isupper() else c for c in shape)


def pseudonym(kind: str, value: str, key: bytes, undo: bool = False) -> str | None:
    """The value that stands for ``value``, or None if that is not valid for its kind."""

    def moved(number: int, size: int) -> int:
        return permute(number, size, key, kind, undo)

    def redrawn(characters: str, sets: list[str]) -> str:
        """Other ``characters``, each from its own set: they are the digits of one number in mixed bases."""
        number, size, new = 0, 1, []
        for c, members in zip(characters, sets):
            number, size = number * len(members) + members.index(c), size * len(members)
        number = moved(number, size)
        for members in reversed(sets):
            number, place = divmod(number, len(members))
            new.append(members[place])
        return "".join(reversed(new))

    if kind != "email":
        value = "".join(str(int(c)) if c.isdecimal() else c for c in value)
    digits = "".join(c for c in value if c in DIGIT)
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        body = str(moved(int(digits[:-1]), 10 ** (len(digits) - 1))).zfill(len(digits) - 1)
        return refill(value, body + check_digit(body))
    if kind == "phone":
        if not 8 <= len(digits) <= 15:
            return None
        # A zero in brackets is dialled within the country only, and no part of the number.
        code = country_code(digits) + "0" * ("(0)" in value) if value[0] == "+" else ""
        number = digits[len(code):]
        # In North America, neither the area nor the exchange starts with 0 or 1; elsewhere, no number starts with 0.
        firsts = {0: 2, 3: 2} if code in ("", "1") and len(number) == 10 else {0: 1}
        sets = [DIGIT[firsts.get(n, 0):] if int(d) >= firsts.get(n, 0) else DIGIT[:firsts[n]] for n, d in enumerate(number)]
        return refill(value, code + redrawn(number, sets))
    if kind == "social":
        area, group, serial = map(int, value.split("-"))
        if area not in SOCIAL_AREAS or not group or not serial:
            return None
        rest, serial = divmod(moved((SOCIAL_AREAS.index(area) * 99 + group - 1) * 9999 + serial - 1, len(SOCIAL_AREAS) * 99 * 9999), 9999)
        return f"{SOCIAL_AREAS[rest // 99]:03}-{rest % 99 + 1:02}-{serial + 1:04}"
    if kind == "iban":
        joined = value.replace(" ", "")
        country, account = joined[:2], joined[4:]
        if account_check(country, account) != joined[2:4]:
            return None
        account = redrawn(account, [DIGIT if c.isdigit() else LETTERS.upper() for c in account])
        return refill(value, country + account_check(country, account) + account)
    if kind == "ip" and ":" in value:
        try:
            address = int(ipaddress.IPv6Address(value))
        except ValueError:
            return None
        # The first group tells what kind of address it is, so it stays.
        first, rest = divmod(address, 1 << 112)
        return str(ipaddress.IPv6Address(first << 112 | moved(rest, 1 << 112)))
    if kind == "ip":
        parts = [int(part) for part in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, moved(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))
    if kind == "date":
        parts = DIGITS.findall(value)
        year_first = len(parts[0]) == 4
        year, month, day = map(int, parts if year_first else reversed(parts))
        month_first = not year_first and month > 12
        if month_first:
            month, day = day, month
        try:
            found = datetime.date(year, month, day)
        except ValueError:
            return None
        # A date stays in its century.
        first = datetime.date(max(1, year // 100 * 100), 1, 1)
        last = datetime.date(year // 100 * 100 + 99, 12, 31)
        new = first + datetime.timedelta(moved((found - first).days, (last - first).days + 1))
        # Days and months below ten have a leading zero unless one of them was written without.
        width = min(map(len, parts))
        month, day, year = f"{new.month:0{width}}", f"{new.day:0{width}}", f"{new.year:04}"
        mark = value[len(parts[0])]
        return mark.join((year, month, day) if year_first else (month, day, year) if month_first else (day, month, year))
    name, domain = value.lower().split("@")
    return redrawn(name, [LETTERS if c in LETTERS else DIGIT if c in DIGIT else c for c in name]) + "@" + domain


def replacer(key: bytes) -> Callable[[str], tuple[str, list[tuple[int, int, str]]]]:
    """A function that gives a text's pseudonymised form and where it holds pseudonyms."""

    def clear_value(text: str, start: int) -> tuple[str, int, str] | None:
        for kind, form in CLEAR_FORMS:
            match = form.match(text, start)
            while match:
                if (new := pseudonym(kind, match[0], key)) is not None:
                    return kind, match.end(), new
                # The last group of an account number may be the word after it.
                end = text.rfind(" ", start, match.end()) if kind == "iban" else -1
                match = form.fullmatch(text, start, end) if end > 0 else None
        return None

    def value_at(text: str, start: int) -> tuple[str, int, str] | None:
        """Kind, end and pseudonym of the value that starts at ``start``."""
        if found := clear_value(text, start):
            return found
        for kind, form in OPEN_FORMS:
            if not (match := form.match(text, start)):
                continue
            groups = [group.span() for group in DIGITS.finditer(text, start, match.end())]
            others = [(at, *other[:2]) for at, _ in groups[1:] if (other := clear_value(text, at))]
            for _, end in reversed(groups):
                # A value takes in no other one, but a phone number with its country code ends with the one without.
                alone = all(at >= end or (kind == other == "phone" and stop == end) for at, other, stop in others)
                if alone and form.fullmatch(text, start, end) and (new := pseudonym(kind, text[start:end], key)) is not None:
                    return kind, end, new
        return None

    def replace(text: str) -> tuple[str, list[tuple[int, int, str]]]:
        parts, spans, at, length = [], [], 0, 0
        match = PATTERN.search(text)
        while match:
            start = match.start()
            if found := value_at(text, start):
                kind, end, new = found
                parts += text[at:start], new
                length += start - at
                spans.append((length, length + len(new), kind))
                length, at = length + len(new), end
            else:
                # The digits after the first group may still start a value.
                end = DIGITS.search(text, start).end()
            match = PATTERN.search(text, end)
        return "".join(parts) + text[at:] if spans else text, spans

    return replace


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, spans) for every row of ``docs``: the text with pseudonyms, and where they stand.

    ``key`` has 16 to 64 bytes; who knows it can turn pseudonyms back.  ``spans``
    holds (start, end, kind) in code points of the new text.  Null texts stay
    null, and repeated rows are replaced alike.  Numbers and dates that are not
    valid stay as they are.  Digits of other scripts become 0 to 9.  A date is read
    with the day before the month unless only the other order is valid; such a
    date keeps its order, so its pseudonym may read like that of another day."""
    if not 16 <= len(key) <= 64:
        raise ValueError("the key needs 16 to 64 bytes")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = replacer(key)
        for part in text_slices(batches):
            found = [(None, []) if text is None else replace(text) for text in part.column("text").to_pylist()]
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in spans] for _, spans in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([text for text, _ in found], pa.string()), pa.array(spans, pa.list_(span))], ["doc_id", "text", "spans"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, text string, spans array<struct<start:int,end:int,kind:string>>")
