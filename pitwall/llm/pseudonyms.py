"""Personal data replaced by values of the same format, the same for equal values everywhere."""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099
COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})")
PHONES = [
    r"\+[0-9]{1,3}[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}[ -]?[0-9]{4}(?![0-9])",
    # other groupings after a country code: 8 to 13 digits in all
    r"\+[1-9](?:[ .()/-]{0,2}[0-9]){7,12}(?<=[0-9]{2})(?![0-9]|[./-][0-9])",
    # an area code in brackets
    r"(?<![0-9A-Za-z])\((?:0[1-9][0-9]{0,3}|[2-9][0-9]{2})\)[ -]?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,2}(?![0-9])",
    # a zero before the area code: 9 to 12 digits in all, not a date and a time
    r"(?<![0-9A-Za-z_.+/-])(?![0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})0[1-9](?:[ /-]?[0-9]){7,10}(?<=[0-9]{2})(?![0-9A-Za-z_]|[./-][0-9])",
    r"(?<![0-9A-Za-z_.+/-])[2-9][0-9]{2}[-. ][0-9]{3}[-. ][0-9]{4}(?![0-9A-Za-z_]|[./-][0-9])",
]
DATES = [
    r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    *(rf"(?<![0-9./-])(?:[0-9]{{4}}{x}[0-9]{{1,2}}{x}[0-9]{{1,2}}|[0-9]{{1,2}}{x}[0-9]{{1,2}}{x}[0-9]{{4}})(?![0-9]|[./-][0-9])" for x in (r"\.", "/", "-")),
]
#: Cards as they are printed: without gaps, or in groups with the same mark between them.
CARD = r"(?<![0-9.])(?:[0-9]{13,19}|[0-9]{4}(?P<gap>[ -])(?:[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}(?:(?P=gap)[0-9]{1,3})?|[0-9]{6}(?P=gap)[0-9]{4,5}))(?![0-9])"


def permuted(x: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 to size - 1: a Feistel network over a square, walked until it is back in range."""
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(x, side)
        for i in range(ROUNDS):
            mixed = hmac.digest(key, f"{kind}:{size}:{i}:{right}".encode(), "sha256")
            left, right = right, (left + int.from_bytes(mixed[:16])) % side
        x = left * side + right
        if x < size:
            return x


def luhn_sum(digits: str) -> int:
    return sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits)))


def _refilled(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if x.isalnum() else x for x in text)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_sum(digits) % 10 or len(set(digits)) == 1:
        return None
    # the first digit, which names the kind of card, stays; the last one is the check digit
    n = len(digits) - 2
    body = digits[0] + f"{permuted(int(digits[1:-1]), 10**n, key, 'card' + digits[0]):0{n}d}"
    return _refilled(text, body + str(-luhn_sum(body + "0") % 10))


def _phone(text: str, key: bytes) -> str:
    """The country code, or the zero before an area code, stays."""
    prefix = COUNTRY.match(text)[0] if text[0] == "+" else "0" if re.sub(r"\D", "", text)[0] == "0" else ""
    digits = re.sub(r"\D", "", text)
    start = len(prefix.lstrip("+"))
    n, new = len(digits) - start, digits[start:]
    while True:
        new = f"{permuted(int(new), 10**n, key, 'phone' + prefix):0{n}d}"
        # area codes don't begin with these
        if text[0] == "+" or new[0] not in ("0" if prefix else "01"):
            return _refilled(text, digits[:start] + new)


def _date(text: str, key: bytes) -> str | None:
    """Year first, or last after day and month; with slashes or dashes the month comes first if it can."""
    mark = re.search(r"\D", text)[0]
    parts = text.split(mark)
    orders = ["%Y{0}%m{0}%d"] if len(parts[0]) == 4 else ["%d{0}%m{0}%Y"] if mark == "." else ["%m{0}%d{0}%Y", "%d{0}%m{0}%Y"]
    for order in orders:
        try:
            number = (datetime.strptime(text, order.format(mark)).date() - FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= number < DAYS:
            return None
        while True:
            number = permuted(number, DAYS, key, "date")
            day = FIRST_DAY + timedelta(number)
            if order == orders[0] or day.day > 12:  # else it would read as month first
                new = day.strftime(order.format(mark))
                short = any(len(x) == 1 for x in parts)
                return mark.join(x.lstrip("0") for x in new.split(mark)) if short else new
    return None


def _address(text: str, key: bytes) -> str | None:
    try:
        return str(IPv4Address(permuted(int(IPv4Address(text)), 2**32, key, "address")))
    except ValueError:
        return None


def _mail(text: str, key: bytes) -> str:
    """Letters of the name become letters and digits digits; the domain stays."""
    name, domain = text.rsplit("@", 1)
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if x in s), x) for x in name]
    number = size = 0
    for x, letters in zip(name, sets, strict=True):
        number, size = number * len(letters) + letters.index(x), max(size, 1) * len(letters)
    number = permuted(number, size, key, "mail" + "".join(s[0] for s in sets)) if size > 1 else number
    out = []
    for letters in reversed(sets):
        number, i = divmod(number, len(letters))
        out.append(letters[i])
    return "".join(reversed(out)) + "@" + domain


KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    "date": ("|".join(DATES), _date),
    "card": (CARD, _card),
    "phone": ("|".join(PHONES), _phone),
    "address": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _address),
}
#: What is searched for, one after the other: all kinds, then, in what is left, cards in any other grouping that no other digits
#: adjoin. Tables of numbers would otherwise hold a valid card nearly everywhere.
SEARCHES = [
    re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items())),
    re.compile(r"(?P<card>(?<![0-9.])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9]))"),
]
#: A text without any of these holds none of the above.
HINT = re.compile(r"@|[0-9][^0-9]?[0-9]")
DIGITS, TOKEN = re.compile("[0-9]+"), re.compile("[0-9]+|.", re.DOTALL)


def _found(text: str, key: bytes, search: re.Pattern, start: int, stop: int) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and pseudonym of all that is valid between two places.

    Of digits that are no valid card, fewer are tried, group by group; after a failure, the search goes on one group of digits later."""
    while m := search.search(text, start, stop):
        kind = next(x for x in KINDS if m.groupdict().get(x) is not None)
        ends = [m.end()]
        if kind == "card":
            ends = [x.end() for x in DIGITS.finditer(text, m.start(), m.end())][::-1]
        for end in ends:
            whole = m if end == m.end() else search.fullmatch(text, m.start(), end)
            new = KINDS[kind][1](whole[0], key) if whole and whole.groupdict().get(kind) is not None else None
            if new is not None:
                yield kind, m.start(), end, new
                start = end
                break
        else:
            start = TOKEN.match(text, m.start()).end()


def pseudonymised(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and the kind, start and end (in characters of the given text) of what they replace."""
    if not HINT.search(text):
        return text, []
    found: list[tuple[str, int, int, str]] = []
    for search in SEARCHES:
        gaps = zip([0, *(x[2] for x in found)], [*(x[1] for x in found), len(text)], strict=True)
        found = sorted([*found, *(x for start, stop in gaps for x in _found(text, key, search, start, stop))], key=lambda x: x[1])
    out, at = [], 0
    for _, start, end, new in found:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), [{"kind": kind, "start": start, "end": end} for kind, start, end, _ in found]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced, and ``replaced``: kind, start and end of each.

    Mail addresses, phone numbers (with a country or an area code), payment cards with a right check
    digit, calendar dates in digits with a year of four (year, month or day first) and IPv4 addresses are permuted within their format by ``key``. Equal values so get equal
    pseudonyms in every document and different ones never the same, and who has the key can
    reverse them. Numbers that fail validation stay. The name in a mail address has at most 64 characters. NULL texts stay NULL with nothing
    replaced; a column named ``replaced`` is overwritten."""
    docs = docs.drop("replaced")
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    place = docs.columns.index("text")

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if x is None else pseudonymised(x, key) for x in batch.column(place).to_pylist()]
            columns = [*batch.columns, pa.array([x[1] for x in done], arrow)]
            columns[place] = pa.array([x[0] for x in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "replaced"])

    return docs.mapInArrow(replace, T.StructType([*docs.schema.fields, T.StructField("replaced", spans)]))
