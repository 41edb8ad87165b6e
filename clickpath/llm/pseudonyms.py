"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IP addresses, mail
addresses and dates are recognised by pattern, validated, and then permuted
within their own format by a keyed Feistel network.  Equal values get equal
pseudonyms in all documents, different values different ones, and whoever has
the key can tell the value behind a pseudonym.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.columns import unused_name

ROUNDS = 10
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}")
# All other values lie within a run of digits and the characters that may stand between them.
RUN = re.compile(r"[\d+(][\d ()/.+-]{5,}\d")
BEFORE, AFTER = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
START, END = re.compile(rf"{BEFORE}[\d+(]"), re.compile(AFTER)
# In the order in which they are tried at each place.
KINDS = {
    kind: re.compile(f"(?:{pattern}){AFTER}")
    for kind, pattern in {
        "date": r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}",
        "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
        "ssn": r"\d{3}-\d{2}-\d{4}",
        "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3}",
        "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,13}",
    }.items()
}
# Card numbers in any other grouping.
GROUPED_CARD = re.compile(rf"{BEFORE}\d(?:[ -]?\d){{12,18}}{AFTER}")
SHORT_GROUP = re.compile(r"(?<!\d)\d{1,2}(?!\d)")


def feistel(value: int, left: int, right: int, key: bytes, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``left * right``.

    ``value`` is split into two halves, which take turns at adding a hash of the
    other one, each modulo its own size.
    """
    a, b = divmod(value, right)

    def noise(turn: int, half: int) -> int:
        seen = f"{left}:{right}:{turn}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(seen, key=key, digest_size=32).digest(), "big")

    sign = -1 if undo else 1
    for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
        if turn % 2:
            b = (b + sign * noise(turn, a)) % right
        else:
            a = (a + sign * noise(turn, b)) % left
    return a * right + b


def permute_characters(
    text: str, key: bytes, valid: Callable[[str], bool] = lambda _: True, undo: bool = False
) -> str:
    """Permute the ASCII letters and digits of ``text``, each within its kind.

    The permutation is repeated until the outcome is ``valid``.  As ``text`` is
    valid itself, this ends and remains a permutation of the valid values.
    """
    slots = [(i, a) for i, c in enumerate(text) for a in ALPHABETS if c in a]
    if not slots:
        return text
    half = (len(slots) + 1) // 2
    left, right = (prod(len(a) for _, a in part) for part in (slots[:half], slots[half:]))
    value = 0
    for i, a in slots:
        value = value * len(a) + a.index(text[i])
    while True:
        value = rest = feistel(value, left, right, key, undo)
        out = list(text)
        for i, a in reversed(slots):
            rest, digit = divmod(rest, len(a))
            out[i] = a[digit]
        if valid(found := "".join(out)):
            return found


def luhn_valid(text: str) -> bool:
    """Whether the digits of ``text`` end in their Luhn check digit."""
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return not (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def ip_valid(text: str) -> bool:
    """Whether all four numbers of an IPv4 address are in range and written plainly."""
    return all(part == str(int(part)) and int(part) < 256 for part in text.split("."))


def ssn_valid(text: str) -> bool:
    """Whether a social security number could have been issued."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def date_layout(text: str) -> str:
    """The notation of a date, for ``strptime`` and ``strftime``."""
    return "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[5]}%Y"


def date_valid(text: str) -> bool:
    """Whether ``text`` is a date of 1900 to 2099."""
    try:
        day = dt.datetime.strptime(text, date_layout(text)).toordinal()
    except ValueError:
        return False
    return FIRST_DAY <= day <= LAST_DAY


def permute_date(text: str, key: bytes, undo: bool = False) -> str:
    """Another date of 1900 to 2099 in the notation of ``text``."""
    layout = date_layout(text)
    day = dt.datetime.strptime(text, layout).toordinal() - FIRST_DAY
    while True:
        day = feistel(day, 271, 271, key, undo)
        if day <= LAST_DAY - FIRST_DAY:
            return dt.date.fromordinal(FIRST_DAY + day).strftime(layout)


def valid(kind: str, text: str) -> bool:
    """Whether ``text``, which has the form of its kind, passes the validation of the kind."""
    check = {"date": date_valid, "card": luhn_valid, "ip": ip_valid, "ssn": ssn_valid}.get(kind)
    return check is None or check(text)


def pseudonym(kind: str, text: str, key: bytes, undo: bool = False) -> str:
    """The pseudonym of one valid value."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "date":
        return permute_date(text, key, undo)
    if kind == "email":
        name, _, top = text.rpartition(".")
        return f"{permute_characters(name, key, undo=undo)}.{top}"
    if kind == "phone":
        # The country code stays: it is part of the format.  Area codes may start with any digit.
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text)[0]
        return code + permute_characters(text[len(code) :], key, undo=undo)
    return permute_characters(text, key, lambda new: valid(kind, new), undo)


def next_value(run: str, at: int) -> tuple[int, int, str] | None:
    """``(start, end, kind)`` of the first value from ``at`` on in a run of digits and separators.

    Usual forms go first, so that a card number is told from an expiry date or
    another number behind it.  Then come cards in other groupings, the longest
    first.  Parts of a longer row of numbers count only if none of these is
    shorter than three digits, as tables of small numbers would often pass the
    check digit by chance.
    """
    tried = at
    while start := START.search(run, at):
        at = start.start()
        for kind, pattern in KINDS.items():
            if (m := pattern.match(run, at)) and valid(kind, m[0]):
                return at, m.end(), kind
        if m := GROUPED_CARD.match(run, at):
            whole, tried = at >= tried, max(tried, m.end())
            for end in [m.end(), *(i for i in range(m.end() - 1, at, -1) if run[i] in " -")]:
                text = run[at:end]
                if sum(c.isdigit() for c in text) < 13:
                    break
                if luhn_valid(text) and (whole and end == m.end() or not SHORT_GROUP.search(text)):
                    return at, end, "card"
        at += 1
    return None


def values_in(run: str) -> list[tuple[int, int, str]]:
    """All values in a run of digits and separators, from left to right."""
    found = []
    while value := next_value(run, found[-1][1] if found else 0):
        found.append(value)
    return found


def pseudonymize_run(run: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """``run`` with its values replaced, and how many they were.

    A value's pseudonym depends on nothing but the value, so that equal values stay
    linked whatever stands beside them.
    """
    found = values_in(run)
    for start, end, kind in reversed(found):
        run = run[:start] + pseudonym(kind, run[start:end], key, undo) + run[end:]
    return run, len(found)


def pseudonymize(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """``text`` with its personal data replaced, and how many values that were."""
    parts, count, at = [], 0, 0

    def add_numbers(end: int) -> None:
        nonlocal count, at
        for m in RUN.finditer(text, at, end):
            # A letter stands for neighbours that a value cannot have.
            before = "" if START.match(text, m.start()) else "x"
            after = "" if END.match(text, m.end()) else "x"
            new, values = pseudonymize_run(before + m[0] + after, key, undo)
            parts.extend((text[at : m.start()], new[len(before) : len(new) - len(after)]))
            count, at = count + values, m.end()
        parts.append(text[at:end])

    for m in EMAIL.finditer(text):
        add_numbers(m.start())
        parts.append(pseudonym("email", m[0], key, undo))
        count, at = count + 1, m.end()
    add_numbers(len(text))
    return "".join(parts), count


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``values_replaced``.

    Other columns stay as they are, except that an existing ``values_replaced``
    is replaced.  A null text stays null and counts 0.
    """

    @F.pandas_udf("text string, count long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        has_some = re.compile(r"[0-9@]")
        done = [pseudonymize(t, key) if t and has_some.search(t) else (t, 0) for t in texts]
        return pd.DataFrame(done, columns=["text", "count"])

    columns = [c for c in docs.columns if c != "values_replaced"]
    done = unused_name(columns, "pseudonymized")
    return docs.select(*columns, replaced("text").alias(done)).select(
        *[F.col(f"{done}.text").alias(c) if c == "text" else F.col(c) for c in columns],
        F.col(f"{done}.count").alias("values_replaced"),
    )
