"""Format-preserving pseudonyms for personal data in texts.

Card numbers, account numbers, telephone numbers, addresses and dates are
checked for validity and then permuted within their own format by a keyed
Feistel network.  Equal values get equal pseudonyms in every document, so
records stay linked, and different values never meet; without the key the
values can't be recovered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # up to the end of 2099
#: First digits and lengths of card numbers.
_ISSUED = re.compile(r"4(?:\d{12}|\d{15}|\d{18})|(?:5\d|2[2-7])\d{14}|3[47]\d{13}|3[0689]\d{12}|(?:35|6\d)\d{14,17}")
#: Month names, full and short English ones first, then French, German and Spanish.
_MONTHS = [names.split() for names in (
    "january february march april may june july august september october november december",
    "jan feb mar apr may jun jul aug sep oct nov dec",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "januar februar märz april mai juni juli august september oktober november dezember",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre")]
_DIGITS, _LOWER, _UPPER, _HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"


def permute(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """Keyed permutation of all lists with values[i] in range(sizes[i]): halves are shifted by a hash of each other."""
    half = (len(values) + 1) // 2
    if len(values) == 1:  # a small number is cut in two: v = a * root + b, walked until it falls in range again
        root = max(2, int(sizes[0] ** 0.5) + 1)
        v = values[0]
        while True:
            a, b = permute([v // root, v % root], [root, root], key)
            v = a * root + b
            if v < sizes[0]:
                return [v]
    parts, limits = [values[:half], values[half:]], [sizes[:half], sizes[half:]]
    tag = key + repr(sizes).encode()
    for step in range(ROUNDS):
        i = step % 2
        shift = int.from_bytes(hashlib.blake2b(bytes([step]) + repr(parts[1 - i]).encode(), key=hashlib.blake2b(tag, digest_size=32).digest(), digest_size=32).digest(), "big")
        number, total = 0, 1
        for v, n in zip(parts[i], limits[i]):
            number, total = number * n + v, total * n
        number = (number + shift) % total
        out = []
        for n in reversed(limits[i]):
            number, v = divmod(number, n)
            out.append(v)
        parts[i] = out[::-1]
    return parts[0] + parts[1]


def permute_text(text: str, key: bytes, alphabet: str | None = None) -> str:
    """Permute letters within their case and digits among digits; other characters stay in place."""
    sets = [alphabet if alphabet and c in alphabet else _DIGITS if c in _DIGITS else _LOWER if c in _LOWER else _UPPER if c in _UPPER else None for c in text]
    at = [i for i, s in enumerate(sets) if s]
    if not at:
        return text
    new = permute([sets[i].index(text[i]) for i in at], [len(sets[i]) for i in at], key)
    out = list(text)
    for i, v in zip(at, new):
        out[i] = sets[i][v]
    return "".join(out)


def _put_digits(form: str, digits: str) -> str:
    """``digits`` in place of the digits of ``form``."""
    left = iter(digits)
    return "".join(next(left) if c in _DIGITS else c for c in form)


def luhn_digit(digits: str) -> str:
    """Check digit that makes ``digits`` and it a valid card number."""
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _card_end(text: str, any_number: bool) -> int | None:
    """Where the card number at the start of ``text`` ends; groups of other digits may follow it.

    Lengths that card issuers use come first.  With ``any_number``, the whole text
    may be a valid number of another length, unless an issuer's number begins later in it.
    """
    valid = {}
    for m in re.finditer(r"\d(?!\d)", text):
        digits = re.sub(r"\D", "", text[: m.end()])
        if _ISSUED.fullmatch(digits) and luhn_digit(digits[:-1]) == digits[-1]:
            valid[len(digits)] = m.end()
    if valid:  # three more digits are rather a security code, except where 19 digits are usual
        return valid[16 if 16 in valid and text[0] != "6" else max(valid)]
    later = (_card_end(text[m.end():], False) for m in re.finditer(r"\d[ -]", text))
    return len(text) if any_number and not any(later) else None


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + permute_text(digits[1:-1], key + b"card")
    return _put_digits(text, body + luhn_digit(body))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_text(plain[4:], key + b"iban")
    new = iter(plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02}" + body)
    return "".join(c if c == " " else next(new) for c in text)


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 9 <= len(digits) <= 15:
        return None
    fixed = len(re.match(r"\+?(\d{1,3})(?=\D)", text)[1]) if re.match(r"\+\d{1,3}\D", text) else 2 if text[0] == "+" else 0
    rest = [int(c) for c in digits[fixed:]]
    sizes = [8 if i in (0, 3) and len(rest) == 10 and rest[0] > 1 and rest[3] > 1 else 10 for i in range(len(rest))]
    new = permute([v - 2 if n == 8 else v for v, n in zip(rest, sizes)], sizes, key + b"phone")
    return _put_digits(text, digits[:fixed] + "".join(str(v + 2 if n == 8 else v) for v, n in zip(new, sizes)))


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    return ".".join(map(str, permute(parts, [256] * 4, key + b"ip"))) if max(parts) < 256 else None


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = (int(x) for x in text.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return None
    area, group, serial = permute([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], key + b"ssn")
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _new_day(day: date, key: bytes) -> date | None:
    n = (day - _FIRST_DAY).days
    return _FIRST_DAY + timedelta(permute([n], [_DAYS], key + b"date")[0]) if 0 <= n < _DAYS else None


def _date(text: str, key: bytes) -> str | None:
    parts = re.split(r"\D", text)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if int(parts[1]) <= 12 else (2, 0, 1)
    try:
        new = _new_day(date(*(int(parts[i]) for i in order)), key)
    except ValueError:
        return None
    if new is None:
        return None
    width = min(map(len, parts))
    # Day first and month first stay apart: the new date is written in the order that was read.
    out = dict(zip(order, (f"{new.year:04}", f"{new.month:0{width}}", f"{new.day:0{width}}")))
    return out[0] + text[len(parts[0])] + out[1] + text[len(parts[0]) + 1 + len(parts[1])] + out[2]


def _written_date(text: str, key: bytes) -> str | None:
    """A date with the name of its month; the new name has the same language and case."""
    name = re.search(r"[^\W\d_]{3,}", text)[0]
    month = "sep" if name.lower() == "sept" else name.lower()
    german = re.match(r"\d+\.", text) and month in _MONTHS[3]
    names = _MONTHS[3] if german else next(names for names in _MONTHS if month in names)
    try:
        new = _new_day(date(int(text[-4:]), names.index(month) + 1, int(re.search(r"\d+", text)[0])), key)
    except ValueError:
        return None
    if new is None:
        return None
    written = names[new.month - 1]
    written = written.upper() if name.isupper() else written if name.islower() else written.capitalize()

    def day(m: re.Match) -> str:
        ending = "th" if new.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")
        ending = "" if not m[2] else ending if m[2].lower() != "er" else "er" if new.day == 1 else ""
        return f"{new.day:0{2 if m[1][0] == '0' else 1}}{ending}"

    return re.sub(r"(?i)(?<!\d)(\d{1,2})(st|nd|rd|th|er)?(?!\d)", day, text[:-4].replace(name, written)) + f"{new.year:04}"


def _email(text: str, key: bytes) -> str:
    name, _, host = text.lower().rpartition("@")
    first, dot, rest = host.partition(".")
    return permute_text(name, key + b"email") + "@" + permute_text(first, key + b"host") + dot + rest


def _secret(text: str, key: bytes) -> str:
    if text[:4] in ("AKIA", "ASIA"):
        return text[:4] + permute_text(text[4:], key + b"secret", _UPPER + _DIGITS)
    value = re.search(r"[A-Za-z0-9+/_\-]{8,}$", text)[0]
    return text[: -len(value)] + permute_text(value, key + b"secret", _HEX if set(value) <= set(_HEX) else None)


_MONTH = "(?:" + "|".join(sorted({"sept", *sum(_MONTHS, [])}, key=len, reverse=True)) + ")"
_KINDS: list[tuple[str, str, Callable[[str, bytes], str | None]]] = [
    ("email", r"(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    ("secret", r"\b(?:AKIA|ASIA)(?=[A-Z0-9]{16}\b)[A-Z0-9]{16}|(?i:\b(?:password|passwd|pwd|token|secret|api_?key)\b\s*[=:]\s*[\"']?)[A-Za-z0-9+/_\-]{8,}", _secret),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    ("date", r"(?<![\d.-])(?:\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?([./-])\d\d?\1\d{4})(?![\d-])", _date),
    ("written", rf"(?i:(?<!\w)(?:\d\d?(?:st|nd|rd|th|er|\.)?[ /-]?(?:of |de )?{_MONTH}\.?,?[ /-]?(?:del? )?|{_MONTH}\.? ?\d\d?(?:st|nd|rd|th)?,? )\d{{4}}(?!\d))", _written_date),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _ip),
    ("ssn", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _ssn),
    ("card", r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)", _card),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])", _phone),
]
_ANY = re.compile("|".join(f"(?P<{name}>{pattern.replace(chr(92) + '1', '(?P=mark)').replace('([./-])', '(?P<mark>[./-])')})" for name, pattern, _ in _KINDS))
_READERS = [(name, re.compile(pattern), make) for name, pattern, make in _KINDS]
_HINT = re.compile(r"[0-9@]|(?i:password|passwd|pwd|token|secret|api_?key)")


def _pseudonym_at(line: str, at: int, key: bytes, any_number: bool) -> tuple[str, int] | None:
    """Pseudonym of the first kind of value that is valid at a place, and where the value ends."""
    for name, pattern, make in _READERS:
        if not (m := pattern.match(line, at)):
            continue
        ends = [len(m[0])]
        if name == "card":
            ends = [_card_end(m[0], any_number)]
        elif name in ("iban", "phone"):  # the last groups may belong to what follows
            ends += [c.start() for c in re.finditer(r"[ .-]", m[0])][::-1]
        for end in ends:
            if end and (new := make(m[0][:end], key)) is not None:
                return new, at + end
    return None


def _pseudonymise_line(line: str, key: bytes) -> tuple[str, int]:
    out, done, at, tried = [], 0, 0, 0
    while m := _ANY.search(line, at):
        # Within digits that were no valid value, only numbers of an issuer's form count as cards.
        if found := _pseudonym_at(line, m.start(), key, m.start() >= tried):
            out += [line[done: m.start()], found[0]]
            done = at = found[1]
        else:
            at, tried = m.start() + 1, max(tried, m.end())
    return "".join(out) + line[done:], len(out) // 2


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms for all valid values, and their number."""
    count = 0
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if _HINT.search(line):
            lines[i], n = _pseudonymise_line(line, key)
            count += n
    return "\n".join(lines), count


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in the text and their number in n_pseudonyms.

    A column of that name is replaced; null texts stay null with 0 pseudonyms.
    """
    docs, secret = docs.drop("n_pseudonyms"), key.encode()
    place = docs.columns.index(text_col)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [(None, 0) if t is None else pseudonymise(t, secret) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns, pa.array([n for _, n in new], pa.int64())]
            columns[place] = pa.array([t for t, _ in new], batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_pseudonyms"])

    return docs.mapInArrow(change, StructType([*docs.schema.fields, StructField("n_pseudonyms", LongType())]))
