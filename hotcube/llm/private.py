"""Personal data in text, plain or disguised, with its place in the original.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they
stand.  Then the text is rewritten: look-alike letters and digits of other
scripts become ASCII, spelled digits become digits, and ``at`` and ``dot`` in
their usual disguises become ``@`` and ``.``.  Each rewriting keeps a table of
offsets, so what is found in the rewritten text is reported by the characters
of the original that it came from.

Spans are in code points with an exclusive end.  Edge cases: a null text is
empty.  Very long runs of digits or letters are read once, in linear time.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like the ASCII letter after them.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J",
    "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "У": "Y", "Х": "X",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u", "χ": "x",
}
#: Full-width forms (U+FF01 to U+FF5E) stand for the ASCII character 0xFEE0 below; Arabic-Indic digits for 0 to 9.
_FORMS = str.maketrans(LOOK_ALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
                       | {chr(start + k): str(k) for start in (0x660, 0x6F0) for k in range(10)})
_HAS_FORMS = re.compile(f"[{''.join(map(re.escape, LOOK_ALIKES))}！-～٠-٩۰-۹]")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "|".join(DIGIT_WORDS)
_DOT = r"(?:\s*[\[({<]\s*(?:dot|punto|punkt|point)\s*[\])}>]\s*|\s+dot\s+)"
#: What is rewritten: invisible characters, bracketed or spaced ``at`` and ``dot`` next to address characters (but
#: ``at www.`` leads to a page), digits spelled in a row, and ``plus`` before them.
_REWRITTEN = re.compile(
    r"(?P<gone>[​-‍⁠﻿­]+)"
    r"|(?P<at>(?<=[A-Za-z0-9])\s*[\[({<]\s*(?:at|arroba|@)\s*[\])}>]\s*(?=[A-Za-z0-9])"
    rf"|(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*+{_DOT}"
    r"|(?!www\.)[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2}))"
    rf"|(?P<dot>(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9]))"
    rf"|(?P<plus>\bplus[ -]+(?=(?:{_DIGIT}|[0-9])\b))"
    rf"|(?P<digit>\b(?:{_DIGIT})\b)", re.IGNORECASE)
#: Signs that something may be disguised. They are quick to look for, so that most texts need no rewriting.
_INVISIBLE = re.compile(r"[​-‍⁠﻿­]")
_BRACKETED = re.compile(r"[\[({<]\s*(?:(?:at|arroba|dot|punto|punkt|point)\b|@)", re.IGNORECASE)
_SPACED = re.compile(r"\sat\s+[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]|\s+dot\s)", re.IGNORECASE)
_BLANKED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
_SPELLED = frozenset(w.encode() for w in (*DIGIT_WORDS, "dot"))
_IN_A_ROW = re.compile(rf"(?:{_DIGIT}) +(?:dot +)?(?:{_DIGIT}|[0-9])|[0-9] +(?:dot +(?:{_DIGIT}|[0-9])|{_DIGIT})".encode())


def _may_hide(text: str) -> bool:
    if _BRACKETED.search(text) or _SPACED.search(text) or not text.isascii() and _INVISIBLE.search(text):
        return True
    blanked = text.encode("utf-8", "replace").translate(_BLANKED)
    return not _SPELLED.isdisjoint(blanked.split()) and bool(_IN_A_ROW.search(blanked))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, which finds what a search for the leftmost match finds, without trying every start."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _ips(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _IP.finditer(text) if all(map(_byte, m.groups()))]


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Identifiers that stand in the text as they are, leftmost first and without overlaps within a kind."""
    cards = ((m.span(), _digits(m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 13)
    phones = ((m.span(), _digits(m[0])) for m in _PHONE.finditer(text)) if "+" in text else ()
    return {
        "email": list(_emails(text)),
        "ip": _ips(text),
        "card": [span for span, digits in cards if 13 <= len(digits) <= 19 and _luhn(digits)],
        "phone": [span for span, digits in phones if 9 <= len(digits) <= 15],
    }


class Rewritten:
    """A text with disguises undone, and the way back to the original's characters.

    ``joined`` drops the blanks and hyphens between digits spelled in a row.
    """

    def __init__(self, text: str, joined: bool = False):
        parts, self.new, self.old, at, length, last = [], [0], [(0, 0)], 0, 0, None
        for m in _REWRITTEN.finditer(text):
            between = text[at:m.start()]
            if joined and last == m.lastgroup == "digit" and not between.strip(" -"):
                between = ""
            last = m.lastgroup
            made = {"gone": "", "at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup)
            made = DIGIT_WORDS[m[0].lower()] if made is None else made
            parts += between, made
            length += len(between)
            self.new += length, length + len(made)
            self.old += (m.start(), m.end()), (m.end(), m.end())
            length, at = length + len(made), m.end()
        self.text = "".join([*parts, text[at:]])

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The characters that a stretch of the rewritten text came from."""
        k = bisect_right(self.new, start) - 1
        first = self.old[k][0] + (start - self.new[k])
        k = bisect_right(self.new, end - 1) - 1
        replaced = self.old[k][1] > self.old[k][0]
        return first, self.old[k][1] if replaced else self.old[k][0] + end - self.new[k]


def hidden_spans(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Disguised identifiers, without those that touch a plain one of their kind."""
    changed = text.translate(_FORMS) if _HAS_FORMS.search(text) else text
    if changed is text and not _may_hide(text):
        return {kind: [] for kind in KINDS}
    rewritten, joined = Rewritten(changed), Rewritten(changed, joined=True)
    found = {kind: _apart_from(plain[kind], [rewritten.original(*s) for s in spans])
             for kind, spans in plain_spans(rewritten.text).items()}
    if joined.text != rewritten.text:  # the parts of an IP address may have several spelled digits
        whole = _apart_from(plain["ip"], [joined.original(*s) for s in _ips(joined.text)])
        found["ip"] = sorted(whole + _apart_from(whole, found["ip"]))
    return found


def _apart_from(known: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that touch none of the known ones, which are in order."""
    starts = [s for s, _ in known]
    return [(s, e) for s, e in spans if not ((k := bisect_right(starts, e - 1)) and known[k - 1][1] > s)]


def listed(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def personal_data(text: Column) -> Column:
    """Struct of ``plain`` and ``spans`` (lists of kind:start:end as text) and counts by kind.

    ``n_email`` to ``n_phone`` count the plain identifiers, ``hidden_email`` to
    ``hidden_phone`` the disguised ones; ``spans`` has both.
    """
    counts = [f"{part}_{kind}" for part in ("n", "hidden") for kind in KINDS]

    @F.pandas_udf("plain string, spans string, " + ", ".join(f"{c} long" for c in counts))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                plain = plain_spans(text or "")
                hidden = hidden_spans(text or "", plain)
                both = {kind: sorted(plain[kind] + hidden[kind]) for kind in KINDS}
                rows.append((listed(plain), listed(both), *(len(plain[k]) for k in KINDS), *(len(hidden[k]) for k in KINDS)))
            yield pd.DataFrame(rows, columns=["plain", "spans", *counts])

    return find(text)
