"""Personal data in texts: e-mail and IP addresses, card and telephone numbers, plain or disguised.

Plain identifiers are matched as written.  For disguised ones two transducers
rewrite the text: the first replaces look-alike characters one for one, the
second replaces spelled digits and ``at``/``dot`` disguises and records where
each replacement stood.  Spans found in the rewritten text are mapped back to
characters of the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm.batches import map_columns, running, short_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters and signs that look like ASCII characters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХοαερυιΑΒΕΗΙΚΜΝΟΡΤΥΧ․‧∙·‐‑‒–—−", "aeopcyxijsdhABEKMHOPCTXoaepuiABEHIKMNOPTYX....------"))
DIGIT_WORDS = {w: str(k) for k, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + "|oh)"
#: At least four spelled digits in a row, with a spelled plus sign if there is one.
SPELLED = rf"\b(?:plus\s+)?{_DIGIT}(?:[\s,-]+(?:{_DIGIT}|[0-9])\b){{3,}}"
#: What every match of ``DISGUISED`` holds, in lower case: a sign or word in brackets, one between spaces, or the start of a spelled number.
BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]")
SPACED = re.compile(r"\s(?:@|dot)\s")
DIGITS_SPELLED = re.compile(rf"{_DIGIT}[\s,-]+(?:{_DIGIT}|[0-9])\b")
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
DISGUISED = re.compile(
    rf"(?P<at>\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|\s+at\s+(?!(?:the|an?|this|that|my|our)\b)(?=[A-Za-z0-9-]+{_DOT})|\s+@\s+(?=[A-Za-z0-9-]+(?:\.|{_DOT})[A-Za-z]))"
    rf"|(?P<dot>{_DOT})|(?P<digits>{SPELLED})", re.I)


@cache
def _lookalikes() -> dict[int, str]:
    """Look-alikes, full-width forms and the decimal digits of every script."""
    wide = {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    digits = {c: str(unicodedata.decimal(chr(c))) for c in range(0x80, 0x1FBFA) if unicodedata.decimal(chr(c), None) is not None}
    return wide | digits | {ord(k): v for k, v in LOOKALIKES.items()}


@cache
def _lookalike_sign() -> re.Pattern:
    # The last three match i and s where case is ignored, but aren't made so by lower().
    return re.compile("[" + "".join(re.escape(chr(c)) for c in sorted(_lookalikes())) + "İıſ]")


def _emails(text: str):
    at, done = text.find("@"), 0
    while at >= 0:
        width = 64
        while len(local := text[max(done, at - width):at]) == width and not local.rstrip(LOCAL):
            width *= 2
        begin = max(done, at - width) + len(local.rstrip(LOCAL))
        if begin < at and (m := DOMAIN.match(text, at + 1)):
            done = m.end()
            yield begin, done
        at = text.find("@", max(at + 1, done))


def _ips(text: str):
    for m in NUMBERS.finditer(text):
        if m[0].count(".") > 2:
            parts, at = m[0].split("."), m.start()
            for k in range(0, len(parts) - 3, 4):
                end = at + sum(map(len, parts[k:k + 4])) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[k:k + 4]):
                    yield at, end
                at = end + 1


def _luhn(digits: str) -> bool:
    double = str.maketrans("0123456789", "0246813579")
    return (sum(map(int, digits[-1::-2])) + sum(map(int, digits[-2::-2].translate(double)))) % 10 == 0


def _cards(text: str):
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                yield m.span()


def _phones(text: str):
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
                yield m.span()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of identifiers as they are written, by start and kind."""
    return sorted((a, k, b) for k, find in enumerate((_emails, _ips, _cards, _phones)) for a, b in find(text))


def _digits(m: re.Match) -> str:
    words = re.findall(r"[a-z]+|[0-9]", m[0].lower())
    return "".join("+" if w == "plus" else "0" if w == "oh" else DIGIT_WORDS.get(w, w) for w in words)


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its pieces ``(start, end, source start, source end)``."""
    text = text if text.isascii() else text.translate(_lookalikes())
    out, pieces, at, done = [], [], 0, 0
    for m in DISGUISED.finditer(text):
        new = "@" if m["at"] else "." if m["dot"] else _digits(m)
        for part, a, b in ((text[done:m.start()], done, m.start()), (new, *m.span())):
            if part:
                out.append(part)
                pieces.append((at, at + len(part), a, b))
                at += len(part)
        done = m.end()
    if text[done:]:
        out.append(text[done:])
        pieces.append((at, at + len(text) - done, done, len(text)))
    return "".join(out), pieces


def _source(pieces: list, start: int, end: int) -> tuple[int, int]:
    """Source characters behind a span of the rewritten text."""
    first, last = pieces[bisect_right(pieces, (start, 1 << 62)) - 1], pieces[bisect_right(pieces, (end - 1, 1 << 62)) - 1]
    copied = lambda p: p[1] - p[0] == p[3] - p[2]
    return (first[2] + start - first[0] if copied(first) else first[2],
            last[2] + end - last[0] if copied(last) else last[3])


def _may_be_disguised(text: str) -> bool:
    """False only where ``rewrite`` would change nothing."""
    lowered = text.lower()
    if BRACKETED.search(lowered) or SPACED.search(lowered) or DIGITS_SPELLED.search(lowered):
        return True
    try:
        text.encode("latin-1")
        return "·" in text  # the only look-alike in Latin-1
    except UnicodeEncodeError:
        return bool(_lookalike_sign().search(text))


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the rewritten text shows, none overlapping a plain one."""
    if not _may_be_disguised(text):
        return []
    rewritten, pieces = rewrite(text)
    found: list[tuple[int, int, int]] = []
    if rewritten != text:
        taken = [(a, b) for a, _, b in plain]
        for start, kind, end in plain_spans(rewritten):
            a, b = _source(pieces, start, end)
            k = bisect_right(taken, (b - 1, 1 << 62))
            if text[a:b] != rewritten[start:end] and not any(y > a for _, y in taken[max(0, k - 4):k]):
                found.append((a, kind, b))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find(documents: DataFrame) -> DataFrame:
    """Spans of personal data in each document.

    ``n_*`` and ``base_sha256`` cover identifiers as written; ``spans`` also
    holds the disguised ones, counted in ``n_disguised``.  A span is
    ``kind:start:end`` in characters, end exclusive.  A null text counts as
    empty and has no spans.
    """
    def run(ids: list, texts: list) -> dict:
        running()
        out: dict = {"doc_id": ids} | {f"n_{k}": [] for k in KINDS} | {"base_sha256": [], "spans": [], "n_disguised": []}
        for text in texts:
            plain = plain_spans(text or "")
            more = disguised_spans(text or "", plain)
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(s[1] == k for s in plain))
            out["base_sha256"].append(hashlib.sha256(_joined(plain).encode()).hexdigest())
            out["spans"].append(_joined(sorted(plain + more)))
            out["n_disguised"].append(len(more))
        return out

    return map_columns(documents.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets."""
    if text is None:
        return None
    plain = plain_spans(text)
    out, done = [], 0
    for a, k, b in sorted(plain + disguised_spans(text, plain)):
        if a >= done:
            out += [text[done:a], f"[{KINDS[k].upper()}]"]
        done = max(done, b)
    return "".join(out) + text[done:]


def mask(documents: DataFrame) -> DataFrame:
    """The documents, columns as they were, with personal data masked in ``text``; a null text stays null."""
    @F.pandas_udf("string")
    def replace(texts):
        running()
        return texts.map(masked, na_action="ignore")

    short_batches(documents.sparkSession)
    return documents.withColumn("text", replace("text"))
