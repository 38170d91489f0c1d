"""Personal data: patterns propose spans, checksums confirm them, context settles the rest.

E-mail addresses, IP addresses, card numbers (Luhn) and phone numbers are
always reported.  Account numbers (IBAN, modulo 97), national numbers and
secret tokens get a score from their form, which words nearby raise or lower;
they are reported from ``LEAST_SCORE`` on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martlake.sources.extracts import read_extract

KINDS = ("email", "ip", "card", "phone", "iban", "national", "secret")
BASE_KINDS = KINDS[:4]
LEAST_SCORE = 0.6
CONTEXT = 48

# Without a digit or an "@" no pattern fits; such texts need no closer look.
SIGNS = "[0-9@]"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match that starts within a run of digits would also start at the run's
# first digit, so the look-behind only saves attempts.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,}+")

# Words near a span that speak for its kind, and words that speak against it.
SUPPORT = {
    "iban": re.compile(r"(?i)\b(iban|account|bank|konto|cuenta|compte|transfer)"),
    "national": re.compile(r"(?i)\b(ssn|social security|tax ?id|national id|insurance number)"),
    "secret": re.compile(r"(?i)(token|secret|passw|api[_ -]?key|credential|auth)"),
}
DOUBT = re.compile(r"(?i)\b(example|sample|dummy|placeholder|checksum|commit|sha1|sha256|md5|invoice|order no)\b")
FORM_SCORE = {"iban": 0.7, "national": 0.45, "secret": 0.35}


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) << (i & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number passes its checksum."""
    text = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their checksum.

    A match may have taken in words that follow the number, so it is tried
    again without its last groups.
    """
    at = 0
    while found := _IBAN.search(text, at):
        start, end = found.span()
        at = start + 4
        while match := _IBAN.fullmatch(text, start, end):
            if mod97(match[0]):
                yield start, end
                at = end
                break
            end = max(start, text.rfind(" ", start, end))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@``."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the kinds that are always reported, in code points."""
    found = [(a, "email", b) for a, b in emails(text)]
    found += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), "card", m.end()))
    found += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def scored_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans whose form, checksum and context reach ``LEAST_SCORE``."""
    found = []
    national, secret = ((m.span() for m in pattern.finditer(text)) for pattern in (_NATIONAL, _SECRET))
    for kind, spans in (("iban", accounts(text)), ("national", national), ("secret", secret)):
        for start, end in spans:
            held = text[start:end]
            if kind == "secret" and not (re.search("[0-9]", held) and re.search("[A-Za-z]", held)):
                continue
            near = text[max(0, start - CONTEXT): start] + " " + text[end: end + CONTEXT // 2]
            score = FORM_SCORE[kind] + 0.35 * bool(SUPPORT[kind].search(near)) - 0.2 * bool(DOUBT.search(near))
            if score >= LEAST_SCORE:
                found.append((start, kind, end))
    return found


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """All spans by start, then in the order of ``KINDS``."""
    return sorted(base_spans(text) + scored_spans(text), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def mask(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with each span, or group of overlapping spans, as ``[kind]`` of its first."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


@F.pandas_udf(StringType())
def _listed_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([listed(find_spans(t)) if isinstance(t, str) else "" for t in texts], dtype=object)


@F.pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    return pd.Series([mask(t, find_spans(t)) if isinstance(t, str) else None for t in texts], dtype=object)


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` and ``spans``: every row, and its spans as ``kind:start:end`` joined by commas.

    NULL and empty texts have an empty list.
    """
    signed = F.when(F.col("text").rlike(SIGNS), F.col("text"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[f"`{text}`"].alias("text"))
    return rows.select("row", _listed_spans(signed).alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind in brackets."""
    body = docs[f"`{text}`"]
    return docs.withColumn(text, F.coalesce(_masked(F.when(body.rlike(SIGNS), body)), body))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document of the folder."""
    docs = read_extract(spark, folder, "documents").select("doc_id", "text")
    found = personal_spans(docs)
    spans = F.array_remove(F.split("spans", ","), "")
    base = F.filter(spans, lambda s: F.substring_index(s, ":", 1).isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s.startswith(f"{kind}:"))).cast("long")
    return found.select("row.doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), "spans")
