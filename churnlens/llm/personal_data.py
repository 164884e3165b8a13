"""Personal data in texts, found by anchor expansion.

An Aho-Corasick automaton reads a text once and stops at anchors: at-signs, plus signs, digits,
the scheme separator of web addresses and words that announce an identifier. A small parser
for each kind then finds the exact boundaries around its anchor and validates what is inside.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Kinds in the order in which spans are listed. The last two are web addresses with a login and announced identifiers.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login_address", "account")
#: Words that announce an identifier, in any case.
CUES = ("account", "acct", "api_key", "apikey", "iban", "passport", "password", "secret", "ssn", "token", "user_id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@[A-Za-z0-9.-]+(?::[0-9]+)?")
#: Between a cue and its identifier: a colon or an equals sign, a short word such as "number" or "no.", or both.
_SHORT = r"(?:[ \t_-]*(?:number|num|nr|no|id|key)(?![A-Za-z])\.?|[ \t]*#)"
_LINK = re.compile(rf"""(?:{_SHORT}?["']?[ \t]*[:=]|{_SHORT})[ \t]*["']?""", re.IGNORECASE)
_IDENTIFIER = re.compile(r"(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{6,}")
#: Identifiers in groups, whose form alone is enough after a cue.
_SPACE = re.compile(r"[ \t]+")
_SSN = re.compile(r"[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![A-Za-z0-9_-])")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in CUES:
        automaton.add_word(word, "account")
    for sign, kind in (("@", "email"), ("+", "phone"), ("://", "login_address")):
        automaton.add_word(sign, kind)
    for digit in _DIGITS:
        automaton.add_word(digit, "digit")
    automaton.make_automaton()
    return automaton


def _run_start(text: str, end: int, least: int, letters: frozenset[str]) -> int:
    while end > least and text[end - 1] in letters:
        end -= 1
    return end


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    digits = "".join(c for c in found if c in _DIGITS)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _iban_end(text: str, start: int) -> int:
    """Where an IBAN with right check digits ends that starts here, or -1; words after it may look like more groups."""
    found = _IBAN.match(text, start)
    end = found.end() if found else start
    while end - start >= 15:
        if not text[end : end + 1].isalnum():
            plain = text[start:end].replace(" ", "").replace("-", "")
            if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return end
        end -= 1
        while text[end - 1] in " -":
            end -= 1
    return -1


def _identifier(text: str, start: int) -> tuple[int, int] | None:
    """The span of the identifier that a cue ending at ``start`` announces."""
    link = _LINK.match(text, start)
    if gap := link or _SPACE.match(text, start):
        if (end := _iban_end(text, gap.end())) > 0:
            return gap.end(), end
        if found := _SSN.match(text, gap.end()) or link and _IDENTIFIER.match(text, gap.end()):
            return found.span()
    return None


def _lowered(text: str) -> str:
    """The text in lower case, each character at its place; only the capital I with a dot would become two."""
    return text.replace("\u0130", "i").lower()


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """(start, end) in code points by kind, in order and without overlaps inside a kind; the end is exclusive."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start; failed candidates count as read
    for last, anchor in _anchors().iter(_lowered(text)):
        if anchor == "digit":
            if last and text[last - 1] in _DIGITS:
                continue
            for kind, pattern in (("ip", _IP), ("card", _CARD)):
                if last >= free[kind] and (found := pattern.match(text, last)):
                    free[kind] = found.end()
                    if _valid(kind, found[0]):
                        spans[kind].append(found.span())
        elif anchor == "phone":
            if last >= free["phone"] and (found := _PHONE.match(text, last)):
                free["phone"] = found.end()
                if _valid("phone", found[0]):
                    spans["phone"].append(found.span())
        elif anchor == "email":
            start = _run_start(text, last, free["email"], _LOCAL)
            if start < last and (found := _DOMAIN.match(text, last + 1)):
                free["email"] = found.end()
                spans["email"].append((start, found.end()))
        elif anchor == "login_address":
            start = _run_start(text, last - 2, free[anchor], _SCHEME)
            if start < last - 2 and (found := _LOGIN.match(text, last + 1)):
                free[anchor] = found.end()
                spans[anchor].append((start, found.end()))
        elif last >= free["account"] and (span := _identifier(text, last + 1)):
            free["account"] = span[1]
            spans["account"].append(span)
    return spans


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in the whole text of every row; null counts as the empty text.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the listed spans of these
    four kinds) and spans (of all kinds), as kind:start:end joined by commas.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {kind: [] for kind in BASE_KINDS}
            hashes, lists = [], []
            for text in batch.column(1):
                spans = find_spans(text.as_py())
                for kind in BASE_KINDS:
                    counts[kind].append(len(spans[kind]))
                hashes.append(hashlib.sha256(listed(spans, BASE_KINDS).encode()).hexdigest())
                lists.append(listed(spans, KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(n, pa.int64()) for n in counts.values()), pa.array(hashes, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"],
            )

    numbers = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select("doc_id", text).mapInArrow(each, f"doc_id {kind}, {numbers}, base_sha256 string, spans string")
