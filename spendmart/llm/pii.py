"""Personal data in texts: find it by anchors, mark it, replace it.

One pass of an Aho-Corasick automaton over the text finds the anchors: at-signs,
plus signs, digits, address schemes and words that announce an identifier. At
each anchor a small parser finds the boundaries of what stands there and checks
it. The automaton reads every text once, and the parsers only read around the
anchors."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.storage import read_documents
from spendmart.llm.texts import per_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
#: What the redaction replaces unless told otherwise; web addresses stay.
PRIVATE = ("email", "ip", "card", "phone", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Words that announce an identifier, and the start of a cloud access key.
CUES = ("iban", "account", "acct", "passport", "ssn", "password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS_KEY = "AKIA"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"(?:https?|ftp)$", re.IGNORECASE)
AFTER_SCHEME = re.compile(r"[^\s/?#<>\"]*[A-Za-z0-9][^\s<>\"]*")
CUED = re.compile(r"(?:\s?(?:number|no\.?|id|key))?(?:\s?([:=#])\s?|\s)[\"']?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,63})", re.IGNORECASE)
CUED_WORD = re.compile(r"[A-Za-z0-9-]{6,}")
#: Without a sign before it: nine digits or more with hyphens, which no date has,
#: or a word with at least four digits.
UNSIGNED_WORD = re.compile(r"(?:(?=(?:-?[0-9]){9})[0-9]+(?:-[0-9]+)+|(?=(?:[A-Za-z]*[0-9]){4})[A-Za-z0-9]{6,})(?![A-Za-z0-9])")
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")
ACCESS_KEY_REST = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", ACCESS_KEY):
        automaton.add_word(anchor, (anchor, len(anchor)))
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for cue in CUES:
        for written in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(written, ("cue", len(written)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _account(text: str, at: int) -> tuple[int, int] | None:
    """The identifier after a cue that ends at ``at``: a valid IBAN, or one
    unbroken word of six or more characters with at least two digits. If no colon,
    equals or number sign stands between, the word needs more digits."""
    if (found := CUED.match(text, at)) is None:
        return None
    signed, start = found.group(1), found.start(2)
    iban = found.group() if (found := IBAN.match(text, start)) else ""
    while len(iban) >= 15:
        if _is_iban(iban):
            return start, start + len(iban)
        iban = iban.rpartition(" ")[0]  # the words behind it may not belong to it
    word = (CUED_WORD if signed else UNSIGNED_WORD).match(text, start)
    return word.span() if word and sum(c.isdigit() for c in word.group()) >= 2 else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, in code points, by start and
    then in the order of ``KINDS``. Spans of one kind don't overlap. A null text
    has none."""
    if not text:
        return []
    found: list[tuple[int, int, int]] = []
    done = dict.fromkeys(KINDS, 0)  # up to where each kind's parser has read

    def keep(kind: str, start: int, end: int) -> None:
        found.append((start, KINDS.index(kind), end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if match := IP.match(text, at):
                    done["ip"] = match.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.group().split(".")):
                        keep("ip", *match.span())
                else:
                    done["ip"] = DIGITS.match(text, at).end()
            if at >= done["card"]:
                match = CARD.match(text, at)
                done["card"] = match.end() if match else at + 1
                if match:
                    digits = match.group().replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and _luhn(digits):
                        keep("card", *match.span())
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                done["email"] = domain.end()
                keep("email", start, domain.end())
        elif anchor == "+":
            if at >= done["phone"] and (match := PHONE.match(text, at)):
                done["phone"] = match.end()
                if 9 <= sum(map(str.isdigit, match.group())) <= 15:
                    keep("phone", *match.span())
        elif anchor == "://":
            scheme = SCHEME.search(text, max(0, at - 5), at)
            if scheme and scheme.start() >= done["url"] and (rest := AFTER_SCHEME.match(text, last + 1)):
                done["url"] = rest.end()
                keep("url", scheme.start(), rest.end())
        elif at >= done["account"]:
            if anchor == ACCESS_KEY:
                rest = ACCESS_KEY_REST.match(text, last + 1)
                span = (at, rest.end()) if rest else None
            else:
                span = _account(text, last + 1)
            if span:
                done["account"] = span[1]
                keep("account", *span)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def redacted(text: str | None, kinds: tuple[str, ...] = PRIVATE) -> str | None:
    """The text with every span of ``kinds`` replaced by its kind in square
    brackets; of overlapping spans the first names the replacement."""
    out, at = [], 0
    for kind, start, end in find_spans(text):
        if kind in kinds and end > at:
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = end
    return "".join([*out, text[at:]]) if out else text


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in its texts, and ``n_chars``
    counted anew if there is such a column. Null texts stay null."""
    clean = docs.withColumn(text, per_text(redacted, "string")(text))
    return clean.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of(spans: str, kinds: Iterable[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many e-mail addresses, IP addresses,
    card and phone numbers it has, a digest of where they stand, and all spans,
    web addresses and announced identifiers included."""
    base = KINDS[:4]
    found = read_documents(spark, folder).select("doc_id", per_text(find_spans, SPANS)("text").alias("found"))
    counts = [F.size(_of("found", [kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(_of("found", base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
