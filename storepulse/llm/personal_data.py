"""Find and mask personal data around anchors.

One pass of an Aho-Corasick automaton finds at-signs, plus signs, digits,
address schemes and words that announce an identifier.  At each anchor a
small parser expands to the boundaries of the candidate and validates it, so
the text between anchors is never parsed.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order of the result; the first four follow fixed patterns.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
#: After an identifier cue: up to a few marks, then the identifier.
_ACCOUNT = re.compile(r"[ \t]{0,3}(?:no\.?|number|#)?[ \t:=#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}|[0-9][0-9-]{5,32}[0-9])(?![A-Za-z0-9])", re.I)
_SECRET = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?([A-Za-z0-9_/+.~-]{12,}={0,2})")
#: A password may hold any mark but quotes; unless quoted, marks that close a phrase don't end it.
_PASSWORD = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?([!#-&(-~]{4,}(?:(?=[\"'])|(?<![.,;:)>\]}])))")
_LOGIN = re.compile(r"([^\s/?#@:]+:[^\s/?#@]+)@")

_CUES = {
    "account": ("account", "acct", "iban"),
    "password": ("password", "passwd"),
    "secret": ("token", "secret", "api_key", "apikey", "api-key", "access_key"),
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", *"0123456789"):
        found.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    found.add_word("://", ("login", 3))
    for kind, words in _CUES.items():
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by kind in order and start.

    Within a kind, spans don't overlap; a candidate that fails its validation
    is passed over whole.
    """
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    past = dict.fromkeys((*KINDS, "digit"), 0)  # where the last candidate of a kind ended
    for last, (cue, size) in _anchors().iter(text):
        at, after = last - size + 1, last + 1
        if cue == "digit":
            if at < past["digit"]:
                continue
            past["digit"] = _DIGITS.match(text, at).end()
            if at >= past["ip"] and (m := _IP.match(text, at)):
                past["ip"] = m.end()
                if all(len(p) < 4 and int(p or "0") <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
                    spans["ip"].append(m.span())
            if at >= past["card"] and (m := _CARD.match(text, at)):
                past["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    spans["card"].append(m.span())
        elif cue == "@":
            if m := _DOMAIN.match(text, after):
                start = at
                while start > past["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    past["email"] = m.end()
                    spans["email"].append((start, m.end()))
        elif cue == "+":
            if at >= past["phone"] and (m := _PHONE.match(text, at)):
                past["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif after >= past[kind := "secret" if cue == "password" else cue]:
            pattern = {"account": _ACCOUNT, "secret": _SECRET, "password": _PASSWORD, "login": _LOGIN}[cue]
            if m := pattern.match(text, after):
                past[kind] = m.end(1)
                # A secret mixes digits with letters; plain words after a colon are prose.
                if kind != "secret" or (re.search(r"[0-9]", m[1]) and re.search(r"[A-Za-z]", m[1])):
                    spans[kind].append(m.span(1))
    return [(k, *s) for k in KINDS for s in spans[k]]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one."""
    out, end = [], 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= end:
            out += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _find(texts: pa.Array) -> pa.Array:
    found = [[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t or "")] for t in texts.to_pylist()]
    return pa.array(found, pa.list_(_SPAN))


def _mask(texts: pa.Array) -> pa.Array:
    return pa.array([t and mask(t, find_personal_data(t)) for t in texts.to_pylist()], pa.string())


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans (array of kind, start, end), one row per input row.

    Start and end count code points, end exclusive.  A null or empty text has
    no spans.
    """
    return docs.select("doc_id", F.arrow_udf(_find, "array<struct<kind: string, start: bigint, end: bigint>>")("text").alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    All rows and columns stay; ``n_chars``, if there, follows the new text; a
    null text stays null.
    """
    out = docs.withColumn("text", F.arrow_udf(_mask, "string")("text"))
    if "n_chars" in docs.columns:
        changed = F.coalesce(F.length("text"), F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out
