"""Personal data in text, found by labelers that vote and a classifier that learns how far to trust each.

Strict patterns give certain spans. Looser patterns propose further candidates.
On every candidate a format, a gazetteer, a context and a boundary labeler vote
for, against or not at all. Expectation-maximisation over the counts of all vote
patterns estimates each labeler's reliability, and a logistic classifier trained
on the resulting probabilities decides which candidates are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from patchframe.llm.tables import read_table, stored

KINDS = ["email", "ip", "card", "phone"]
LABELERS = ["format", "gazetteer", "context", "boundary"]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# Digit runs are tried from their first digit only, so a long one costs one pass.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser forms: written-out addresses, and phone numbers without a country prefix.
_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]++ ?[\[(](?:at|AT)[\])] ?[\w-]+(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]+)+"),
    "phone": re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])"),
}
# Words that announce personal data, in the languages of the corpus.
GAZETTEER = {
    "email": ["e-mail", "email", "mail", "correo", "courriel", "contact", "kontakt", "contacto"],
    "phone": ["phone", "call", "tel", "fax", "mobile", "telefon", "handy", "teléfono", "móvil", "téléphone"],
    "card": ["card", "visa", "mastercard", "credit", "karte", "tarjeta", "carte"],
    "ip": ["ip", "address", "host", "server", "adresse", "dirección"],
}
_CLUES = {kind: re.compile(r"\b(?:" + "|".join(names) + r")\b", re.IGNORECASE) for kind, names in GAZETTEER.items()}
_COUNTING = re.compile(r"(?:\b(?:no|nr|id|isbn|page|line|version|order)\b\.?|[#=$€£])[ :]*\Z", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address matches from left to right, found from their @ signs so that long words cost no rescans."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every strict match, in code points, ordered by start and then kind."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """One character per labeler: + for, - against, 0 no opinion."""
    before, value = text[max(0, start - 40):start], text[start:end]
    digits = sum(c.isdigit() for c in value)
    shaped = strict or (kind == "email") or 9 <= digits <= 12
    edge = text[end:end + 1]
    return "".join((
        "+" if shaped else "-",
        "+" if _CLUES[kind].search(before) else "0",
        "-" if _COUNTING.search(before) else ("+" if strict else "0"),
        "+" if (not before or not before[-1].isalnum()) and not edge.isalnum() else "-"))


def candidates(text: str) -> list[dict]:
    """Strict spans and looser candidates that touch none of them, each with its votes."""
    strict = certain_spans(text)
    found = [{"kind": k, "start": s, "end": e, "votes": votes(text, k, s, e, True), "base": True} for k, s, e in strict]
    for kind, pattern in _LOOSE.items():
        for match in pattern.finditer(text):
            start, end = match.span()
            if not any(s < end and start < e for _, s, e in strict):
                found.append({"kind": kind, "start": start, "end": end, "base": False,
                              "votes": votes(text, kind, start, end, False)})
    return found


def labeler_reliability(patterns: pd.DataFrame, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (votes, n).

    Returns the probability that a pattern marks personal data and, for each class
    and labeler, the probabilities of the votes -, 0 and +.
    """
    cast = np.array([["-0+".index(v) for v in row] for row in patterns["votes"]])
    weight = patterns["n"].to_numpy(float)
    belief = 1 / (1 + np.exp(-1.5 * (cast - 1).sum(axis=1)))
    for _ in range(rounds):
        share, rates = [], np.empty((2, cast.shape[1], 3))
        for c, part in enumerate((1 - belief, belief)):
            mass = part * weight
            share.append((mass.sum() + 1) / (weight.sum() + 2))
            for vote in range(3):
                rates[c, :, vote] = ((cast == vote) * mass[:, None]).sum(axis=0) + 1
        rates /= rates.sum(axis=2, keepdims=True)
        logs = [np.log(share[c]) + np.log(rates[c][np.arange(cast.shape[1]), cast]).sum(axis=1) for c in (0, 1)]
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return belief, rates


def fit_span_classifier(patterns: pd.DataFrame, steps: int = 2000) -> np.ndarray:
    """Logistic regression from kind and votes to the estimated probabilities; returns one probability per pattern."""
    belief, _ = labeler_reliability(patterns)
    cast = np.array([["-0+".index(v) - 1 for v in row] for row in patterns["votes"]], float)
    kinds = (patterns["kind"].to_numpy()[:, None] == np.array(KINDS)).astype(float)
    inputs = np.hstack((cast, np.abs(cast), kinds))
    weight = np.log1p(patterns["n"].to_numpy(float))
    weight, slopes = weight / weight.sum(), np.zeros(inputs.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-inputs @ slopes))
        slopes -= inputs.T @ (weight * (guess - belief)) + 1e-4 * slopes
    return 1 / (1 + np.exp(-inputs @ slopes))


SPAN = (StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("votes", "string")
        .add("base", "boolean"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Spans of personal data in every row: key and spans, an array of (start, kind, end, base).

    Positions are code points, ends are exclusive, spans are ordered by start and
    then kind. ``base`` marks strict matches, which always stay. Null and empty texts
    have no spans. Texts are read once; only their candidates are stored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("votes", pa.string()), ("base", pa.bool_())]))
        numeric = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]")
        for batch in batches:
            found = [candidates(t) if t and numeric.search(t) else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["key", "found"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key").schema.add("found", ArrayType(SPAN))
    found = stored(rows.mapInArrow(scan, schema), "pii-candidates")
    # one row per kind and vote pattern: a few hundred at most
    patterns = (found.select(F.explode("found").alias("c")).groupBy("c.kind", "c.votes")
                .agg(F.count("*").alias("n")).orderBy("kind", "votes").toPandas())
    accepted = []
    if len(patterns):
        trusted = patterns[fit_span_classifier(patterns) >= least]
        accepted = [f"{k} {v}" for k, v in zip(trusted["kind"], trusted["votes"])]
    allowed = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<string>")
    order = F.array(*map(F.lit, KINDS))
    kept = F.filter("found", lambda c: c["base"] | F.array_contains(allowed, F.concat_ws(" ", c["kind"], c["votes"])))
    spans = F.array_sort(F.transform(kept, lambda c: F.struct(
        c["start"].alias("start"), F.array_position(order, c["kind"]).alias("order"), c["kind"].alias("kind"),
        c["end"].alias("end"), c["base"].alias("base"))))
    return found.select(F.col("key").alias(key), spans.alias("spans"))


def find_document_pii_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: strict matches counted by kind and hashed, and all spans as text."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))

    def written(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size(base) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
