"""Personal data in texts, found by labelers that disagree and a model that settles it.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find is always reported.  Looser patterns propose more spans of
the same kinds: phone numbers as dialled within a country or with 00, addresses spelt
with "at" and "dot", IPv6 addresses, and card numbers that fail their check digit.
Three labelers vote on every span: the fixed pattern with its checks; gazetteers of domains and
mail hosts, country codes and dialling rules, reserved networks, and card issuers; and the
words around the span.  No span is labelled by hand.  Expectation-maximisation estimates from all votes of the corpus
how reliable each labeler is and how likely each span is personal data, and a
logistic classifier learns from that, with the span's shape, which proposals to accept.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.sources.storage import Stages

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: All numbers of interest lie in runs of these characters; each run is searched on its own.
_NUMBERS = re.compile(r"[+0-9][\x20().0-9+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Numbers as dialled at home: with area code, with 00 and a country code, or the local part alone.
_LOOSE_PHONE = re.compile(
    r"(?<![0-9.-])(?:00[1-9][0-9]?[0-9\x20.-]{7,14}[0-9]|\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}"
    r"|\(?0[1-9][0-9]{1,4}\)?[\x20-][0-9][0-9\x20-]{3,8}[0-9]|[0-9]{3}-[0-9]{4})(?![0-9-]|\.[0-9])"
)
_SPELT_AT = re.compile(r"[(\[] ?at ?[)\]]|(?<=[a-z0-9]) at (?=[a-z0-9-]+ dot [a-z])", re.IGNORECASE)
_SPELT_DOMAIN = re.compile(r" ?[A-Za-z0-9-]+( ?([(\[] ?dot ?[)\]]|\.| dot ) ?[A-Za-z0-9-]+)+", re.IGNORECASE)
_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_IPV6 = re.compile(r"[0-9A-Fa-f:]+")

#: Last parts of host names, and hosts where many people have a mailbox.
DOMAINS = frozenset(
    "com org net edu gov mil int io info biz name app dev online site store eu us uk ca au nz ie de at ch li lu fr be es pt it nl dk"
    " se no fi is pl cz sk hu ro bg gr tr ru ua il in cn jp kr sg hk id my th ph vn za ng ke eg ma mx ar br cl co pe ve uy".split()
)
MAILBOXES = frozenset(
    "gmail googlemail yahoo ymail hotmail outlook live msn icloud me aol gmx web t-online freenet posteo mailbox orange wanadoo laposte"
    " free libero virgilio terra telefonica protonmail proton tutanota fastmail zoho yandex mail qq 163 naver".split()
)
#: Country codes of two digits, and the first two digits of those of three; 1 and 7 stand alone.
COUNTRY_CODES = frozenset("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
LONG_COUNTRY_CODES = frozenset("21 22 23 24 25 26 29 35 37 38 42 50 59 67 68 80 85 87 88 96 97 99".split())
#: Networks that belong to no one: unset, loopback, documentation, multicast and broadcast.
NO_ONES_NETWORKS = tuple(ipaddress.ip_network(n) for n in "0.0.0.0/8 127.0.0.0/8 192.0.2.0/24 198.51.100.0/24 203.0.113.0/24 224.0.0.0/3 ::/127 2001:db8::/32 ff00::/8".split())
#: First digits of each card issuer's numbers, from and to, with the number of digits.
ISSUERS = (
    ("4", "4", (16, 19)), ("51", "55", (16,)), ("2221", "2720", (16,)), ("34", "34", (15,)), ("37", "37", (15,)), ("6011", "6011", (16, 19)),
    ("644", "659", (16, 19)), ("3528", "3589", (16, 19)), ("300", "305", (14,)), ("36", "36", (14,)), ("38", "39", (14,)), ("62", "62", (16, 17, 18, 19)),
)
#: Words that go with each kind, in four languages, and words that go with other numbers.
CUES = tuple(
    re.compile(rf"\b({words})\b", re.IGNORECASE)
    for words in (
        "e-?mails?|mailto|mail|contact|write|reach|inbox|kontakt|schreiben|correo|escriba|courriel|écrivez",
        "ip|ipv[46]|hosts?|server|client|login|logged|address|adresse|dirección|ping|ssh|gateway|router|dns|from",
        "cards?|visa|mastercard|amex|credit|debit|cvv|expires|karte|kreditkarte|carte|tarjeta",
        "phones?|tel|call|ring|dial|fax|mobile|cell|sms|whatsapp|hotline|telefon|anruf|handy|téléphone|appelez|portable|teléfono|llame|móvil",
    )
)
COUNTER_CUES = re.compile(
    r"\b(version|release|isbn|issn|doi|ean|sku|orders?|invoice|serial|token|tracking|ref|reference|page|pages|section|chapter|id"
    r"|score|population|rechnung|bestellung|seite|facture|commande|factura|pedido)\b",
    re.IGNORECASE,
)
CUE_CHARACTERS = 40

ABSTAIN, YES, NO = range(3)
VOTERS = 3
SHAPES = 4
PATTERNS = 3**VOTERS * 2**SHAPES
ACCEPT_FROM = 0.5


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = at = 0
    while (next_at := text.find("@", at)) >= 0:
        before = text[max(end, at) : next_at]
        local = len(before) - len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, next_at) if local else None
        if found:
            yield next_at - local, (end := found.end())
        at = max(next_at + 1, end)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the fixed patterns find, sorted."""
    spans = [(a, b, EMAIL) for a, b in _emails(text)]
    for run in _NUMBERS.finditer(text):
        start, numbers = run.start(), run.group()
        for m in _IP.finditer(numbers):
            if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m.group().split(".")):
                spans.append((start + m.start(), start + m.end(), IP))
        for m in _CARD.finditer(numbers):
            digits = re.sub("[^0-9]", "", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((start + m.start(), start + m.end(), CARD))
        for m in _PHONE.finditer(numbers):
            if 10 <= sum(map(str.isdigit, m.group())) <= 15:
                spans.append((start + m.start(), start + m.end(), PHONE))
    return sorted(spans)


def proposed_spans(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further spans of the same kinds that overlap none of ``fixed``, sorted."""
    spans = []
    for at in _SPELT_AT.finditer(text):
        before = text[max(0, at.start() - 65) : at.start()].removesuffix(" ")
        local = len(before) - len(before.rstrip(_LOCAL))
        if local and (rest := _SPELT_DOMAIN.match(text, at.end())):
            start = at.start() - local - (text[at.start() - 1] == " ")
            spans.append((start, rest.end(), EMAIL))
    for colons in _COLONS.finditer(text):
        start = colons.start()
        while start > max(0, colons.start() - 4) and text[start - 1] in "0123456789abcdefABCDEF":
            start -= 1
        if found := _IPV6.match(text, start):
            if _ip_address(found.group().removesuffix(":") if not found.group().endswith("::") else found.group()):
                spans.append((start, found.end() - (found.group().endswith(":") and not found.group().endswith("::")), IP))
    for run in _NUMBERS.finditer(text):
        start, numbers = run.start(), run.group()
        for m in _LOOSE_PHONE.finditer(numbers):
            if 7 <= sum(map(str.isdigit, m.group())) <= 15:
                at = start + m.start()
                # The run of numbers begins after an opening bracket.
                bracket = ")" in m.group() and "(" not in m.group() and text[at - 1 : at] == "("
                spans.append((at - bracket, start + m.end(), PHONE))
        for m in _CARD.finditer(numbers):
            if 14 <= sum(map(str.isdigit, m.group())) <= 19:
                spans.append((start + m.start(), start + m.end(), CARD))
    free, taken, i = [], sorted(fixed), 0
    for span in sorted(set(spans), key=lambda s: (s[0], -s[1], s[2])):
        while i < len(taken) and taken[i][1] <= span[0]:
            i += 1
        if not (i < len(taken) and taken[i][0] < span[1]) and not (free and free[-1][1] > span[0]):
            free.append(span)
    return free


def _ip_address(span: str) -> ipaddress.IPv4Address | ipaddress.IPv6Address | None:
    try:
        return ipaddress.ip_address(span if ":" in span else ".".join(str(int(x)) for x in span.split(".")))
    except ValueError:
        return None


def _phone_vote(span: str, digits: str) -> int:
    """Whether the number can be dialled: its country code, or the rules of national numbers."""
    if span.startswith("+") or digits.startswith("00"):
        digits = digits.removeprefix("00") if digits.startswith("00") else digits
        return YES if digits[0] in "17" or digits[:2] in COUNTRY_CODES | LONG_COUNTRY_CODES else NO
    if digits[0] == "0":
        return YES if 9 <= len(digits) <= 12 else ABSTAIN
    # In North America neither the area code nor the exchange starts with 0 or 1.
    return (YES if digits[0] > "1" and digits[3] > "1" else NO) if len(digits) == 10 else ABSTAIN


def gazetteer_vote(span: str, kind: int) -> int:
    """What is known of a span's parts from lists and numbering plans."""
    digits = re.sub("[^0-9]", "", span)
    if kind == EMAIL:
        host = re.split(r"[^A-Za-z0-9-]+", span.lower())
        return YES if host[-1] in DOMAINS or set(host[-3:]) & MAILBOXES else NO if host[-1].isdigit() else ABSTAIN
    if kind == CARD:
        fits = any(low <= digits[: len(low)] <= high and len(digits) in sizes for low, high, sizes in ISSUERS)
        return YES if fits else NO
    if kind == IP:
        address = _ip_address(span)
        if address is None or any(address in network for network in NO_ONES_NETWORKS):
            return NO
        return ABSTAIN if address.is_private else YES
    return _phone_vote(span, digits)


def votes(text: str, start: int, end: int, kind: int, fixed: bool) -> int:
    """The labelers' votes and the span's shape as one number below ``PATTERNS``."""
    span, before = text[start:end], text[max(0, start - CUE_CHARACTERS) : start]
    pattern = YES if fixed or kind == IP else NO if kind == CARD else ABSTAIN
    cues = [m.end() for m in CUES[kind].finditer(before)]
    others = [m.end() for m in COUNTER_CUES.finditer(before)]
    # The nearer word decides.
    context = ABSTAIN if not cues and not others else YES if max(cues, default=-1) > max(others, default=-1) else NO
    shape = (
        " " in span or "-" in span,
        text[end : end + 1].isalnum() or text[start - 1 : start].isalnum(),
        before.rstrip()[-1:] in (":", "=", "<", "("),
        any(map(str.isdigit, before[-8:] + text[end : end + 8])),
    )
    ballot = (pattern * 3 + gazetteer_vote(span, kind)) * 3 + context
    return ballot * 2**SHAPES + sum(bit << i for i, bit in enumerate(shape))


def reliabilities(ballots: np.ndarray, counts: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """(chance of being true per ballot, chance of each vote by truth and voter), by expectation-maximisation.

    ``ballots[i]`` holds the votes that ``counts[i]`` spans got.  A labeler abstains where it
    knows nothing about a kind, so abstaining is no evidence.
    """
    yes, no = (ballots == YES).sum(axis=1), (ballots == NO).sum(axis=1)
    true = (yes + 1.0) / (yes + no + 2)
    for _ in range(steps):
        weight = np.stack((1 - true, true)) * counts
        chance = np.stack([[np.bincount(v, w, 3) + 1 for v in ballots.T] for w in weight])
        chance[:, :, ABSTAIN] = 0
        chance /= chance.sum(axis=2, keepdims=True)
        chance[:, :, ABSTAIN] = 1
        logs = np.log(weight.sum(axis=1) + 1) + sum(np.log(chance[:, v, ballots[:, v]]) for v in range(ballots.shape[1])).T
        true = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return true, chance


def _span_features(kinds: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    shape = patterns[:, None] >> np.arange(SHAPES) & 1
    return np.concatenate((np.eye(4)[kinds], np.eye(3)[_ballots(patterns)].reshape(len(kinds), -1), shape), axis=1)


def _ballots(patterns: np.ndarray) -> np.ndarray:
    """Each labeler's vote, from the numbers that ``votes`` gives."""
    return np.stack([(patterns >> SHAPES) // 3**i % 3 for i in range(VOTERS)], axis=1)


def train_span_classifier(rows: list[tuple[int, int, int]]) -> frozenset[int]:
    """From (kind, pattern, spans) of a corpus, the proposals to accept, as kind * PATTERNS + pattern."""
    if not rows:
        return frozenset()
    kinds, patterns, counts = np.array(sorted(rows)).T
    true, _ = reliabilities(_ballots(patterns), counts)
    x, weight = _span_features(kinds, patterns), counts / counts.sum()
    w = np.zeros(x.shape[1])
    for _ in range(3000):
        wrong = (1 / (1 + np.exp(-x @ w)) - true) * weight
        w -= 2.0 * (x.T @ wrong + 1e-4 * w)
    accepted = 1 / (1 + np.exp(-x @ w)) >= ACCEPT_FROM
    return frozenset((kinds * PATTERNS + patterns)[accepted].tolist())


SPANS = "array<struct<start: int, end: int, kind: int, pattern: int, fixed: boolean>>"


def _spans_of(text: str) -> list[tuple[int, int, int, int, bool]]:
    fixed = fixed_spans(text)
    spans = [(*s, votes(text, *s, True), True) for s in fixed]
    return sorted(spans + [(*s, votes(text, *s, False), False) for s in proposed_spans(text, fixed)])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("start", "end", "kind", "pattern", "fixed")
    kind = pa.list_(pa.struct([(n, pa.int32()) for n in names[:4]] + [("fixed", pa.bool_())]))
    for batch in batches:
        found = [[dict(zip(names, s)) for s in _spans_of(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def _accepted(spans: DataFrame) -> frozenset[int]:
    """Learn from the ``spans`` column which proposals to accept; a few hundred rows reach the driver."""
    ballots = spans.select(F.inline("spans")).groupBy("kind", "pattern").agg(F.count("*").alias("n"))
    return train_span_classifier([tuple(r) for r in ballots.collect()])


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs`` (``doc_id``, ``text``).

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (index in
    ``KINDS``), ``pattern`` (votes) and ``fixed`` (found by a fixed pattern); spans are
    in order of start.  Null texts have none.  Other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "personal-data")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = stages.keep(texts.mapInArrow(_find, f"doc_id long, spans {SPANS}"), "spans")
    accepted = F.array(*map(F.lit, sorted(_accepted(found)))).cast("array<int>")
    keep = F.filter("spans", lambda s: s["fixed"] | F.array_contains(accepted, s["kind"] * PATTERNS + s["pattern"]))
    return found.select("doc_id", keep.alias("spans"))


def _mask(accepted: frozenset[int]):
    def masked(text: str | None) -> str | None:
        if not text:
            return text
        out, end = [], 0
        for start, stop, kind, pattern, fixed in _spans_of(text):
            if fixed or kind * PATTERNS + pattern in accepted:
                if start >= end:
                    out += [text[end:start], f"<{KINDS[kind]}>"]
                end = max(end, stop)
        return "".join(out) + text[end:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([masked(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(
                [texts if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names
            )

    return run


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Spans that overlap become one, named for the first.  Texts are searched twice,
    once to learn and once to mask, and never moved between tasks.
    """
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find, f"doc_id long, spans {SPANS}")
    return docs.mapInArrow(_mask(_accepted(found)), docs.schema)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all ``documents``."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(
        F.transform(
            F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))),
            lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]),
        ),
        ",",
    )
    fixed = F.filter("spans", lambda s: s["fixed"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{name}") for i, name in enumerate(KINDS)),
        F.sha2(written(fixed), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
