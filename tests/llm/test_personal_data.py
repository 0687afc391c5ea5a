"""Personal data: fixed patterns exactly as written, further spans by agreement.

All addresses and numbers are made up for the tests.
"""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from benefactor.llm.personal_data import KINDS, fixed_spans, mask_personal_data, personal_data, reliabilities
from helpers import documents

CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain(text):
    spans = []
    for i, kind in enumerate(KINDS):
        pattern, check = CHECKS[kind]
        for m in re.finditer(pattern, text):
            if check(m.group(), re.sub("[^0-9]", "", m.group())):
                spans.append((m.start(), m.end(), i))
    return sorted(spans)


PIECES = ["a.b", "@", "x.org", ".", "..", " ", "-", "+", "(", ")", "1", "0", "255", "256", "10.0.0.1", "00000001", "é", "\n",
          "4111 1111 1111 1111", "378282246310005", "+1 (040) 555-0631", "+49", "5550123", "%", "a@b.c@d.e"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_fixed_patterns_match_their_definition(text):
    assert fixed_spans(text) == plain(text)


def test_reliable_voters_are_recognised():
    rng = np.random.default_rng(1)
    true = rng.random(5000) < 0.4
    right = [0.95, 0.8, 0.55]
    ballots = np.stack([np.where(rng.random(5000) < r, true, ~true) for r in right], axis=1)
    ballots = np.where(ballots, 1, 2)
    found, chance = reliabilities(ballots, np.ones(5000))
    assert ((found > 0.5) == true).mean() > 0.93
    assert list(np.argsort(-chance[1, :, 1])) == [0, 1, 2]


def made_up_documents(spark):
    texts = [f"Call our phone +1 (040) 555-{i:04} or e-mail jo.{i}@mail.example.com today" for i in range(200)]
    texts += ["phone: (040) 555-0631 now", "write an e-mail to jo (at) example (dot) com now", None, "", "no data at 3 pm."]
    return documents(spark, texts)


def test_spans_and_masks(spark):
    docs = made_up_documents(spark)
    spans = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert len(spans) == 205 and all(sum(s.fixed for s in spans[i]) == 2 for i in range(200))
    assert spans[202] == spans[203] == spans[204] == []
    masked = mask_personal_data(docs)
    assert masked.schema == docs.schema
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] == "Call our phone <phone> or e-mail <email> today"
    assert texts[201] == "write an e-mail to <email> now"
    assert (texts[202], texts[203], texts[204]) == (None, "", "no data at 3 pm.")
    assert personal_data(docs.limit(0)).count() == 0


def numbers(rng, pattern):
    """Any digit for 0, one from 2 for N, and 0 for Z."""
    return "".join(str(rng.randrange(2 * (c == "N"), 10)) if c in "0N" else c.replace("Z", "0") for c in pattern)


def texts_with_known_spans(count):
    """Made-up notes: (text, span or None) with personal data that the fixed patterns miss, or numbers that are none."""
    rng = random.Random(6)
    true = [
        ("call me on {}", "(N00) N00-0000"), ("our phone: {}", "N00-N00-0000"), ("Telefon {}", "ZN0 N00 0000"), ("tel {}", "ZZ4N N00 000 000"),
        ("phone {}", "N00-0000"), ("write to {}", "jo.N0 (at) mail00 (dot) com"), ("e-mail {}", "amy at example00 dot org"),
        ("login from {}", "2a0N:4f8:c0c:00N::N1"), ("{}", "(N00) N00-0000"), ("or {}", "bo00 [at] firm00.de"),
    ]
    false = [
        ("order {}", "N00-0000"), ("invoice {}", "N000 N000 N000 N000"), ("ISBN {}", "N00-0-000-00000-0"), ("serial {}", "0000000000000000"),
        ("version {}", "1.0.0"), ("at {}", "10:30:00"), ("pages {}", "N00-0000"), ("score {}", "N00-N00"), ("we met at noon {}", "on 2019-03-01"),
    ]
    for i in range(count):
        frame, pattern = rng.choice(true if i % 2 else false)
        span = numbers(rng, pattern) if not pattern.startswith("2a") else pattern.replace("N", str(rng.randrange(2, 10)))
        before = " ".join(rng.choices("we saw the green hill again and went home".split(), k=12))
        text = f"{before} {frame.format(span)} then {before}"
        yield text, (text.index(span), text.index(span) + len(span)) if i % 2 else None


def test_proposals_have_high_precision_and_recall(spark):
    known = list(texts_with_known_spans(2000)) + [(f"phone +1 (040) 555-{i:04} or jo{i}@mail.example.com", None) for i in range(600)]
    found = personal_data(documents(spark, [text for text, _ in known])).collect()
    right = wrong = 0
    for r in found:
        span = known[r.doc_id][1]
        for s in r.spans:
            if not s.fixed:
                right += span == (s.start, s.end)
                wrong += span != (s.start, s.end)
    wanted = sum(span is not None for _, span in known)
    assert right >= 0.9 * wanted and wrong <= 0.05 * right
    assert all(sum(s.fixed for s in r.spans) == 2 for r in found if r.doc_id >= 2000)
