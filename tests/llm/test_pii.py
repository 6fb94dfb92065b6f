import hashlib
import random
import re

from scanledger.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def base_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_equals_python_patterns(spark):
    # Made-up addresses and numbers, also broken and run together.
    pieces = ["ann.lee+x@mail.example.com", "a@b", "a@b.c_d@e.f", "@x.y", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.0", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (555) 010-2345", "+49 30 1234567 ", "+1 2", "é", "😀", " ", ",", "x", "..", "a@b.c.", "+", "12", "5500005555555559"]
    rng = random.Random(4)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(400)]
    texts += [None, "", "7" * 50_000, "a." * 50_000 + "@b" + ".c" * 20_000, "u1@example.org " * 5_000, "+1(" * 20_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[3])]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as id", "'x' as spans", "0 as kind")
    got = pii.personal_data_report(frame).collect()
    assert len(got) == len(rows)
    for r in got:
        want = base_spans(texts[r.doc_id or 0])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id or 0][:200]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
        assert [s for s in r.spans.split(",") if s and not s.startswith("secret")] == want


def test_secrets_are_learned(spark):
    rng = random.Random(9)
    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    # Made-up secrets, and names with digits that aren't secrets.
    rows = [(i, f'see token = "{h}" here' if i % 3 else f"é {h}.") for i, h in enumerate(hexes)]
    rows += [(100 + i, f"the section-about-results-{i} and www.example-site-number{i}.org") for i in range(60)]
    got = {r.doc_id: r.spans for r in pii.personal_data_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(got[i] == f"secret:{t.index(hexes[i])}:{t.index(hexes[i]) + 40}" for i, t in rows[:60])
    assert not any(got[i] for i, _ in rows[60:])


def test_empty_table(spark):
    assert pii.personal_data_report(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
