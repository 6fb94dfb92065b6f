import collections
import json

from scanledger import jobs
from tests.oracle import duckdb_rows, spark_rows


def _reject_constant(name):
    raise ValueError(name)


def model(root):
    out = {}
    for seq, ts, op, flag, note_id, body in duckdb_rows(root, "SELECT seq, ts, op, is_dispatch, note_id, body FROM raw_commands"):
        fields = dict(note_no=None, label=None, family=None)
        try:
            doc = {} if body is None else json.loads(body, parse_constant=_reject_constant)
            if doc is None:
                doc = {}
            if isinstance(doc, dict):
                outcome = "OK"
                for name, key in (("note_no", "remitoN"), ("label", "etiqueta"), ("family", "tipo")):
                    v = doc.get(key)
                    fields[name] = v if isinstance(v, str) else ""
            else:
                outcome = "INVALID_REQUEST"
        except ValueError:
            outcome = "INTERNAL_ERROR"
        out[seq] = (seq, ts, op, flag in ("true", "1"), note_id, fields["note_no"], fields["label"], fields["family"], outcome)
    return collections.Counter(out.values())


def test_ingest_matches_json_model(spark, small, odd):
    for root in (small, odd):
        got = collections.Counter(spark_rows(jobs.ingest_commands(spark, root)))
        assert got == model(root)


def _valid(b):
    try:
        json.loads(b)
        return True
    except ValueError:
        return False


def _random_body(rnd):
    """A made-up request body: shuffled keys, repeats, non-strings, escapes, junk, cut-offs."""
    values = ["1000000123", "001000000123", "", " lead", "COCINA", "cocina", "Ñandú é", 12345, 1.5, True, None,
              {"x": 1}, [1, 2], "tab\tquote\"slash\\"]
    keys = ["etiqueta", "tipo", "remitoN", "usuario", "password", "extra"]
    pairs = [(k, rnd.choice(values)) for k in rnd.sample(keys, rnd.randint(0, len(keys)))]
    if pairs and rnd.random() < 0.2:
        pairs.append((pairs[0][0], rnd.choice(values)))
    body = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v, ensure_ascii=rnd.random() < 0.5)}" for k, v in pairs) + "}"
    roll = rnd.random()
    if roll < 0.05:
        body = json.dumps(rnd.choice([[1, 2], "text", 7, False, None]))
    elif roll < 0.1:
        body = body[: max(1, len(body) // 2)]
    elif roll < 0.15:
        body = None
    elif roll < 0.2:
        body = "  \n" + body.replace(", ", ",\n   ") + "\n"
    return body
