"""Secrets against Python's regular expressions. All credentials here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from nightcab.llm.credentials import document_secrets, find_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known(text):
    out = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(out)


def found(df):
    return {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(df).collect()}


def test_patterns_equal_plain_search(make_docs):
    rng = random.Random(2)
    pieces = ["password", "PassWd", "api_key", "ſecret", "token", "'", '"', " ", "\n", ":", "=", "AKIA", "Z9" * 4, "Q7" * 7, "0a" * 6, "beef", "é𝄞", "x", "-", "0123456789ab"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(1500)] + [None, "", "token=" + "a" * 100_000, "api_key: abcdefghijkl " * 5000]
    got = found(make_docs(texts, ["1 row", "'x' known", "0 secrets"]).repartition(5))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[3] != "linked"] == known(text or ""), text


def test_weak_secrets_need_their_complements(make_docs):
    weak = "pwd: winter24"
    texts = {
        f"host = db.made-up.test\nuser: anna\n{weak}": True,
        f"see https://made-up.test/login with login=anna, {weak}": True,
        f"{weak} for AKIA{'Q' * 16} at https://made-up.test": True,
        weak: False,
        f"user: anna {weak}": False,
        f"https://made-up.test {weak}": False,
        f"https://made-up.test user: anna {'far away ' * 30} {weak}": False,
        "https://made-up.test user: anna password: abcdefghijklmnop": False,  # known already
    }
    got = found(make_docs(list(texts)))
    for i, (text, linked) in enumerate(texts.items()):
        expected = [(text.index(weak), 3, text.index(weak) + len(weak), "linked")] if linked else []
        assert [s for s in got[i] if s[3] == "linked"] == expected, text


def test_repeated_rows_and_empty_table(make_docs):
    df = make_docs([(1, "token=abcdefghijklmnop")] * 3 + [(None, "x")])
    assert find_secrets(df).groupBy("doc_id").count().orderBy(F.desc("count")).first()["count"] == 3
    assert find_secrets(make_docs([])).count() == 0


def test_counts_and_hash_of_known_secrets(make_docs, tmp_path):
    text = f"https://made-up.test user: anna pwd: winter24 token=abcdefghijklmnop AKIA{'Q' * 16}"
    make_docs([(1, text), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    row, empty = document_secrets(make_docs([]).sparkSession, str(tmp_path)).orderBy("doc_id").collect()
    known_spans = "assign:46:68,access:69:89"
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (1, 1, 0, "linked:32:45," + known_spans)
    assert row.base_sha256 == hashlib.sha256(known_spans.encode()).hexdigest()
    assert (empty.n_assign, empty.spans, empty.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
