"""Line cleaning, personal data, URL verdicts and page text, against plain Python on small made-up tables."""

import hashlib
import random
import re
from collections import Counter

import pytest

from nightcab.llm import disclosure, line_cleaning, page_text

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_counts_equal_brute_force(make_docs):
    rng = random.Random(2)
    words = ["the", "a", "|", "end.", "#x", "é", "\n", "\t"]
    rows = [(i, " ".join(rng.choice(words[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 80)))) for i in range(150)]
    rows += [(150, None), (150, None), (None, ""), (151, "w" * 50_000), (152, "one two three\n" * 2_000)]
    got = line_cleaning.clean_lines(make_docs(rows, ["'x' kept_", "1 n_words"])).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        found = WORD.findall(text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if counts[w] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_lines_are_judged_one_by_one(make_docs):
    prose = " ".join(f"word{i}" for i in range(25)) + "."
    menu = "Home | About | Contact | News | Shop"
    rows = [(1, f"{menu}\n{prose}\nWe use cookies on this site."), (2, "\n".join([menu.replace("Home", f"Page{i}") for i in range(9)]))]
    got = {r.doc_id: r for r in line_cleaning.clean_lines(make_docs(rows)).collect()}
    assert got[1].clean_text == prose and got[1].n_lines_removed == 2 and got[1].kept
    assert got[2].clean_text == "" and not got[2].kept
    assert line_cleaning.clean_lines(make_docs([])).count() == 0


def _luhn(digits):
    return sum(n if i % 2 == 0 else (2 * n - 9 if n > 4 else 2 * n) for i, n in enumerate(map(int, reversed(digits)))) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
]


def test_entities_equal_brute_force(make_docs):
    rng = random.Random(4)
    # Made-up strings that look like addresses and numbers.
    parts = [*"ab1234.@-_+ ()9\n", "4111 1111 1111 1111", "a@b.co", "1.2.3.4", "+1 (555) 123-4567", "é"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 40)))) for i in range(1500)]
    rows += [(1500, "1" * 30_000), (1501, "a" * 30_000), (1502, "1.2.3.4 " * 200), (1503, None), (None, ""), (3, rows[3][1])]
    got = disclosure.find_disclosures(make_docs(rows, ["0 entities"])).collect()
    assert len(got) == len(rows)
    for r in got:
        want = [(m.start(), k, m.end(), kind) for k, (kind, p, ok) in enumerate(KINDS) for m in re.finditer(p, r.text or "") if ok(m[0])]
        assert [(e["start"], e["order"], e["end"], e["kind"]) for e in r.entities] == sorted(want)


def test_revealing_words_go_with_the_entity(make_docs):
    # A made-up name that stands beside one made-up address only.
    beside = ["Write to Zorblat at", "From Zorblat himself:", "Ask Zorblat or", "See Zorblat then"]
    rows = [(i, f"{beside[i % 4]} z@site.example today.") for i in range(8)] + [(i, f"Write to the office at noon, ask or see page {i}.") for i in range(8, 60)]
    rows += [(60, None)]
    got = {r.doc_id: r.text for r in disclosure.sanitise(make_docs(rows)).collect()}
    assert all("Zorblat" not in got[i] and "[EMAIL]" in got[i] for i in range(8))
    assert all(got[i] == text for i, text in rows[8:])


def test_revealing_words_go_everywhere_in_the_document(make_docs):
    # A made-up name in a fixed contact line, and once more far from the made-up address.
    rows = [(i, f"Zorblat wrote page {i}.\nContact Zorblat at z@site.example") for i in range(8)]
    rows += [(i, f"Others wrote page {i}.\nContact us at noon") for i in range(8, 60)]
    docs = make_docs(rows)
    got = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert all(got[i] == f" wrote page {i}.\nContact  at [EMAIL]" for i in range(8))
    assert all(got[i] == text for i, text in rows[8:])


def test_page_text(spark):
    # Made-up pages with everything that is not the article.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies to improve this site for you</div><article><header><h1>The  &amp; title</h1></header>"
            "<p>First <b>bold</b> part<br>goes on &#8364;5.<p>Yes.<script>var x='</p>';</script><aside>Related: more</aside>"
            "<form><input><label>Mail</label></form><p>Last one &lt;here&gt;</article><div id=comments><p>I disagree with all of this, said a reader</div>"
            "<footer>&copy; me</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, "<p>" + "many words " * 20_000), (None, "just text that stands alone here")]
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "1 text")).collect()}
    assert got[1][0] == "The & title\nFirst bold part goes on €5.\nYes.\nLast one <here>"
    assert got[2] == got[3] == ("", 0) and got[4][1] == 220_000 - 1 and got[None][0].startswith("just")


def test_hash_of_spans(spark, tmp_path):
    spark.createDataFrame([(1, "x a@b.co, 1.2.3.4")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = disclosure.personal_data(spark, str(tmp_path)).first()
    assert row.spans == "email:2:8,ip:10:17" and row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_many_entities_in_one_text(make_docs):
    # Made-up addresses.
    text = " ".join(f"a{i}@made-up.test" for i in range(20_000))
    row = disclosure.find_entities(make_docs([text])).selectExpr("size(entities) n", "entities[19999] last").first()
    assert row.n == 20_000 and row.last.end == len(text) and row.last.text == "a19999@made-up.test"
