"""Near copies, repeated lines and toxic spans on small made-up tables."""

import random
from collections import Counter, defaultdict

import pytest

from nightcab.llm import shingle_join, tables, toxic_spans


def _words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def test_components_equal_brute_force(make_docs):
    rng = random.Random(7)
    passage, rows = _words(rng, 60), []
    for family in range(12):
        base = _words(rng, rng.choice([3, 12, 40, 120, 500])) + (passage if family % 3 == 0 else [])
        for _ in range(rng.choice([1, 5, 30])):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                own[rng.randrange(len(own))] = rng.choice(_words(rng, 1))
            rows.append((len(rows), " ".join(own).upper() if rng.random() < 0.2 else " \n".join(own)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "a b"), (len(rows) + 3, "A  b"), (0, rows[0][1])]
    sets, holders, parent = {}, defaultdict(list), {}
    for i, text in rows[:-1]:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
        parent[i] = i

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, own in sets.items():
        for j, n in Counter(j for s in own for j in holders[s]).items():
            if 100 * n >= 75 * (len(own) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
        for s in own:
            holders[s].append(i)
    got = shingle_join.link_similar(make_docs(rows, ["1 component_id"])).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), top(i)) for i, s in sets.items()}


def test_short_documents_meet_longer_ones(spark):
    rng = random.Random(3)
    nodes, pairs = [], set()
    for i in range(0, 120, 2):
        # The shorter set lies inside the longer one, of which only the lowest hashes are kept.
        longer = [rng.getrandbits(62) for _ in range(85)]
        nodes += [(i, 64, sorted(rng.sample(longer, 64)), i), (i + 1, 85, sorted(longer)[: shingle_join.TOKENS], i + 1)]
        pairs.add((i, i + 1))
    found = shingle_join.open_groups(spark.createDataFrame(nodes, "set_key long, n_shingles long, hashes array<long>, group long"))
    assert {(r.a, r.b) for r in found.collect()} == pairs


def _edit_similarity(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return 1 - row[-1] / max(len(a), len(b))


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    stored = tables.stored(spark.range(1000).repartition(3, "id"), "numbers")
    assert shuffled() <= before and stored.count() == 1000


@pytest.fixture(scope="module")
def toxic_table(make_docs, spark):
    # Made-up words stand for insults.
    rng = random.Random(9)
    common, bad = _words(rng, 300), ["zzgrob", "zzgrub", "vexnar"]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(common, k=40)
        if i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randrange(40), rng.choice(bad))
        rows.append((i, " ".join(words) + "."))
        labels.append((i, int(i % 5 == 0)))
    return make_docs(rows), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(toxic_table, make_docs):
    docs, labels = toxic_table
    tagger = toxic_spans.tagger_for(docs, labels)
    for r in toxic_spans.score_texts(docs, tagger).collect():
        assert (r.score >= 0.7) == (r.doc_id % 5 == 0)
        assert all(w in ("zzgrob", "zzgrub", "vexnar") for s in r.spans for w in r.text[s.start : s.end].split())
    odd = make_docs([(1, None), (1, ""), (None, "é zzgrob, zzgrub"), (2, "word " * 30_000)], ["'x' score"])
    got = toxic_spans.score_texts(odd, tagger).collect()
    assert [len(r.spans) > 0 for r in got] == [False, False, True, False] and got[2].spans[0].start == 2
    assert toxic_spans.score_texts(make_docs([]), tagger).count() == 0


def test_without_labels_nothing_is_toxic(toxic_table):
    docs, labels = toxic_table
    tagger = toxic_spans.tagger_for(docs, labels.limit(0))
    assert toxic_spans.score_texts(docs, tagger).filter("score >= 0.7").count() == 0


@pytest.mark.parametrize("operator", [shingle_join.link_similar])
def test_empty_table(make_docs, operator):
    assert operator(make_docs([])).count() == 0
