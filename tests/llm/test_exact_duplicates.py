"""Block naming against a dictionary of stripped texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from nightcab.llm.exact_duplicates import find_duplicates


@pytest.mark.parametrize("block_bytes", [3, 8192])
def test_groups_equal_brute_force(make_docs, block_bytes):
    rng = random.Random(3)
    base = ["", " ", None, "é　x", "ab", "abc", "abcabc", "abcabcabc", "abcabcabd", "x" * 100, "x" * 99]
    rows = [(i, t and "".join(c + rng.choice(["", "", " ", "\n\t"]) for c in t)) for i, t in enumerate(rng.choices(base, k=300))]
    rows += [(5, rows[5][1]), (None, "ab"), (None, "ab")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    got = find_duplicates(make_docs(rows, ["'x' name", "0 kept"]), block_bytes).collect()
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): sorted(g) for t, g in groups.items()}
    kept = defaultdict(int)
    for r in got:
        group = by_hash[r.text_sha256]
        assert (r.keep_id, r.group_size) == (group[0][2], len(group))
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_empty_table(make_docs):
    assert find_duplicates(make_docs([])).count() == 0
