"""Byte-pair encoding and sequence packing against the tokenizer libraries."""

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from nightcab.llm import byte_bpe, sequence_packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Invented texts with the cases where splitting goes wrong most easily.
# These two words differ, but the sums of their letters times powers of an odd number agree in the last 64 bits.
PATTERNED = ["".join(letters[i.bit_count() % 2] for i in range(2048)) for letters in ("ab", "ba")]
ODD = [*PATTERNED, "", "a", "it's", "''s", "'sfoo", "we'll've  'llx", "\n\n foo\n bar \t x ", "   ", "x  ", "'", "a'", "²½x1٣ ok", "🎉🎉 ok'TS",
       "a\u0085b  c", "\x1c\x1dfoo \x1f", "<|endoftext|>", "\xa0 a \xa0\xa0b", "a" * 3000, "ab" * 999 + " " * 500 + "'t", "long words " * 3000]


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "aas  \n\t''tlrevmd12.!é ½\xa0　Ω中"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(1500)]


def test_ids_equal_the_library_and_decode_to_the_text(ranks_path, texts):
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocab = byte_bpe.Vocabulary(ranks_path)
    for merge in (vocab.merge, sequence_packing.library_merge(ranks_path)):
        ids, first = byte_bpe.Encoder(merge).encode(pa.array(texts))
        for text, a, b in zip(texts, first, first[1:]):
            assert ids[a:b].tolist() == library.encode_ordinary(text), repr(text[:50])
            assert vocab.decode(ids[a:b]) == text.encode()


def test_a_small_cache_gives_the_same_ids(ranks_path, texts):
    vocab = byte_bpe.Vocabulary(ranks_path)
    want, _ = byte_bpe.Encoder(vocab.merge).encode(pa.array(texts))
    tight = byte_bpe.Encoder(vocab.merge, most=1)
    assert np.concatenate([tight.encode(pa.array([t]))[0] for t in texts]).tolist() == want.tolist()


def test_token_digests(make_docs, ranks_path):
    rows = [(1, "Hello  world's end"), (2, None), (2, None), (None, "x"), (3, "")]
    got = byte_bpe.token_digests(make_docs(rows, ["'clash' n_tokens"]), ranks_path).collect()
    assert len(got) == 5
    empty = hashlib.sha256(b"").hexdigest()
    for r in got:
        text = {1: "Hello  world's end", None: "x"}.get(r.doc_id, "")
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        if not text:
            assert (r.n_tokens, r.ids_sha256) == (0, empty)
    assert byte_bpe.token_digests(make_docs([]), ranks_path).count() == 0


@pytest.mark.parametrize("capacity,most", [(10, 10), (50, 20), (1024, 1024), (1024, 300)])
def test_counts_are_packed_completely_and_tightly(capacity, most):
    rng = random.Random(capacity + most)
    for size in (0, 1, 2, 30, 3000):
        counts = Counter(rng.randint(1, most) for _ in range(size))
        packed, got = sequence_packing.pack_counts(dict(counts), capacity), Counter()
        for times, inside in packed:
            assert times > 0 and sum(inside) <= capacity
            for n in inside:
                got[n] += times
        assert got == counts
        bound = -(-sum(n * c for n, c in counts.items()) // capacity)
        assert sum(times for times, _ in packed) <= bound * 1.05 + 1


def test_documents_fill_sequences_without_gaps(make_docs, ranks_path, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["one", "two's", "III", "4,"]) for _ in range(rng.choice([1, 9, 40, 300])))) for i in range(200)]
    rows += [(200, None), (201, ""), (7, rows[7][1]), (None, "no id")]
    got = sequence_packing.pack(make_docs(rows, ["1 piece"]), ranks_path, capacity=64).collect()
    texts, pieces, sequences = dict(rows), defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 7:
            pieces[r.doc_id].append(r)
    for doc_id, own in pieces.items():
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        own.sort(key=lambda r: r.piece)
        assert [r.length for r in own[1:]] == [64] * (len(own) - 1) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    assert len(pieces) == len(texts) - 1
    for inside in sequences.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= 64
    assert sequence_packing.pack(make_docs([]), ranks_path).count() == 0
