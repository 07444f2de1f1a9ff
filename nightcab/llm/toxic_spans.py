"""Tags toxic spans with a linear-chain conditional random field and scores documents by them.

The field has two states for each word, ordinary and toxic, and runs over
sentences.  Labels exist for whole documents only, so the words to learn from are
labelled first: a word, or all words with one beginning, is toxic if it turns up
in many different contexts in toxic documents and hardly in others.  (Counting
contexts, not occurrences, keeps copies of one document from vouching for its
rare words.)  Marginals from the forward-backward pass give the toxic spans, and
their sum, the expected number of toxic words, gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcab.llm import tables
from nightcab.llm.text_arrays import flat_bytes, mix, ragged, run_hashes, runs, slices

#: The model is fitted on at most so many labelled documents, none longer than this.
TRAINING_DOCUMENTS = 4_000
TRAINING_CHARS = 20_000
REJECT_SCORE = 0.7

_BUCKETS = 1 << 18
_BEGINNINGS = (4, 5, 6)
_MIN_CONTEXTS = 5
_MIN_RATIO = 20.0
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SENTENCE_ENDS = np.zeros(256, bool)
_SENTENCE_ENDS[[ord(c) for c in ".!?\n"]] = True
_CODES = np.arange(256, dtype=np.uint64)
_CODES[65:91] += np.uint64(32)
_CODES = mix(_CODES + np.uint64(1))


@dataclass
class Words:
    """The words of back-to-back texts: byte positions, hashes of each word and its beginnings, and where sentences and texts start."""

    starts: np.ndarray
    ends: np.ndarray
    units: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray


def split_words(column: pa.Array) -> Words:
    data, offsets = flat_bytes(column)
    starts, ends, texts = runs(_LETTERS[data], offsets)
    codes = _CODES[data]
    units = [run_hashes(codes, starts, ends)]
    units += [run_hashes(codes, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in _BEGINNINGS]
    closed = np.append(0, np.cumsum(_SENTENCE_ENDS[data]))[starts]
    first = np.ones(len(starts), bool)
    first[1:] = closed[1:] != closed[:-1]
    first[texts[:-1][texts[:-1] < len(starts)]] = True
    return Words(starts, ends, np.array(units), np.append(np.flatnonzero(first), len(starts)), texts)


def _parts(column: pa.Array) -> Iterator[Words]:
    """The words of all texts, a bounded part at a time."""
    return (split_words(part.column("text")) for part in slices(pa.RecordBatch.from_pydict({"text": column}), "text"))


def _joined(parts: Iterator[Words]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units, sentences and texts of all parts. Half of each hash is enough to tell the words of a training sample apart."""
    units, sentences, texts, n = [np.zeros((1 + len(_BEGINNINGS), 0), np.uint32)], [], [], 0
    for words in parts:
        units.append(words.units.astype(np.uint32))
        sentences.append(words.sentences[:-1] + n)
        texts.append(words.texts[:-1] + n)
        n += words.texts[-1]
    return np.concatenate(units, axis=1), np.concatenate([*sentences, [n]]).astype(np.int64), np.concatenate([*texts, [n]]).astype(np.int64)


class Chains:
    """Forward-backward over many sentences at once: step t handles word t of all that are so long."""

    def __init__(self, sentences: np.ndarray):
        lengths = np.diff(sentences)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = sentences[:-1][order], lengths[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        self.steps = [first[:n] + t for t, n in enumerate(alive)]

    def odds(self, toxic: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the odds of the toxic state given the words up to it, and given those after it.

        ``toxic`` has each word's own odds and ``moves`` the weights of going from one state to another.
        """
        (stay, enter), (leave, keep) = moves
        before, after = toxic * (enter / stay), np.ones(len(toxic))
        for last, now in zip(self.steps, self.steps[1:]):
            r = before[last[: len(now)]]
            before[now] = toxic[now] * (enter + keep * r) / (stay + leave * r)
        for last, now in zip(self.steps[-2::-1], self.steps[:0:-1]):
            x = toxic[now] * after[now]
            after[last[: len(now)]] = (leave + keep * x) / (stay + enter * x)
        return before, after


@dataclass
class ToxicTagger:
    """Weights by hashed feature, the weights of moves between states, and how the toxic word count becomes a score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    bias: float

    def word_odds(self, units: np.ndarray) -> np.ndarray:
        total = self.weights[(units % np.uint64(_BUCKETS)).astype(np.int64)].sum(0) + self.weights[-1]
        return np.exp(np.clip(total, -30, 30))

    def marginals(self, words: Words) -> np.ndarray:
        before, after = Chains(words.sentences).odds(self.word_odds(words.units), self.moves)
        return before * after / (1 + before * after)

    def scores(self, words: Words, marginals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * _evidence(words, marginals) - self.bias))


def _evidence(words: Words, marginals: np.ndarray) -> np.ndarray:
    """The logarithm of each text's number of toxic words; the power keeps faint suspicions in long texts from adding up."""
    return np.log(np.diff(np.append(0, np.cumsum(marginals**4))[words.texts]) + 0.01)


def label_words(units: np.ndarray, texts: np.ndarray, toxic_text: np.ndarray) -> np.ndarray:
    """True for words of toxic texts that are, or begin like, words typical of toxic texts."""
    toxic = np.repeat(toxic_text, np.diff(texts))
    labels = np.zeros(len(toxic), bool)
    own = units[0].astype(np.uint64)
    around = mix(np.roll(own, 1)) + mix(np.roll(own, -1) + np.uint64(1))
    del own
    for unit in units:
        one_each = np.unique(mix(unit.astype(np.uint64)) + around, return_index=True)[1]
        kinds, which = np.unique(unit, return_inverse=True)
        seen = [np.bincount(which[one_each[toxic[one_each] == side]], minlength=len(kinds)) for side in (False, True)]
        ratio = seen[1] / max(1, toxic.sum()) / ((seen[0] + 0.5) / max(1, (~toxic).sum()))
        labels |= ((seen[1] >= _MIN_CONTEXTS) & (ratio >= _MIN_RATIO))[which]
    return labels & toxic


def fit(column: pa.Array, toxic_text: np.ndarray, rounds: int = 80) -> ToxicTagger:
    """Fits the field to labelled words by gradient ascent, then the score to the labels of the texts."""
    units, sentences, texts = _joined(_parts(column))
    labels = label_words(units, texts, toxic_text)
    # All sentences with a toxic word, and evenly spread others.
    lengths = np.diff(sentences)
    hit = np.diff(np.append(0, np.cumsum(labels))[sentences]) > 0
    chosen = np.flatnonzero(hit | (np.arange(len(hit)) % max(1, len(hit) // 30_000) == 0))
    at = ragged(lengths[chosen], sentences[:-1][chosen])
    chains = Chains(np.append(0, np.cumsum(lengths[chosen])))
    features, y = (units[:, at] % _BUCKETS).astype(np.int64), labels[at].astype(float)
    follows = np.ones(len(at), bool)
    follows[np.append(0, np.cumsum(lengths[chosen]))[:-1]] = False
    pairs = np.flatnonzero(follows)

    tagger = ToxicTagger(np.zeros(_BUCKETS + 1), np.ones((2, 2)), 1.0, 0.0)
    tagger.weights[-1] = -3.0
    squares, move_squares, log_moves = np.full(_BUCKETS + 1, 1e-6), np.full((2, 2), 1e-6), np.zeros((2, 2))
    truth = np.array([[((1 - y[pairs - 1]) * (1 - y[pairs])).sum(), ((1 - y[pairs - 1]) * y[pairs]).sum()],
                      [(y[pairs - 1] * (1 - y[pairs])).sum(), (y[pairs - 1] * y[pairs]).sum()]])
    for _ in range(rounds if labels.any() else 0):
        own = np.exp(np.clip(tagger.weights[features].sum(0) + tagger.weights[-1], -30, 30))
        before, after = chains.odds(own, tagger.moves)
        error = y - before * after / (1 + before * after)
        gradient = np.append(sum(np.bincount(f, error, _BUCKETS) for f in features), error.sum()) - 0.1 * tagger.weights
        squares += gradient**2
        tagger.weights += 0.5 * gradient / np.sqrt(squares)
        came, goes = before[pairs - 1], own[pairs] * after[pairs]
        joint = np.array([[np.ones(len(pairs)), goes], [came, came * goes]]) * tagger.moves[:, :, None]
        step = truth - (joint / joint.sum((0, 1))).sum(2) - 0.1 * log_moves
        move_squares += step**2
        log_moves += 0.1 * step / np.sqrt(move_squares)
        tagger.moves = np.exp(log_moves)

    del units
    evidence = np.concatenate([np.zeros(0), *(_evidence(words, tagger.marginals(words)) for words in _parts(column))])
    design = np.stack([evidence, np.ones(len(evidence))])
    line = np.array([1.0, 0.0])
    for _ in range(25):  # Newton's method; the penalty keeps the slope finite when the classes part cleanly
        p = 1 / (1 + np.exp(-np.clip(line @ design, -30, 30)))
        curve = (design * (p * (1 - p))) @ design.T + 0.1 * np.eye(2)
        line = line + np.linalg.solve(curve, design @ (toxic_text - p) - 0.1 * line)
    tagger.slope, tagger.bias = map(float, line)
    return tagger


def train_tagger(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicTagger:
    """Fits a tagger on documents with ``doc_id`` and ``text``, labelled by ``doc_id`` and ``toxic`` (0 or 1).

    A hash of doc_id chooses at most ``most`` labelled ids; only their texts are
    fetched, and those longer than TRAINING_CHARS are left out.  Of repeated
    doc_ids the smallest text and the highest label count.
    """
    usable = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    # A share of all hashes that holds somewhat more than enough ids, so that few rows are sorted however many are labelled.
    share = min(1.0, 1.5 * most / max(1, usable.count()))
    usable = usable.withColumn("at", F.xxhash64("doc_id")).filter(F.abs(F.col("at") / 2.0**63) <= share)
    chosen = usable.groupBy("at", "doc_id").agg(F.max("toxic").alias("toxic")).orderBy("at", "doc_id").limit(most)
    texts = docs.filter(F.length("text") <= TRAINING_CHARS).select("doc_id", F.col("text").cast("string"))
    texts = texts.join(F.broadcast(chosen), "doc_id").groupBy("at", "doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    sample = texts.drop("doc_id").toArrow().sort_by([("at", "ascending"), ("text", "ascending")])
    column = pa.chunked_array(sample.column("text")).combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return fit(column, sample.column("toxic").to_numpy() > 0)


def score_texts(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``spans``, the start and end of every toxic run of words in code points.

    Empty and null texts have no spans and the score of a text without toxic
    words.  Columns of those names are replaced; all rows and other columns stay.
    """
    kept = docs.drop("score", "spans").withColumn("text", F.col("text").cast("string"))
    schema = StructType(kept.schema.fields + StructType.fromDDL("score double, spans array<struct<start:int,end:int>>").fields)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                marginals = tagger.marginals(words)
                data, offsets = flat_bytes(part.column("text"))
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                starts, ends, first = runs(marginals >= 0.5, words.texts)
                base = np.repeat(points[offsets[:-1]], np.diff(first))
                spans = pa.StructArray.from_arrays([
                    pa.array((points[words.starts[starts]] - base).astype(np.int32)),
                    pa.array((points[words.ends[ends - 1]] - base).astype(np.int32)),
                ], ["start", "end"])
                columns = [*part.columns, pa.array(tagger.scores(words, marginals)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "score", "spans"])

    return kept.mapInArrow(tag, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def tagger_for(docs: DataFrame, labels: DataFrame) -> ToxicTagger:
    """A tagger fitted on the labelled documents that are not held out."""
    return train_tagger(docs, labels.filter(~held_out(F.col("doc_id"))))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the offending spans."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, tagger_for(docs, tables.read(spark, folder, "labels")))
    predicted = F.when(F.col("score") >= REJECT_SCORE, 1).otherwise(0).alias("predicted")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", predicted, "spans")
