"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents only.  Token labels are derived from them: a token
of a toxic document counts as toxic when its word, or its word beginning, is
far commoner in toxic than in clean documents.  A two-state chain learns those
labels from the word, its beginning and its end, together with how toxic tokens
follow each other.  Forward-backward marginals then give each token of every
document a probability; their expected number and their maximum, weighed by a
logistic fit to the document labels, give the document's score.

A chain runs over at most ``CHAIN`` tokens, so all chains of a block of texts
are solved side by side and memory does not depend on a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import WordHasher, text_blocks

#: At most this many labelled documents are used to fit the model, chosen by a hash of their id.
FIT_DOCUMENTS = 3000
CHAIN = 64
SLOTS = 1 << 18
BEGINNINGS = (5,)
ENDING = 3
THRESHOLD = 0.3
#: Standard deviations by which a word's log-odds must exceed zero to mark toxic tokens.
SURE = 2.8
#: ASCII bytes that are neither letters nor digits part the words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass
class ToxicityModel:
    """Fitted weights: one per feature slot, the chain's transitions and start, and the document calibration."""

    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray
    document: np.ndarray


class _Tokens:
    """The feature slots of every token of a block of texts."""

    def __init__(self):
        self.hasher = WordHasher(SEPARATORS)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        names, starts, ends, words = self.hasher(data, offsets)
        slots = [names]
        for k, size in enumerate(BEGINNINGS, 1):
            slots.append(self.hasher.named(starts, np.minimum(starts + size, ends)) + np.uint64(k))
        slots.append(self.hasher.named(np.maximum(ends - ENDING, starts), ends) + np.uint64(9))
        features = np.stack([(s * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int32) for s in slots])
        return features, starts, ends, words


def _chains(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token its chain and its place there; chains do not cross texts."""
    counts = np.diff(words)
    chains = -(-counts // CHAIN)
    place = np.arange(words[-1]) - np.repeat(words[:-1], counts)
    return np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN, place % CHAIN


def marginals(scores: np.ndarray, chain: np.ndarray, place: np.ndarray, transitions: np.ndarray,
              start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``scores`` are the log-odds of each token alone.  Returns each token's
    probability of being toxic, the expected transitions and expected starts.
    """
    if not len(scores):
        return scores, np.zeros((2, 2)), np.zeros(2)
    n, width = int(chain.max()) + 1, int(place.max()) + 1
    own = np.ones((width, 2, n))
    own[place, 1, chain] = np.exp(np.clip(scores, -30, 30))
    used = np.zeros((width, n), bool)
    used[place, chain] = True
    step = np.exp(transitions)
    forward, backward = np.empty((width, 2, n)), np.ones((width, 2, n))
    current = np.exp(start)[:, None] * own[0]
    for t in range(width):
        if t:
            current = (step.T @ forward[t - 1]) * own[t]
        forward[t] = current / current.sum(0)
    moves = np.zeros((2, 2))
    for t in range(width - 2, -1, -1):
        onward = own[t + 1] * backward[t + 1]
        later = step @ onward
        backward[t] = np.where(used[t + 1], later / later.sum(0), 1.0)
        share = used[t + 1] / (forward[t] * later).sum(0)
        moves += step * ((forward[t] * share) @ onward.T)
    forward *= backward
    toxic = forward[:, 1] / forward.sum(1)
    return toxic[place, chain], moves, np.array([(1 - toxic[0]).sum(), toxic[0].sum()])


def _document_features(toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per text: a constant, the log of the expected number of toxic tokens, and the largest probability."""
    counts = np.diff(words)
    full = np.flatnonzero(counts)
    out = np.zeros((len(counts), 3))
    out[:, 0] = 1
    if len(full):
        out[full, 1] = np.log1p(np.add.reduceat(toxic, words[full]))
        out[full, 2] = np.maximum.reduceat(toxic, words[full])
    return out


def _token_labels(features: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which tokens of toxic texts have a word or beginning that marks toxic texts.

    A word counts once for each word it follows, so that copies of a text do
    not make all their words look telling.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(words))
    bad = toxic[text]
    before = np.concatenate([[0], features[0][:-1]]).astype(np.int64)
    marked = np.zeros(len(text), bool)
    for slots in features[:-1]:
        pair = slots * np.int64(SLOTS) + before
        counts = [np.bincount(np.unique(pair[side]) // SLOTS, minlength=SLOTS) + 0.5 for side in (bad, ~bad)]
        odds = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
        marked |= (odds > SURE * np.sqrt(1 / counts[0] + 1 / counts[1]))[slots]
    return marked & bad


def fit_model(texts: pa.Array, toxic: np.ndarray, rounds: int = 50) -> ToxicityModel:
    """Fit the chain and the document calibration to labelled texts."""
    tokens = _Tokens()
    features, words = [np.zeros((len(BEGINNINGS) + 2, 0), np.int32)], [np.zeros(1, np.int64)]
    for _, _, data, offsets in text_blocks(texts):
        found, _, _, first = tokens(data, offsets)
        features.append(found)
        words.append(first[1:] + words[-1][-1])
    features, words = np.concatenate(features, axis=1), np.concatenate(words)
    model = ToxicityModel(np.zeros(SLOTS, np.float32), np.zeros((2, 2)), np.zeros(2), np.array([-3.0, 0.0, 0.0]))
    if not toxic.any() or toxic.all() or not features.shape[1]:
        model.document[0] = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))
        return model
    labels = _token_labels(features, words, toxic).astype(np.int64)
    chain, place = _chains(words)
    goes_on = place[1:] > 0
    moves = np.zeros((2, 2))
    np.add.at(moves, (labels[:-1][goes_on], labels[1:][goes_on]), 1)
    starts = np.bincount(labels[place == 0], minlength=2)
    wanted = [np.bincount(f, weights=labels, minlength=SLOTS) for f in features]
    squares, move_squares, start_squares = np.full(SLOTS, 1e-6), np.full((2, 2), 1e-6), np.full(2, 1e-6)
    for _ in range(rounds):
        scores = model.weights[features].sum(0)
        guess, expected, begun = marginals(scores, chain, place, model.transitions, model.start)
        slope = sum(w - np.bincount(f, weights=guess, minlength=SLOTS) for w, f in zip(wanted, features, strict=True))
        slope -= 0.05 * model.weights
        squares += slope ** 2
        model.weights += (0.5 * slope / np.sqrt(squares)).astype(np.float32)
        for value, squared, gap in ((model.transitions, move_squares, moves - expected), (model.start, start_squares, starts - begun)):
            squared += gap ** 2
            value += 0.2 * gap / np.sqrt(squared)
    toxic_share = marginals(model.weights[features].sum(0), chain, place, model.transitions, model.start)[0]
    inputs = _document_features(toxic_share, words)
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ model.document, -30, 30)))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + np.eye(3) * 0.1
        step = np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.1 * model.document * [0, 1, 1])
        model.document += step / max(1.0, np.abs(step).max())
    return model


def _chance(model: ToxicityModel, toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The score of each text from its tokens' probabilities."""
    return 1 / (1 + np.exp(-np.clip(_document_features(toxic, words) @ model.document, -30, 30)))


SCORE_SCHEMA = "id long, score double, spans array<struct<start:int,end:int,probability:double>>"


def _scorer(model: ToxicityModel):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens()
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                features, starts, ends, words = tokens(data, offsets)
                toxic, _, _ = marginals(model.weights[features].sum(0), *_chains(words), model.transitions, model.start)
                hits = np.flatnonzero(toxic >= 0.5)
                spans = [[] for _ in range(end - first)]
                if len(hits):
                    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    owner = np.searchsorted(words, hits, side="right") - 1
                    base = characters[offsets[owner]]
                    for k, a, b, p in zip(owner.tolist(), (characters[starts[hits]] - base).tolist(),
                                          (characters[ends[hits]] - base).tolist(), toxic[hits].tolist(), strict=True):
                        spans[k].append({"start": a, "end": b, "probability": p})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(_chance(model, toxic, words)),
                                                  pa.array(spans, kind)], names=["id", "score", "spans"])

    return score


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", limit: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit a model to at most ``limit`` labelled documents; rows without a label or an id are passed over.

    With no labels of both kinds the model scores every text by the share of
    toxic labels alone.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("label_id"), F.col(label_col).cast("int").alias("is_toxic"))
              .where("label_id is not null and is_toxic is not null")
              .orderBy(F.xxhash64("label_id"), "label_id", "is_toxic").limit(limit))
    sample = (docs.select(F.col(id_col).cast("long").alias("label_id"), F.col(text_col).cast("string").alias("body"))
              .join(chosen, "label_id").select("label_id", "body", "is_toxic").toArrow().sort_by("label_id"))
    return fit_model(sample.column("body").combine_chunks(), sample.column("is_toxic").to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, spans)`` per document: the chance of a toxic label and the toxic words by character offset.

    Null and empty texts get the score of a text without toxic words.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(_scorer(model), SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, all columns kept."""
    def score(texts: pa.Array) -> pa.Array:
        tokens, parts = _Tokens(), [np.zeros(0)]
        for _, _, data, offsets in text_blocks(texts):
            features, _, _, words = tokens(data, offsets)
            toxic, _, _ = marginals(model.weights[features].sum(0), *_chains(words), model.transitions, model.start)
            parts.append(_chance(model, toxic, words))
        return pa.array(np.concatenate(parts))

    return docs.where(F.arrow_udf(score, "double")(F.col(text_col).cast("string")) < threshold)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in four, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity and point at the offending words."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, train_toxicity(docs, labels)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
