"""Toxic texts by a gapped-subsequence string kernel, Nyström landmarks and a linear
support vector machine."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps between the four characters of a subsequence; every skipped character counts times DECAY.
STEPS = ((1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1), (1, 1, 3), (1, 3, 1), (1, 2, 2), (2, 1, 2), (2, 2, 1), (2, 2, 2))
DECAY = 0.6
#: Letters that are looked at together; real words are shorter.
LONGEST = 40
#: Words with a lower decision value count as harmless.
SUSPECT = 0.8
#: ASCII and general punctuation, and digits.
NOT_LETTERS = re.compile("[!-@\\[-`{-~\u00a1-\u00bf\u2010-\u2060]+")
SENTENCE_END = re.compile(r"[.!?\n]\s")
SPELLED_HINT = re.compile(r" \w[ .\-*_]\w[ .\-*_]\w[ .\-*_]\w\b")
SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_][ .\-*_]){3,}[^\W\d_](?!\w)")
#: Five bits a character: 0 for the word's edges, 1 to 26 for a to z, the rest for all others.
_LETTER = np.array([i - 96 if 97 <= i <= 122 else 0 if i == 32 else 27 + i % 5 for i in range(1 << 11)], np.int32)


def plain_words(text: str) -> list[str]:
    """Lower-case words with only their letters, so that 'id-iot' reads 'idiot';
    single letters in a row ('i d i o t') are joined."""
    text = text.lower()
    words = NOT_LETTERS.sub("", text).split()
    if SPELLED_HINT.search(" " + text):
        words += [NOT_LETTERS.sub("", m).replace(" ", "") for m in SPELLED_OUT.findall(text)]
    return words


def parts_of_words(text: str) -> list[str]:
    """What stands between punctuation marks and digits, so that 'you,idiot' has 'idiot'."""
    return NOT_LETTERS.sub(" ", text.lower()).split()


def pieces(word: str) -> list[str]:
    """A word of up to ``LONGEST`` letters as it is, a longer one in pieces that overlap by half."""
    return [word[at : at + LONGEST] for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All gapped subsequences of the words, edges included: the word's number,
    the subsequence's code and its weight, scaled so that the weights of a word have length 1."""
    chars = np.frombuffer("".join(f" {w[:LONGEST]} " for w in words).encode("utf-32-le", "replace"), np.uint32)
    codes = _LETTER[chars % len(_LETTER)]
    length = np.fromiter((min(len(w), LONGEST) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words), dtype=np.int32), length)
    square, found = np.zeros(len(words)), []
    for a, b, c in STEPS:
        span = a + b + c
        n = len(codes) - span
        if n > 0:
            at = np.flatnonzero(owner[:n] == owner[span:])
            w = DECAY ** (span - 3)
            key = ((codes[at] << 15) | (codes[at + a] << 10) | (codes[at + a + b] << 5) | codes[at + span]).astype(np.int32)
            found.append((owner[at], key, w))
            square += np.maximum(0, length - span) * w * w
    norm = 1 / np.sqrt(np.maximum(square, 1e-12))
    if not found:
        return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0)
    ids = np.concatenate([o for o, _, _ in found])
    return ids, np.concatenate([k for _, k, _ in found]), np.concatenate([w * norm[o] for o, _, w in found])


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of each word with each landmark: the shared weighted subsequences."""
    owner, keys, weights = subsequences(landmarks)
    used, place = np.unique(keys, return_inverse=True)
    matrix = np.zeros((len(used), len(landmarks)))
    np.add.at(matrix, (place, owner), weights)
    owner, keys, weights = subsequences(words)
    place = np.minimum(np.searchsorted(used, keys), len(used) - 1)
    shared = used[place] == keys
    out = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), 512):
        part = shared & (owner >= at) & (owner < at + 512)
        np.add.at(out, owner[part], matrix[place[part]] * weights[part, None])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """``by_code``: what each subsequence adds to a word's decision value.  As the
    kernel is a sum over subsequences, this holds all landmarks and their weights.
    ``logit``: weights of a text's evidence, and a constant."""

    by_code: np.ndarray
    logit: np.ndarray

    def decide(self, words: list[str]) -> np.ndarray:
        """Decision value of each word, of a long one that of its most toxic piece."""
        each = [pieces(w) for w in words]
        flat, values = [p for own in each for p in own], []
        for at in range(0, len(flat), 20_000):
            part = flat[at : at + 20_000]
            owner, keys, weights = subsequences(part)
            values.append(np.bincount(owner, self.by_code[keys] * weights, len(part)))
        if not values:
            return np.zeros(0)
        return np.maximum.reduceat(np.concatenate(values), np.cumsum([0, *map(len, each[:-1])]))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.logit[:-1] + self.logit[-1], -50, 50)))


class Reader:
    """Reads texts with a model; keeps the toxic ones of the words seen so far."""

    def __init__(self, model: ToxicityModel, most_words: int = 400_000):
        self.model, self.most_words = model, most_words
        self.seen: set[str] = set()
        self.marked: dict[str, float] = {}

    def evidence(self, texts: Iterator[str | None]) -> np.ndarray:
        """For each text the decision value of its most toxic word (0 at least),
        and the sum of what the toxic words after it have above 1."""
        words = [{*plain_words(t or ""), *parts_of_words(t or "")} for t in texts]
        if len(self.seen) > self.most_words:
            self.seen, self.marked = set(), {}
        new = list(set().union(*words) - self.seen)
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            value = self.model.decide(part)
            self.marked.update((part[i], float(value[i])) for i in np.flatnonzero(value > SUSPECT))
        self.seen.update(new)
        out = np.zeros((len(words), 2))
        for i, own in enumerate(words):
            if not own.isdisjoint(self.marked):
                found = sorted((self.marked[w] for w in own if w in self.marked), reverse=True)
                out[i] = found[0], min(3.0, sum(v - 1 for v in found[1:] if v > 1))
        return out


def _sentence_words(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents of the sample each word's sentences stand."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [Counter(), Counter()]
        for b in batches:
            for text, label in zip(b["text"], b["label"]):
                sentences = SENTENCE_END.split(text or "")
                counts[label].update({w for s in sentences for w in plain_words(s) if 3 <= len(w) <= LONGEST})
        for label in (0, 1):
            words = pd.Series(list(counts[label]), dtype=object)
            yield pd.DataFrame({"word": words, "n": list(counts[label].values()), "label": label})

    words = sample.mapInPandas(run, "word string, n long, label int")
    return words.groupBy("word").agg(F.sum(F.expr("n * label")).alias("toxic"), F.sum(F.expr("n * (1 - label)")).alias("clean"))


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4, steps: int = 60) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    v = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ v) < 1
        xi, wi = x[inside], weight[inside]
        new = np.linalg.solve((xi.T * wi) @ xi + ridge * np.eye(len(v)), (xi.T * wi) @ y[inside])
        if np.allclose(new, v, atol=1e-8):
            break
        v = 0.5 * (v + new)
    return v


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, most_labels: int = 12_000, landmarks: int = 300, clean_words: int = 20_000
) -> ToxicityModel:
    """Fit on the whole texts of up to ``most_labels`` labelled documents, picked by a hash of the id.

    ``labels`` has doc_id and label (0 or 1); only its rows in ``learn`` are used.
    Every sentence takes its document's label.  As most words of toxic sentences
    are harmless, the toxic examples are the words that a likelihood-ratio test ties to
    toxic sentences; the clean ones are words of clean sentences.  The landmarks
    are the clearest toxic words and the clean words most like them.
    Without a toxic example every text scores the share of toxic labels.
    """
    chosen = labels.where(learn & F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit("toxicity")), "doc_id").limit(most_labels)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").persist()
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rate = (toxic + 0.5) / (n + 1)
    counts = _sentence_words(sample).persist()
    both = F.col("toxic") + F.col("clean")
    part = lambda k, expected: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (both * expected))).otherwise(0.0)
    evidence = part("toxic", rate) + part("clean", 1 - rate)
    told = counts.where(F.col("toxic") > min(4 * rate, (1 + rate) / 2) * both).withColumn("e", evidence).where("e > 11")
    bad = told.orderBy(F.desc("e"), "word").limit(landmarks * 4).collect()
    good = [r.word for r in counts.where("toxic = 0 or clean > 3 * toxic").orderBy(F.desc("clean"), F.xxhash64("word")).limit(clean_words).collect()]
    if not bad or not good:
        sample.unpersist()
        counts.unpersist()
        return ToxicityModel(np.zeros(1 << 20, np.float32), np.array([0.0, 0.0, np.log(rate / (1 - rate))]))
    half = [r.word for r in bad[: landmarks // 2]]
    alike = kernel(good, half).max(axis=1)
    marks = half + [good[i] for i in np.argsort(-alike, kind="stable")[: landmarks // 2]]
    value, vector = np.linalg.eigh(kernel(marks, marks))
    whiten = vector / np.sqrt(np.maximum(value, 1e-3))
    owner, keys, weights = subsequences(marks)

    def train(examples: list[tuple[str, float, float]]) -> ToxicityModel:
        words, y, weight = zip(*examples)
        x = np.column_stack([kernel(list(words), marks) @ whiten, np.full(len(words), 0.3)])
        v = _support_vectors(x, np.array(y), np.array(weight) / sum(r.toxic for r in bad))
        return ToxicityModel(np.bincount(keys, (whiten @ v[:-1])[owner] * weights, 1 << 20).astype(np.float32), np.zeros(3))

    examples = [(r.word, 1.0, float(r.toxic)) for r in bad] + [(w, -1.0, 1.0) for w in good]
    model = train(examples)

    def mistaken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[model.decide(list(b["word"])) > SUSPECT]

    # Words of clean sentences that look toxic so far are the examples the first model lacked.
    doubtful = counts.where("clean > 0").select("word", "clean").mapInPandas(mistaken, "word string, clean long")
    doubtful = doubtful.orderBy(F.desc("clean"), F.xxhash64("word")).limit(clean_words).collect()
    model = train(examples + [(r.word, -1.0, float(r.clean)) for r in doubtful])
    counts.unpersist()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(model)
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "evidence": list(reader.evidence(b["text"]))})

    found = sample.mapInPandas(read, "label int, evidence array<double>").toPandas()
    sample.unpersist()
    x = np.column_stack([np.array(found["evidence"].tolist()), np.ones(len(found))])
    label, at = found["label"].to_numpy(float), np.zeros(3)
    for _ in range(50):  # logistic regression of the label on the evidence
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(3), x.T @ (label - p) - 1e-3 * at)
    return ToxicityModel(model.by_code, at)


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``toxic_from``) for every row.

    The score comes from the most toxic word of the whole text and from how many
    more there are.  Null and empty texts get the lowest score.  Only doc_id and text are used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(shared.value)
        for b in batches:
            score = shared.value.probability(reader.evidence(b["text"]))
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": score, "predicted": (score >= toxic_from).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, score double, predicted int")
