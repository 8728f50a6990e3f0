"""A language model whose n-gram counts live in a log-frequency Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.llm.common import keep_written

SEED = 42
#: The token after a text's last word; no word is empty, so none has this hash.
END = np.uint64(xxhash.xxh64_intdigest(b"", SEED))
#: Counts that the filter tells apart: all small ones, then steps of about a fifth.
LEVELS = np.unique(np.round(1.2 ** np.arange(0, 190)).astype(np.int64))
#: The least and greatest count of each level; level 0 is an unseen n-gram.
LEAST, GREATEST = np.concatenate([[0], LEVELS]), np.concatenate([[0], LEVELS[1:] - 1, [np.iinfo(np.int64).max]])
PROBES, BITS_PER_ENTRY = 4, 10
#: Characters of text turned into tokens at a time, and tokens counted before they are passed on.
TEXT_BLOCK, TOKEN_BLOCK = 4_000_000, 2_000_000
TEXT_PER_SEGMENT = 4_000_000
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    return x ^ (x >> np.uint64(29))


def word_key(words: np.ndarray) -> np.ndarray:
    return _mix(words * _ODD[0])


def pair_key(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _mix(before * _ODD[1] + (words ^ (words >> np.uint64(31))) * _ODD[2])


def tokens(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, A-Z lower-cased, and of one end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words))


def _blocks(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a batch in blocks of bounded text: their tokens in one array, and where each row starts."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= TEXT_BLOCK or i == len(texts) - 1:
            each = [tokens(t) for t in texts.iloc[at : i + 1]]
            starts = np.cumsum([0, *map(len, each[:-1])])
            yield slice(at, i + 1), np.concatenate(each), starts
            at, size = i + 1, 0


def _position(keys: np.ndarray, level: int, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    """The place of one probe for the entry (key, level) in a segment of ``bits`` bits."""
    h = _mix(keys + np.uint64(level * int(_ODD[0]) % (1 << 64)))
    return (h + np.uint64(probe) * ((h >> np.uint64(33)) | np.uint64(1))) % bits


def build_segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of some n-grams: one of count c enters once for each level up to c."""
    level = np.searchsorted(LEVELS, counts, side="right")
    size = int(level.sum()) * BITS_PER_ENTRY // 8 + 8
    filled = np.zeros(size * 8, bool)
    bits = np.uint64(size * 8)
    for k in range(1, int(level.max(initial=0)) + 1):
        for probe in range(PROBES):
            filled[_position(keys[level >= k], k, probe, bits)] = True
    return np.packbits(filled, bitorder="little").tobytes()


@dataclass(frozen=True)
class CountFilter:
    """Neighbouring segments in one array; ``start`` has the byte at which each begins, and the end.
    ``first`` is the number of the first one, ``segments`` how many there are in all (0: just these)."""

    data: np.ndarray
    start: np.ndarray
    first: int = 0
    segments: int = 0

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels of the n-grams' counts, 0 if unseen or in another segment, by probing level after
        level until one is missing.  Frequent n-grams have many levels, so each distinct one is probed once."""
        ids, keys = pd.factorize(keys)
        segment = (keys % np.uint64(self.segments or len(self.start) - 1)).astype(np.int64) - self.first
        level, left = np.zeros(len(keys), np.uint8), np.flatnonzero((segment >= 0) & (segment < len(self.start) - 1))
        segment = np.clip(segment, 0, len(self.start) - 2)
        first = self.start[segment]
        bits = ((self.start[segment + 1] - first) * 8).astype(np.uint64)
        for k in range(1, len(LEVELS) + 1):
            for probe in range(PROBES):
                place = _position(keys[left], k, probe, bits[left])
                byte = self.data[first[left] + (place >> np.uint64(3)).astype(np.int64)]
                left = left[(byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(left):
                break
            level[left] = k
        return level[ids]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts of n-grams."""
        return LEAST[self.levels(keys)]

    def of_tokens(self, block: np.ndarray) -> np.ndarray:
        """Two rows: the level of every token, and of its pair with the one before it."""
        ids, distinct = pd.factorize(block)
        return np.stack([self.levels(word_key(distinct))[ids], self.levels(pair_key(np.concatenate([[END], block[:-1]]), block))])


class StoredFilter:
    """The filter of all n-grams, in a table (segment, bits).  It is sent to the
    workers in groups of segments of up to ``most_bytes``, one after the other."""

    def __init__(self, table: DataFrame, segments: int, most_bytes: int):
        self.table, self.segments = table, segments
        size = dict(table.select("segment", F.octet_length("bits")).collect())
        self.size = [size.get(s, 1) for s in range(segments)]
        self.groups, held = [0], 0
        for s, n in enumerate(self.size):
            if held and held + n > most_bytes:
                self.groups.append(s)
                held = 0
            held += n
        self.groups.append(segments)
        self.sent: tuple[int, Broadcast] | None = None

    def send(self, group: int) -> Broadcast:
        """Broadcast a group; the last one sent is kept."""
        if self.sent is None or self.sent[0] != group:
            low, high = self.groups[group : group + 2]
            data, start = np.zeros(sum(self.size[low:high]), np.uint8), np.concatenate([[0], np.cumsum(self.size[low:high])]).astype(np.int64)
            for r in self.table.where(F.col("segment").between(low, high - 1)).select("segment", "bits").toLocalIterator():
                data[start[r.segment - low] : start[r.segment - low + 1]] = np.frombuffer(r.bits, np.uint8)
            self.sent = group, self.table.sparkSession.sparkContext.broadcast(CountFilter(data, start, low, self.segments))
        return self.sent[1]

    def prepare(self, texts: DataFrame) -> tuple[DataFrame, Broadcast]:
        """``texts`` with ``levels``, what all groups but the last tell of each text's tokens
        (null if there is just one group), and the last group."""
        texts = texts.withColumn("levels", F.lit(None).cast("binary"))
        for group in range(len(self.groups) - 2):
            shared = self.send(group)

            def run(batches: Iterator[pd.DataFrame], shared: Broadcast = shared) -> Iterator[pd.DataFrame]:
                for b in batches:
                    for rows, block, starts in _blocks(b["text"]):
                        part = b.iloc[rows].copy()
                        found = token_levels(shared.value, part["levels"], block)
                        part["levels"] = [found[:, s:e].tobytes() for s, e in zip(starts, np.append(starts[1:], len(block)))]
                        yield part

            texts = keep_written(texts.mapInPandas(run, texts.schema), "token-levels")
            shared.unpersist()
        return texts, self.send(len(self.groups) - 2)


def token_levels(table: CountFilter, before: pd.Series, block: np.ndarray) -> np.ndarray:
    """The levels of a block's tokens and pairs in ``table``, with those found ``before`` in other segments."""
    found = table.of_tokens(block)
    if before.notna().all():
        found += np.concatenate([np.frombuffer(v, np.uint8).reshape(2, -1) for v in before], axis=1)
    return found


@dataclass(frozen=True)
class LanguageModel:
    """``words`` and ``word_counts``: exact counts of the frequent words, by hash.
    ``unseen``: for each level of a history's count, the share of its successors
    that are new; that share of the probability goes to single words."""

    words: np.ndarray
    word_counts: np.ndarray
    n_tokens: int
    n_types: int
    unseen: np.ndarray

    def exact(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.word_counts[at], 0)

    def token_scores(self, levels: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """log10 probability of every token after the one before it, from the levels
        of whole texts and the ``exact`` counts of the tokens (0: not known); before a text's first
        token stands an end, as at the block's end.

        Where only levels are known, words and pairs count as the least and a
        history as the greatest of its level, so what may follow a word adds up to 1 at most."""
        single, pair = LEAST[levels]
        alone = (np.where(exact > 0, exact, single) + 1) / (self.n_tokens + self.n_types + 1)
        history = np.roll(np.where(exact > 0, exact, GREATEST[levels[0]]), 1)
        share = self.unseen[np.roll(levels[0], 1)]
        return np.log10(np.where(history > 0, (1 - share) * np.minimum(pair, history) / np.maximum(history, 1) + share * alone, alone))


def _by_segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The segments that some keys belong to, and the places of each one's keys."""
    segment = (keys % np.uint64(segments)).astype(np.int32)
    order = np.argsort(segment, kind="stable")
    some, first = np.unique(segment[order], return_index=True)
    return some, np.split(order, first[1:])


def _count(texts: Iterator[pd.Series], segments: int) -> Iterator[pd.DataFrame]:
    """Counts of words (kind 0) and pairs (kind 1, with the word each begins with), packed for each segment."""

    def packed(held: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        words = np.concatenate(held)
        before = np.concatenate([[END], words[:-1]])  # every block ends with an end
        for kind, keys in ((0, words), (1, pair_key(before, words))):
            ids, distinct = pd.factorize(keys)
            counts = np.bincount(ids).astype(np.uint32)
            begin = np.empty(len(distinct) if kind else 0, np.uint64)
            if kind:
                begin[ids] = before
            some, parts = _by_segment(distinct if kind else word_key(distinct), segments)
            yield pd.DataFrame(
                {
                    "segment": some, "kind": kind, "keys": [distinct[p].tobytes() for p in parts], "counts": [counts[p].tobytes() for p in parts],
                    "before": [begin[p].tobytes() if kind else b"" for p in parts],
                }
            )

    held: list[np.ndarray] = []
    for batch in texts:
        for _, block, _ in _blocks(batch):
            held.append(block)
            if sum(map(len, held)) >= TOKEN_BLOCK:
                yield from packed(held)
                held = []
    if held:
        yield from packed(held)


def _merge(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their counts, and the first words of the pairs that occur just once."""
    keys = np.frombuffer(b"".join(parts["keys"]), np.uint64)
    before = np.frombuffer(b"".join(parts["before"]), np.uint64)
    ids, distinct = pd.factorize(keys)
    counts = np.bincount(ids, np.frombuffer(b"".join(parts["counts"]), np.uint32), len(distinct)).astype(np.int64)
    return distinct, counts, before[counts[ids] == 1] if len(before) else before


def fit_language_model(
    docs: DataFrame, learn: Column, most_filter_bytes: int = 256 << 20, frequent_words: int = 4_000_000
) -> tuple[tuple[LanguageModel, StoredFilter], DataFrame]:
    """Count every word and word pair of the texts in ``learn``.

    Returns the model with its filter, and a table (word, n) with the exact counts of the words that are not among its up to
    ``frequent_words`` most frequent ones (16 bytes each).

    The filter holds every n-gram; past ``most_filter_bytes`` it is looked up
    in several passes over the texts.  All counts are gathered by segments
    of the hash, so no task holds more than a few MB of them.  The shares ``unseen``
    come from all texts in ``learn``.
    """
    train = docs.where(learn).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    segments = int(16 + (train.agg(F.sum(F.length("text"))).first()[0] or 0) // TEXT_PER_SEGMENT)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _count((b["text"] for b in batches), segments)

    def build(parts: pd.DataFrame) -> pd.DataFrame:
        words, counts, _ = _merge(parts[parts["kind"] == 0])
        pairs, pair_counts, before = _merge(parts[parts["kind"] == 1])
        ids, begin = pd.factorize(before)
        bits = build_segment(np.concatenate([word_key(words), pairs]), np.concatenate([counts, pair_counts]))
        return pd.DataFrame(
            {
                "segment": parts["segment"].iloc[:1], "bits": [bits], "words": [words.tobytes()], "counts": [counts.tobytes()], "types": [len(words)],
                "tokens": [int(counts.sum())], "begin": [begin.tobytes()], "once": [np.bincount(ids, minlength=len(begin)).astype(np.int64).tobytes()],
            }
        )

    counted = train.select("text").mapInPandas(count, "segment int, kind int, keys binary, counts binary, before binary")
    built = counted.groupBy("segment").applyInPandas(
        build, "segment int, bits binary, words binary, counts binary, types long, tokens long, begin binary, once binary"
    )
    built = keep_written(built, "ngram-counts")
    n_types, n_tokens = built.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for c in b["counts"]:
                n = np.bincount(np.minimum(np.frombuffer(c, np.int64), 10_000))
                yield pd.DataFrame({"n": np.flatnonzero(n), "words": n[n > 0]})

    histogram = built.select("counts").mapInPandas(spread, "n long, words long").groupBy("n").agg(F.sum("words").alias("words")).collect()
    least, room = 10_001, frequent_words
    for r in sorted(histogram, key=lambda r: -r.n):
        room -= r.words
        if room < 0:
            break
        least = r.n

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keep = [np.frombuffer(c, np.int64) >= least for c in b["counts"]]
            yield pd.DataFrame({k: [np.frombuffer(v, np.int64)[own].tobytes() for v, own in zip(b[k], keep)] for k in ("words", "counts")})

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for w, c in zip(b["words"], b["counts"]):
                words, counts = np.frombuffer(w, np.int64), np.frombuffer(c, np.int64)
                yield pd.DataFrame({"word": words[counts < least], "n": counts[counts < least]})

    stored = built.select("words", "counts")
    known = [(np.frombuffer(r.words, np.uint64), np.frombuffer(r.counts, np.int64)) for r in stored.mapInPandas(packed, "words binary, counts binary").toLocalIterator()]
    words, counts = (np.concatenate([np.empty(0, kind), *v]) for kind, v in zip((np.uint64, np.int64), zip(*known))) if known else (np.empty(0, np.uint64), np.empty(0, np.int64))
    order = np.argsort(words)
    table = StoredFilter(built.select("segment", "bits"), segments, most_filter_bytes)
    model = LanguageModel(words[order], counts[order], int(n_tokens), int(n_types), _unseen_shares(built, segments))
    return (model, table), stored.mapInPandas(others, "word long, n long")


def _unseen_shares(built: DataFrame, segments: int) -> np.ndarray:
    """For each level of a history's count, how many of the pairs after it occur just once (Good and Turing's estimate of new ones).

    Each history's pairs are spread over all segments.  Their numbers are added up
    per task and sent, packed, to the segment that has the history's own count."""

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        begin, once = map(np.concatenate, zip(*held))
        ids, words = pd.factorize(begin)
        once = np.bincount(ids, once, len(words)).astype(np.int64)
        some, parts = _by_segment(word_key(words), segments)
        return pd.DataFrame({"segment": some, "kind": 1, "words": [words[p].tobytes() for p in parts], "counts": [once[p].tobytes() for p in parts]})

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for b in batches:
            for begin, once in zip(b["begin"], b["once"]):
                held.append((np.frombuffer(begin, np.uint64), np.frombuffer(once, np.int64)))
                if sum(len(words) for words, _ in held) >= TOKEN_BLOCK:
                    yield packed(held)
                    held = []
        if sum(len(words) for words, _ in held):
            yield packed(held)

    def by_level(rows: pd.DataFrame) -> pd.DataFrame:
        (words, counts), (begin, once) = (
            (np.frombuffer(b"".join(own["words"]), np.uint64), np.frombuffer(b"".join(own["counts"]), np.int64))
            for own in (rows[rows["kind"] == 0], rows[rows["kind"] == 1])
        )
        level, order = np.searchsorted(LEVELS, counts, side="right"), np.argsort(words)
        history = order[np.searchsorted(words, begin, sorter=order)]
        n = np.bincount(level, counts, len(LEVELS) + 1).astype(np.int64)
        some = np.flatnonzero(n)
        return pd.DataFrame({"level": some, "n": n[some], "once": np.bincount(level[history], once, len(n)).astype(np.int64)[some]})

    kinds = "segment int, kind int, words binary, counts binary"
    sent = built.select("begin", "once").mapInPandas(send, kinds)
    both = built.select("segment", F.lit(0).alias("kind"), "words", "counts").union(sent)
    rows = both.groupBy("segment").applyInPandas(by_level, "level int, n long, once long")
    share = np.full(len(LEVELS) + 1, 0.5)
    for r in rows.groupBy("level").agg(F.sum("n").alias("n"), F.sum("once").alias("once")).collect():
        share[r.level] = (r.once + 1) / (r.n + 2)
    return share


def score_texts(docs: DataFrame, fitted: tuple[LanguageModel, StoredFilter], other_words: DataFrame) -> DataFrame:
    """Score every whole text; null counts as empty, which still has its end.

    Returns one row per row of ``docs``: doc_id, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability under exact single-word counts, one added to each) and score
    (log10 probability under the model).  Words outside the model's frequent
    ones get their exact counts by a join with ``other_words``.
    """
    model, table = fitted
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows, last = table.prepare(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lm = shared.value
        for b in batches:
            for rows, block, starts in _blocks(b["text"]):
                levels = token_levels(last.value, b["levels"].iloc[rows], block)
                ids, distinct = pd.factorize(block)
                exact = lm.exact(distinct)
                ends = np.append(starts[1:], len(block))
                other = exact[ids] == 0
                yield pd.DataFrame({
                    "row": b["row"].iloc[rows].to_numpy(), "doc_id": b["doc_id"].iloc[rows].to_numpy(), "n_tokens": ends - starts,
                    "n_known": np.add.reduceat((~other).astype(np.int64), starts),
                    "base": np.add.reduceat(np.log10(exact + 1.0)[ids], starts), "score": np.add.reduceat(lm.token_scores(levels, exact[ids]), starts),
                    "others": [block[s:e][other[s:e]].view(np.int64) for s, e in zip(starts, ends)],
                })

    kinds = "row long, doc_id long, n_tokens long, n_known long, base double, score double, others array<long>"
    scored = keep_written(rows.mapInPandas(run, kinds), "text-scores")
    rare = scored.select("row", F.explode("others").alias("word")).join(other_words, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_base"))
    each = math.log10(model.n_tokens + model.n_types + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(each)).alias("base_score"), "score",
    )
