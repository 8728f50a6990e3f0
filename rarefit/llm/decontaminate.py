"""Find benchmark items in documents by latent semantic search and subsequence checks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm.common import keep_written, text_key

#: Words in a passage.  The search takes one from every half passage on, so the two halves add up.
PASSAGE, HALF = 32, 16
#: Words in a row that are also looked up exactly, whatever the latent space says.
RUN = 8
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, MARKS).split()


def common_length(items: dict[int, int], size: int, words: np.ndarray) -> int:
    """Length of the longest common subsequence of an item of ``size`` words and
    ``words``; ``items`` has for each word the bits of its places in the item."""
    row = full = (1 << size) - 1
    for w in words.tolist():
        if m := items.get(w):
            u = row & m
            row = ((row + u) | (row - u)) & full
    return size - row.bit_count()


@dataclass(frozen=True)
class Item:
    """A benchmark item: its word numbers, the places of each, and the same for its answer, the last sentence."""

    id: int
    words: np.ndarray
    places: dict[int, int]
    answer_size: int
    answer: dict[int, int]


def _places(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, w in enumerate(words):
        out[w] = out.get(w, 0) | 1 << i
    return out


def read_items(rows: list[tuple[int, str]]) -> tuple[dict[bytes, int], list[Item]]:
    """Word numbers (from 1) of all items' words, and the items that have words."""
    vocabulary: dict[bytes, int] = {}
    items = []
    for item_id, text in rows:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_words(text)]
        if not ids:
            continue
        sentences = [s for s in text.replace("?", ".").replace("!", ".").replace("\n", ".").split(".") if plain_words(s)]
        answer = ids[-max(3, min(len(plain_words(sentences[-1])), len(ids) // 2)) :]
        items.append(Item(item_id, np.array(ids, np.int32), _places(ids), len(answer), _places(answer)))
    return vocabulary, items


class Runs:
    """Finds runs of up to ``RUN`` words: short items as a whole, longer ones by each of their runs."""

    def __init__(self, items: list[Item]):
        self.factor = np.random.default_rng(3).integers(1, 1 << 62, RUN).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        owners: list[dict[int, set[int]]] = [{} for _ in range(RUN + 1)]
        for i, item in enumerate(items):
            length = min(RUN, len(item.words))
            for at in range(0, len(item.words) - length + 1, RUN):
                key = int((item.words[at : at + length].astype(np.uint64) * self.factor[:length]).sum())
                owners[length].setdefault(key, set()).add(i)
        self.owners = owners
        self.keys = [np.array(sorted(o), np.uint64) for o in owners]

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where a run begins in ``words`` and the item that has it; word 0 is in none."""
        at = np.flatnonzero(words)
        key = np.zeros(len(at), np.uint64)
        for length in range(1, RUN + 1):
            if length > 1:
                inside = at + length <= len(words)
                at, key = at[inside], key[inside]
                known = words[at + length - 1] > 0
                at, key = at[known], key[known]
            key = key + words[at + length - 1].astype(np.uint64) * self.factor[length - 1]
            if len(keys := self.keys[length]):
                hit = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key)
                for p, k in zip(at[hit].tolist(), key[hit].tolist()):
                    yield from ((p, i) for i in self.owners[length][k])


def _informative(texts: list[np.ndarray], weight: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with a weight, each once for every piece of ``length`` words that it
    is in: word numbers and pieces, sorted by piece.  Pieces count on over the
    texts, with an empty one between two; also where each text begins."""
    words, piece, first = [], [], [0]
    for w in texts:
        some = np.flatnonzero(weight[w])
        words.append(w[some])
        piece.append(some // length + first[-1])
        first.append(first[-1] - -len(w) // length + 1)
    key = np.unique(np.concatenate(piece) * len(weight) + np.concatenate(words))
    return key % len(weight), key // len(weight), np.array(first)


def inverse_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """The weight of each word number: the root of its inverse document frequency
    over the distinct passages, so that copies of a text do not make its words frequent.
    With this weight rare and frequent words spread the passages equally, so no few
    frequent words fill the latent space, and every word keeps some weight."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size + 1, np.int64)
        for b in batches:
            words = np.frombuffer(b"".join(p.ljust(4 * PASSAGE, b"\0") for p in b["passage"]), np.int32)
            words = np.sort(words.reshape(-1, PASSAGE), axis=1)
            seen += np.bincount(words[np.diff(words, axis=1, prepend=0) > 0], minlength=size + 1)
            seen[0] += len(b)
        yield pd.DataFrame({"n": [seen]})

    cut = f"explode(transform(sequence(1, octet_length(words), {4 * PASSAGE}), i -> substring(words, i, {4 * PASSAGE})))"
    passages = texts.where("octet_length(words) > 0").select(F.expr(cut).alias("passage")).distinct()
    total = np.zeros(size + 1)
    for r in passages.mapInPandas(run, "n array<long>").select(F.posexplode("n")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        total[r.pos] = r.n
    weight = np.sqrt(max(total[0], 1.0) / (total + 20))
    weight[0] = 0
    return weight.astype(np.float32)


def latent_axes(texts: DataFrame, weight: np.ndarray, rank: int = 96, seed: int = 7) -> np.ndarray:
    """Latent coordinates of each word, from a randomised singular value
    decomposition of the passages' TF-IDF matrix A.

    One pass over all passages multiplies A'A with a random matrix; an
    orthonormal basis of the product spans the leading right singular vectors.
    Turning the basis to the vectors themselves would change no cosine, so that step
    is left out.  Tasks return sums of a fixed size.
    """
    columns = min(rank, len(weight))
    probe = np.random.default_rng(seed).standard_normal((len(weight), columns)).astype(np.float32)
    weighted = probe * weight[:, None]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(probe, np.float64)
        for b in batches:
            for at in range(0, len(b), 256):
                word, passage, _ = _informative([np.frombuffer(r, np.int32) for r in b["words"].iloc[at : at + 256]], weight, PASSAGE)
                if not len(word):
                    continue
                _, start, row = np.unique(passage, return_index=True, return_inverse=True)
                rows = np.add.reduceat(weighted[word], start, axis=0)
                order = np.argsort(word, kind="stable")
                some, start = np.unique(word[order], return_index=True)
                total[some] += np.add.reduceat(rows[row[order]], start, axis=0) * weight[some, None]
        yield pd.DataFrame({"word": np.arange(len(total)), "v": list(total)})

    sums = texts.select("words").mapInPandas(run, "word int, v array<double>")
    sums = sums.groupBy("word").agg(*(F.sum(F.col("v")[i]).alias(f"v{i}") for i in range(columns))).toPandas().sort_values("word")
    product = np.zeros((len(weight), columns))
    if len(sums):
        product[sums["word"]] = sums.drop(columns="word").to_numpy()
    return np.linalg.qr(product)[0].astype(np.float32)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.65, least_common: float = 0.7, least_answer: float = 0.5,
    least_words: int = 8, items_at_once: int = 2_000,
) -> DataFrame:
    """Benchmark items that a document holds, word for word or reworded.

    Returns one row per pair: doc_id, text_key, item_id, cosine (in latent space,
    of the best passage and the part of the item most like it) and common (share
    of the item's words, in order, that the document has there).

    Items are cut into parts of at most a passage.  All documents' passages are
    compared with all parts in a latent semantic space, and runs of words are
    looked up exactly; candidates count if the longest common subsequence covers
    ``least_common`` of the whole item and ``least_answer`` of its last sentence.
    Items of fewer than ``least_words`` words have to be there word for word.
    Items go in blocks of ``items_at_once``, fewer if they are long, which bounds what is
    sent to the tasks.  Null and empty texts match nothing.
    """
    rows = benchmark.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text")
    held, size, found = [], 0, []
    for r in rows.toLocalIterator():
        held.append((r.item_id, r.text))
        size += 1 + len(r.text) // 500
        if size >= items_at_once:
            found.append(_find(docs, held, least_cosine, least_common, least_answer, least_words))
            held, size = [], 0
    if held or not found:
        found.append(_find(docs, held, least_cosine, least_common, least_answer, least_words))
    return reduce(DataFrame.union, found)


def _contains(words: np.ndarray, item: np.ndarray) -> bool:
    return item.tobytes() in {words[k : k + len(item)].tobytes() for k in range(len(words) - len(item) + 1)}


def _find(docs: DataFrame, rows: list, least_cosine: float, least_common: float, least_answer: float, least_words: int) -> DataFrame:
    vocabulary, items = read_items(rows)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number_of = vocabulary.get
        for b in batches:
            out = []
            for t in b["text"]:
                words = plain_words(t)
                out.append(np.fromiter(map(number_of, words, repeat(0)), np.int32, len(words)).tobytes())
            yield pd.DataFrame({"doc_id": b["doc_id"], "text_key": b["text_key"], "words": out})

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    texts = keep_written(plain.mapInPandas(number, "doc_id long, text_key long, words binary"), "numbered-words")
    weight = inverse_frequencies(texts, len(vocabulary))
    axes = latent_axes(texts, weight) * weight[:, None]
    parts = [(i, p) for i, item in enumerate(items) for p in np.array_split(item.words, -(-len(item.words) // PASSAGE))]
    owner = np.array([i for i, _ in parts], np.int64)
    latent = np.array([axes[p].sum(axis=0) for _, p in parts]).reshape(len(parts), axes.shape[1])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    first_part = np.searchsorted(owner, np.arange(len(items) + 1))
    runs = Runs(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for at in range(0, len(b), 128):
                each = [np.frombuffer(r, np.int32) for r in b["words"].iloc[at : at + 128]]
                word, half, first = _informative(each, weight, HALF)
                if not len(word):
                    continue
                some, start = np.unique(half, return_index=True)
                halves = np.zeros((first[-1] + 1, axes.shape[1]), np.float32)
                halves[some] = np.add.reduceat(axes[word], start, axis=0)
                passages = halves[:-1] + halves[1:]
                passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
                near: dict[tuple[int, int], float] = {}
                for top in range(0, len(passages), 4096):
                    cosine = passages[top : top + 4096] @ latent.T
                    p, k = np.nonzero(cosine >= least_cosine)
                    for place, c in zip(zip((p + top).tolist(), owner[k].tolist()), cosine[p, k].tolist()):
                        near[place] = max(near.get(place, 0.0), c)
                for doc, words in enumerate(each):
                    for begin, i in runs.find(words):
                        p = int(first[doc]) + begin // HALF
                        if (p, i) not in near:
                            near[p, i] = float((latent[first_part[i] : first_part[i + 1]] @ passages[p]).max())
                for (p, i), cosine in sorted(near.items(), key=lambda n: -n[1]):
                    doc = int(np.searchsorted(first, p, side="right")) - 1
                    if best.get((at + doc, i), (0.0, 0.0))[0] == 1:
                        continue  # the whole item is there, at a passage no less alike
                    item, size, begin = items[i], len(items[i].words), (p - int(first[doc])) * HALF
                    region = each[doc][max(0, begin - size) : begin + PASSAGE + size]
                    there = set(region.tolist())
                    if sum(map(there.__contains__, item.words.tolist())) < least_common * size:
                        continue  # no order of these words could be long enough
                    if size < least_words:
                        common = float(_contains(region, item.words))
                    else:
                        common = common_length(item.places, size, region) / size
                    if common >= least_common and common_length(item.answer, item.answer_size, region) >= least_answer * item.answer_size:
                        best[at + doc, i] = max(best.get((at + doc, i), (0.0, -1.0)), (common, cosine))
            ids, keys = b["doc_id"].tolist(), b["text_key"].tolist()
            out = [(ids[d], keys[d], items[i].id, cosine, common) for (d, i), (common, cosine) in best.items()]
            yield pd.DataFrame(out, columns=["doc_id", "text_key", "item_id", "cosine", "common"])

    return texts.mapInPandas(search, "doc_id long, text_key long, item_id long, cosine double, common double")
