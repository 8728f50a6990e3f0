"""Document operators against plain versions, on small tables with odd rows."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
import zlib
from pyspark.sql import functions as F

from rarefit.llm import bloom_lm, curriculum, decontaminate, language, quality, sharding, simhash, toxicity
from rarefit.llm.common import drop_rows, text_key

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"
WORDS = {
    "en": "the and of river stone walking under bright morning light people house garden quiet story".split(),
    "de": "der und die fluss stein gehen unter heller morgen licht leute haus garten ruhig geschichte nicht".split(),
}


def _text(rng, n, lang="en"):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with null, empty, repeated and long texts, null ids and extra columns."""
    rng = random.Random(5)
    rows = []
    for i in range(160):
        lang = "de" if i % 3 == 0 else "en"
        rows.append((i, _text(rng, rng.randrange(1, 80), lang), lang, f"s{i % 5}" if i % 11 else None, 1, "x", "y"))
    rows += [(200, None, None, None, None, None, None), (201, "", "en", "s1", 0, "", ""), (202, " \t\n", "en", "s1", 3, "", "")]
    rows += [(203, rows[5][1], "en", "s2", 1, "x", "y"), (204, rows[5][1], "en", "s2", 1, "x", "y"), (204, rows[5][1], "en", "s2", 1, "x", "y")]
    rows += [(205, _text(rng, 30_000), "en", "s0", 1, "x", "y"), (None, "no id here at all", "en", "s0", 1, "x", "y")]
    return spark.createDataFrame(rows, SCHEMA).cache()


def _least_capacity(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        mid, used, room = (low + high) // 2, 1, 0
        room = mid
        for s in sizes:
            if s > room:
                used, room = used + 1, mid
            room -= s
        low, high = (low, mid) if used <= shards else (mid + 1, high)
    return low


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_shards_are_as_small_as_possible(spark, docs, shards):
    rows = sharding.shard_documents(docs, shards).collect()
    assert len(rows) == docs.count()
    groups = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("k"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("s")).groupBy("k").agg(F.sum("s").alias("s")).collect()
    sizes = [r.s for r in sorted(groups, key=lambda r: r.k % (1 << 64))]
    load = Counter()
    for r in rows:
        load[r.shard] += r.size
    assert max(load.values()) == _least_capacity(sizes, shards)
    for k in load:
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    places = {}
    for r in rows:
        places.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(p) == 1 for p in places.values())


def test_mix_meets_targets(docs):
    rows = curriculum.mix_documents(docs).collect()
    assert len(rows) == docs.count()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for s in {r.source for r in rows}:
        own = [r for r in rows if r.source == s]
        assert own[0].target <= 2 * own[0].source_size and sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 2 * r.size for r in own)
    assert {(r.doc_id, r.position) for r in rows} == {(r.doc_id, r.position) for r in curriculum.mix_documents(docs).collect()}
    copies = curriculum.training_copies(docs)
    assert copies.columns == docs.columns


def test_copies_follow_the_schedules(spark):
    rows = [(i, "one two three four", "abc"[i % 3]) for i in range(900)]
    copies = curriculum.training_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"), cycle=(1.0, 1.0, 1.0)).collect()
    early, steady, late = (np.mean([k for k, r in enumerate(copies) if r.source == s]) / len(copies) for s in "abc")
    assert early + 0.05 < steady < late - 0.05


def test_plan_of_copies_is_not_broadcast(docs, capsys):
    curriculum.training_copies(docs).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]


def test_training_time_inverts_the_schedule(spark):
    segments = curriculum._segments(((0.0, 2.0), (0.5, 1.0), (1.0, 0.0)))
    rows = spark.range(0, 101).select((F.col("id") / 100).alias("q")).select("q", curriculum.training_time(F.col("q"), segments).alias("t")).collect()
    for r in rows:
        assert 2 * r.t - r.t**2 == pytest.approx(r.q, abs=1e-9)


def _plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs):
    rng = random.Random(2)
    long = _text(rng, 400).split()
    edited = []
    for i in range(60):
        words = list(long)
        words[rng.randrange(400)] = f"new{i}"
        edited.append((1000 + i, " ".join(words)))
    both = docs.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(edited, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in both.collect()}
    prints = {i: _plain_simhash(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            low = min(label[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed, label[a] = changed or low < label[a], min(low, label[a])
    got = simhash.near_duplicates(both).collect()
    assert {(r.doc_id, r.fp % (1 << 64), r.component_id) for r in got} == {(i, prints[i], label[i]) for i in texts}
    kept = [r.doc_id for r in simhash.one_of_each(both).collect()]
    assert sorted(kept) == sorted(set(label.values()))


def test_fingerprint_variants_are_not_broadcast(spark, capsys):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"), "id")
    simhash.linked_fingerprints(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_kept_rows_are_not_broadcast(docs, monkeypatch, capsys):
    monkeypatch.setattr(simhash, "drop_rows", lambda rows, rejected: rejected.explain() or rows)
    simhash.one_of_each(docs)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_of_each_keeps_repeated_rows_once(spark):
    """Made-up rows: ids and texts that repeat together or apart, with and without ids."""
    texts = [f"{w} stone by the quiet river" for w in ("one", "two", "three", "four")]
    rows = [(1, texts[0])] * 3 + [(2, texts[0]), (3, texts[1]), (3, texts[1]), (4, texts[2])] + [(None, texts[3])] * 2 + [(None, texts[2])]
    got = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), max_bits=0).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, texts[0]), (3, texts[1]), (4, texts[2]), (None, texts[3])], key=str)


def test_language_of_held_out_texts(docs):
    learn = F.col("doc_id") % 4 != 0
    rows = language.predict_language(docs, language.fit_dictionaries(docs, learn)).join(docs.select("doc_id", "lang", "text").distinct(), "doc_id").collect()
    held = [r for r in rows if r.doc_id % 4 == 0 and r.doc_id < 200 and len(r.text.split()) > 5]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    assert {r.lang_pred for r in rows if not (r.text or "").strip()} == {"und"}


def test_quality_and_toxicity_of_held_out_texts(spark):
    """Texts are made up; the insults are examples of what the classifier has to find."""
    rng = random.Random(9)
    rows = []
    for i in range(900):
        words = _text(rng, 60).split()
        bad, toxic = i % 3 == 0, i % 4 == 0
        if bad:
            words = [w + "###" for w in words]
        if toxic:
            words[rng.randrange(60)] = rng.choice(["idiot", "moron", "worthless"])
        rows.append((i, " ".join(words), int(not bad), int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int").cache()
    odd = spark.createDataFrame([(9000, None), (9001, ""), (9002, "you id-iot"), (9003, "you i d i o t")], "doc_id long, text string")
    learn = F.col("doc_id") % 5 != 0
    every = data.select("doc_id", "text").union(odd)
    stats = quality.with_statistics(every)
    model = quality.fit_discriminant(quality.labelled(stats, data.select("doc_id", F.col("good").alias("label")), learn))
    found = {r.doc_id: r for r in quality.score_quality(stats, model).collect()}
    assert len(found) == 904 and all(0 <= r.score <= 1 for r in found.values())
    assert np.mean([found[i].predicted == good for i, _, good, _ in rows if i % 5 == 0]) > 0.95
    model = toxicity.fit_toxicity(every, data.select("doc_id", F.col("toxic").alias("label")), learn)
    found = {r.doc_id: r for r in toxicity.score_toxicity(every, model).collect()}
    assert np.mean([found[i].predicted == toxic for i, _, _, toxic in rows if i % 5 == 0]) > 0.95
    assert found[9002].score > 0.7 and found[9003].score > 0.7 and found[9000].score == found[9001].score < 0.3


def test_toxic_parts_of_long_words():
    """Made-up words; the insult stands behind the 40th letter, or between punctuation marks."""
    owner, keys, weights = toxicity.subsequences(["idiot"])
    model = toxicity.ToxicityModel(np.bincount(keys, 5 * weights, 1 << 20), np.array([5.0, 0.0, -4.0]))
    filler = "zwvzwv" * 10
    assert model.decide([filler + "idiot" + filler, filler])[0] > 0.8 > model.decide([filler])[0]
    assert len(model.decide([])) == 0
    evidence = toxicity.Reader(model).evidence([f"{filler},idiot/{filler}", f"{filler},{filler}", "idiot"])
    assert evidence[0, 0] == evidence[2, 0] > 0.8 > evidence[1, 0]


@pytest.mark.parametrize("frequent", [10, 1_000_000])
def test_language_model_counts(docs, frequent):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    learn = F.col("doc_id") % 7 != 2
    model, others = bloom_lm.fit_language_model(rows, learn, frequent_words=frequent)
    got = {r.doc_id: r for r in bloom_lm.score_texts(rows, model, others).collect()}
    words = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in rows.collect()}
    counts = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
        assert got[i].score < 0


def test_filter_in_several_passes_scores_alike(docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    scores = []
    for most_bytes in (256 << 20, 20_000):
        fitted, others = bloom_lm.fit_language_model(rows, F.lit(True), most_filter_bytes=most_bytes)
        scores.append({r.doc_id: r.score for r in bloom_lm.score_texts(rows, fitted, others).collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_shares_of_new_pairs_come_from_all_texts(spark):
    """Only one of 20,000 texts has the word that occurs 30 times, each time before a new one."""
    rows = [(i, "same words") for i in range(20_000)] + [(20_000, " ".join(f"rare new{i}" for i in range(30)))]
    (model, _), _ = bloom_lm.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True))
    assert model.unseen[np.searchsorted(bloom_lm.LEVELS, 30, side="right")] > 0.9


@pytest.mark.parametrize("frequent", [4_000_000, 0])
def test_likelihood_equals_counting(spark, frequent):
    """Made-up texts: the probabilities against plain counts, and what may follow a word adds up to 1 at most."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=40)) for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    (model, stored), others = bloom_lm.fit_language_model(rows, F.lit(True), frequent_words=frequent)
    single, pairs = Counter(), Counter()
    for t in texts:
        words = [*t.split(), ""]
        single.update(words)
        pairs.update(zip(["", *words], words))
    level = lambda n: int(np.searchsorted(bloom_lm.LEVELS, n, side="right"))
    after, once = Counter(), Counter()
    for (a, _), n in pairs.items():
        after[level(single[a])] += n
        once[level(single[a])] += n == 1
    for k, n in after.items():
        assert model.unseen[k] == pytest.approx((once[k] + 1) / (n + 2))

    def probability(a, b):
        share, known = model.unseen[level(single[a])], frequent > 0
        history = single[a] if known else bloom_lm.GREATEST[level(single[a])]
        alone = ((single[b] if known else bloom_lm.LEAST[level(single[b])]) + 1) / (sum(single.values()) + len(single) + 1)
        return (1 - share) * bloom_lm.LEAST[level(pairs[a, b])] / history + share * alone

    for a in single:
        assert sum(probability(a, b) for b in [*single, "new"]) <= 1 + 1e-12
    for r in bloom_lm.score_texts(rows, (model, stored), others).collect():
        words = [*texts[r.doc_id].split(), ""]
        assert r.score == pytest.approx(sum(np.log10(probability(a, b)) for a, b in zip(["", *words], words)), rel=0.01)


def test_filter_never_misses_and_rarely_invents():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 1 << 63, 20_000).astype(np.uint64), rng.integers(1, 50, 20_000)
    data = np.frombuffer(bloom_lm.build_segment(keys, counts), np.uint8)
    table = bloom_lm.CountFilter(data, np.array([0, len(data)]))
    assert (table.counts(keys) >= bloom_lm.LEVELS[np.searchsorted(bloom_lm.LEVELS, counts, side="right") - 1]).all()
    assert (table.counts(rng.integers(0, 1 << 63, 20_000).astype(np.uint64)) > 0).mean() < 0.05


def test_leaks_word_for_word_and_reworded(spark, docs):
    rng = random.Random(4)
    item = _text(rng, 40).split()
    reworded = [w if i % 7 else "other" for i, w in enumerate(item)]
    host = [_text(rng, 200).split() for _ in range(3)]
    rows = [(5000, " ".join(host[0][:90] + item + host[0][90:])), (5001, " ".join(host[1][:33] + reworded + host[1][33:])), (5002, " ".join(host[2]))]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, _text(rng, 30))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(every, benchmark).collect()} == {(5000, 7), (5001, 7)}


def test_leaks_that_fill_much_of_the_corpus(spark):
    """Made-up texts: one item is copied into a fifth of all documents, the other has only words that every document uses."""
    rng = random.Random(6)
    copied, frequent = _text(rng, 24), " ".join(rng.choice(WORDS["en"]) for _ in range(24))
    rows = [(i, copied) for i in range(200)] + [(200 + i, " ".join(rng.choices(WORDS["en"], k=32))) for i in range(800)] + [(1000, frequent)]
    items = spark.createDataFrame([(1, copied), (2, frequent)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found >= {(i, 1) for i in range(200)} | {(1000, 2)}


def test_long_and_short_leaks(spark, docs):
    """Made-up items of 300 and 3 words, copied word for word; the last text has the short one's words in another order."""
    rng = random.Random(8)
    long, short = _text(rng, 300), "seven blue whales"
    rows = [(5000 + i, f"{_text(rng, 100 + i)} {long} {_text(rng, 100)}") for i in range(16)]
    rows += [(6000, f"{_text(rng, 50)} Seven blue whales! {_text(rng, 50)}"), (6001, f"{_text(rng, 50)} blue seven whales")]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(every, benchmark).collect()} == {(5000 + i, 1) for i in range(16)} | {(6000, 2)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert sharding.shard_documents(none).count() == 0
    assert curriculum.mix_documents(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert language.predict_language(docs, language.fit_dictionaries(none, F.lit(True))).where("lang_pred <> 'und'").count() == 0
    assert quality.score_quality(quality.with_statistics(none), quality.fit_discriminant(spark.createDataFrame([], "x array<double>, label int"))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, F.lit(True))).count() == docs.count()
    model, others = bloom_lm.fit_language_model(none, F.lit(True))
    assert bloom_lm.score_texts(docs, model, others).count() == docs.count()
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_drop_rows_keeps_null_ids_and_columns(docs):
    rejected = docs.where("doc_id = 1").select("doc_id", text_key(F.col("text")).alias("text_key"))
    left = drop_rows(docs, rejected)
    assert left.columns == docs.columns and left.count() == docs.count() - 1
    assert zlib.crc32(b"1") % 5 == docs.select((F.crc32(F.lit("1").cast("binary")) % 5).alias("c")).first().c


def test_long_lists_of_rejected_rows_are_not_broadcast(spark, capsys):
    docs = spark.range(150_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    left = drop_rows(docs, docs.where("doc_id > 9").select("doc_id", text_key(F.col("text")).alias("text_key")))
    left.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r.doc_id for r in left.collect()) == list(range(10))
