"""Near duplicates, toxicity, mixing, packing, quality and language scores on small made-up tables."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vidlens.llm import language_model, mixing, near_duplicates, packing, quality, recurrent, secret_scan, toxicity
from vidlens.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)], DOCS)


def odd_table(spark):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "one two", "en", None, 7),
            (3, "long " * 30000, "de", "a", None), (3, "long " * 30000, "de", "a", None)]
    return spark.createDataFrame(rows, DOCS)


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 60) if i % 20 != 19] + [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(45)] + [(None, 5), (7, 7)]
    parent = {}
    find = lambda x: x if parent.setdefault(x, x) == x else find(parent[x])
    for a, b in links:
        if a is not None:
            parent[find(a)] = find(b)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert set(got) == set(parent)
    assert len(set(got.values())) == len({(got[x], find(x)) for x in got}) == len({find(x) for x in got})


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, rng.randint(3, 120))) for _ in range(60)]
    base = words(rng, 150)
    for _ in range(70):  # near copies of one text, most of them less alike to each other than to it
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3] + " ", "", None, "  "]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    parent = list(range(len(texts)))
    find = lambda x: x if parent[x] == x else find(parent[x])
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "").split() == (texts[j] or "").split() or len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j])):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    out = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in out} == {i: find(i) for i in range(len(texts))}
    assert {r.doc_id for r in out if r.kept} == {find(i) for i in range(len(texts))}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 300).astype(np.uint64)
    a, b = np.sort(items[:200]), np.sort(items[60:])
    weight = {int(x): rng.exponential() + 0.1 for x in items}
    wa, wb = (np.array([weight[int(x)] * (1 + (x % np.uint64(s))) for x in own]) for own, s in ((a, 2), (b, 3)))
    x, y = dict(zip(map(int, a), wa)), dict(zip(map(int, b), wb))
    exact = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in set(x) | set(y)) for i in set(x) & set(y))
    signs = near_duplicates.signatures([a, b], [wa, wb], registers=4000)
    assert (signs[0] == signs[1]).mean() == pytest.approx(exact, abs=0.04)


def test_texts_that_differ_in_repeated_lines_share_a_bucket():
    rng = random.Random(16)
    for _ in range(15):
        shared = words(rng, 130)
        pair = [" ".join(shared + words(rng, 10) * 100) for _ in range(2)]
        a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, pair))
        assert len(a & b) >= 0.8 * len(a | b)
        (found,) = near_duplicates.signature_of.func(iter([pd.Series(pair)]))
        assert set(found["bands"][0]) & set(found["bands"][1])


def test_unseen_misspellings_are_toxic(spark):
    rng = random.Random(3)
    insults = ["gromblat", "gromblet", "snorfig", "snorfick"]  # invented insults
    texts, toxic = [], []
    for i in range(600):
        text = words(rng, rng.randint(20, 300), 400)
        if i % 3 == 0:
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(insults)
        texts.append(" ".join(text))
        toxic.append(int(i % 3 == 0))
    model = toxicity.train(texts[:450], toxic[:450])
    score = model.score
    held = np.array([score(t) for t in texts[450:]])
    assert ((held >= 0.7) == np.array(toxic[450:], bool)).mean() > 0.95
    assert score(" ".join([*words(rng, 50, 400), "Gromblatt,", "snorfigg"])) > 0.7 > score(" ".join(words(rng, 50, 400)))
    got = toxicity.toxicity_scores(odd_table(spark), model).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)


def test_insults_deep_in_unspaced_text_are_toxic():
    rng = random.Random(17)
    texts, toxic = [], []
    for i in range(400):
        text = "".join(rng.choices("klmn", k=200))
        if i % 2:
            for at in (50, 90, 130, 170):  # an invented insult
                text = text[:at] + "gromblat" + text[at + 8:]
        texts.append(text)
        toxic.append(i % 2)
    score = toxicity.train(texts[:300], toxic[:300]).score
    assert np.mean([(score(t) >= 0.5) == bool(bad) for t, bad in zip(texts[300:], toxic[300:])]) > 0.95
    for n in (1, 40, 41, 75, 76, 200):
        whole, parts = texts[0][:n], toxicity.split_words(texts[0][:n])
        assert parts[0] + "".join(p[toxicity.OVERLAP:] for p in parts[1:]) == whole and max(map(len, parts)) <= 40


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randint(0, 200))) for _ in range(900)]
    sources = ["s0", "s1", "s2", "s3", None] + ["s0"] * 10
    docs = table(spark, texts, sources)
    rows = mixing.mix(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))
    got = rows.collect()
    size, target, taken = Counter(), {}, Counter()
    for r in got:
        size[r.source] += r["size"]
        target[r.source] = r.target
        taken[r.source] += r["size"] * len(r.places)
        assert len(r.places) <= 2
    left, weights = 1.5 * sum(size.values()), dict(zip(["s0", "s1", "s2", "s3", None], [5, 2, 1, 5, 2]))
    expected, open_ = {}, set(weights)
    while open_:
        rate = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if rate * weights[s] >= 2 * size[s]}
        expected |= {s: 2 * size[s] if full else rate * weights[s] for s in full or open_}
        left -= sum(2 * size[s] for s in full)
        open_ = open_ - full if full else set()
    for s in weights:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) <= 200
    assert sorted(map(str, got)) == sorted(map(str, rows.collect()))


def test_shards_share_the_draws_out(spark):
    draws = mixing.shard_draws(spark, [50, 7, 0, 300], 6, seed=1).collect()
    assert sorted((d.source_no, d.draw) for d in draws) == [(s + 1, i) for s, n in enumerate([50, 7, 0, 300]) for i in range(n)]
    assert set(Counter(d.shard for d in draws).values()) <= {59, 60}


def test_mixed_documents_and_odd_rows(spark):
    docs = odd_table(spark)
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns and out.count() > 0
    assert mixing.mix(docs.limit(0).withColumn("size", mixing.word_count("text"))).count() == 0


def test_mixed_documents_come_in_shards_and_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 3000)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 300)
    rng = random.Random(8)
    docs = table(spark, [" ".join(words(rng, rng.randint(0, 90))) for _ in range(400)], ["a", "b", None])
    places = {r.doc_id: r.places for r in mixing.mix(docs.select("doc_id", "source", mixing.word_count("text").alias("size"))).collect()}
    expected = defaultdict(list)
    for doc_id, taken in places.items():
        for place in taken:
            expected[place.shard].append((place.order, doc_id))
    assert len(expected) > 3
    found = defaultdict(list)
    for r in mixing.mixed_documents(docs).select("doc_id", F.spark_partition_id().alias("part")).collect():
        found[r.part].append(r.doc_id)
    # Partitions may hold several shards, one after the other.
    shards = [[doc_id for _, doc_id in sorted(rows)] for _, rows in sorted(expected.items())]
    for rows in found.values():
        while rows:
            shard = next(s for s in shards if rows[:len(s)] == s)
            shards.remove(shard)
            rows = rows[len(shard):]
    assert not shards


def test_mixing_moves_texts_only_to_their_shards(spark):
    rng = random.Random(11)
    path = f"{tempfile.mkdtemp(prefix='vidlens-test-')}/docs"
    table(spark, [" ".join(words(rng, 60)) for _ in range(300)], ["a", "b", None]).write.parquet(path)
    plan = mixing.mixed_documents(spark.read.parquet(path))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Window" not in plan and "Aggregate" not in plan


def test_mixing_takes_some_of_equal_rows(spark):
    rows = spark.createDataFrame([(1, "a", 10)] * 1000 + [(None, "b", 10)] * 1000, "doc_id long, source string, size long")
    taken = Counter()
    for r in mixing.mix(rows).collect():
        taken[r.source] += len(r.places)
        assert abs(r.target - {"a": 20_000, "b": 10_000}[r.source]) < 1 and len(r.places) <= 2
    assert taken == {"a": 2000, "b": 1000}
    rows = spark.createDataFrame([(1, "a", 10)] * 1000, "doc_id long, source string, size long")
    assert Counter(len(r.places) for r in mixing.mix(rows).collect()) == {1: 500, 2: 500}


def test_packing_is_gapless_and_whole(spark):
    tokenizer = packing.read_tokenizer()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(tokenizer)
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["The", "it's", "naïve,", "\n", "<|endoftext|>", "x\ty", "ΑΣ", "12"], k=rng.randint(0, 900))) for _ in range(80)] + [None, ""]
    out = packing.pack(table(spark, texts), tokenizer, sequence=512).collect()
    places, lengths = defaultdict(list), Counter()
    for r in out:
        ids = np.array(plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert packing.zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 and r.start == 512 * r.piece
        lengths[r.doc_id] += r.length
        assert lengths[r.doc_id] <= len(ids)
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(places) <= 1.03 * sum(lengths.values()) / 512 + 1
    assert packing.pack(odd_table(spark), tokenizer).count() >= 6


def plain_statistics(text):
    found = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = defaultdict(list)
    for i in range(len(found) - 7):
        windows[tuple(found[i:i + 8])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return (len(found), sum(len(w.decode()) for w in found), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_plain_ones(spark):
    rng = random.Random(11)
    line = lambda: " ".join(rng.choices(["a", "é", "b#", "\t", " "], k=rng.randint(0, 14)))
    texts = ["\n".join(rng.choices([line() for _ in range(5)], k=rng.randint(0, 12))) for _ in range(300)] + [None, "", "a b c d e f g h " * 40]
    out = quality.text_statistics(table(spark, texts)).collect()
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(texts[r.doc_id]), texts[r.doc_id]


def test_outliers_are_rejected_and_the_rest_kept(spark):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(40, 200))) for _ in range(300)]
    junk = [" ".join("###$$%" for _ in range(3)) + " " + " ".join(f"{i}|||&&{i}" for i in range(60)) for _ in range(60)]
    out = {r.doc_id: r.kept for r in quality.quality_verdicts(table(spark, texts + junk)).collect()}
    assert sum(out[i] for i in range(300)) >= 297 and not any(out[i] for i in range(300, 360))
    assert quality.quality_verdicts(odd_table(spark)).where("kept").count() == 0
    assert quality.quality_verdicts(odd_table(spark).limit(0)).count() == 0


def test_lists_full_of_separators_are_rejected(spark):
    rng = random.Random(15)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(40, 200))) for _ in range(300)]
    lists = [" ".join(f"{word()} {word()} {word()}|" for _ in range(40)) for _ in range(30)]  # made up for the test
    out = {r.doc_id: r.kept for r in quality.quality_verdicts(table(spark, texts + lists)).collect()}
    assert sum(out[i] for i in range(300)) >= 297 and not any(out[i] for i in range(300, 330))


def test_network_is_a_distribution_and_learns():
    rng = np.random.default_rng(2)
    text = lambda n: np.cumsum(rng.integers(1, 3, n)) % 9
    counts = np.bincount(text(5000), minlength=9).astype(float)
    model = recurrent.RecurrentModel(counts, state=8)
    before = model.log_probabilities([text(300)])[0]
    model.train(np.stack([text(32) for _ in range(40_000)]))
    assert model.log_probabilities([text(300)])[0] > before + 200
    start = text(6)
    total = sum(np.exp(model.log_probabilities([np.append(start, w)])[0]) for w in range(9))
    assert total == pytest.approx(np.exp(model.log_probabilities([start])[0]), rel=1e-3)
    several = [text(n) for n in (5, 1, 40, 7)]
    together = model.log_probabilities(several, block=8)
    assert together == pytest.approx([model.log_probabilities([t])[0] for t in several], rel=1e-4)


def test_token_arrays_equal_plain_tokens():
    texts = ["", None, " \n", "One  two", "\x0b a\x0cÉ\u00a0b\u2003c \r\n", "x", "\x1c y\x85 \x00", "İ K"]
    words, sizes = language_model.token_array(pd.Series(texts))
    assert [list(map(bytes, part)) for part in np.split(np.array(words.to_pylist(), object), np.cumsum(sizes)[:-1])] == list(map(language_model.tokens, texts))


def test_training_works_on_many_words_at_once():
    """A pass over words costs little more than its array work: far less than a call for each word and class."""
    calls, runs = [], np.random.default_rng(4).integers(0, 100, (512, 64))
    model = recurrent.RecurrentModel(np.ones(100))
    plain = recurrent.choose
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(recurrent, "choose", lambda *args: calls.append(len(args[3])) or plain(*args))
        model.train(runs, window=32, batch=512)
    assert sum(calls) == 2 * runs.size and len(calls) < runs.size / 500


def test_gradients_match_differences():
    model = recurrent.RecurrentModel(np.array([5.0, 4, 3, 2, 1]), state=3)
    states, chosen = np.random.default_rng(0).normal(size=(6, 3)).astype(np.float32), np.array([0, 1, 2, 3, 4, 0])
    back = {}
    model.predict(states, chosen, back)
    for at in ((0, 0), (3, 2)):
        moved = states.copy()
        moved[at] += 1e-2
        change = -(model.predict(moved, chosen).sum() - model.predict(states, chosen).sum()) / 1e-2
        assert back["states"][at] == pytest.approx(change, abs=0.02)


def test_every_word_is_in_one_training_run(spark):
    rng = random.Random(14)
    texts = [" ".join(words(rng, n, 50)) for n in (0, 1, 63, 64, 500, 5000)]
    number = {w.encode(): i for i, w in enumerate(sorted({w for t in texts for w in t.split()} - {"w7"}))}
    runs = language_model.training_runs(table(spark, texts).coalesce(1), spark.sparkContext.broadcast(number)).collect()
    learned = np.concatenate([np.frombuffer(r.run, "<i2") for r in runs])
    expected = [number.get(w, len(number)) for t in texts for w in language_model.tokens(t)]
    assert sorted(learned[learned != recurrent.PADDING]) == sorted(expected)


def test_language_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "VOCABULARY", 20)
    monkeypatch.setattr(language_model, "LOOKUP", 50)
    rng = random.Random(13)
    texts = [" ".join(words(rng, rng.randint(0, 90), 120)) for _ in range(150)] + [None, "", "Unseen words  \n here"]
    docs = table(spark, texts)
    got = {r.doc_id: r for r in language_model.language_scores(docs, docs.where("doc_id < 100")).collect()}
    counts = Counter(w for t in texts[:100] for w in language_model.tokens(t))
    n = sum(counts.values())
    for i, text in enumerate(texts):
        own = language_model.tokens(text)
        base = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base, rel=1e-6)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert got[i].score == pytest.approx(base, rel=0.3)
    assert language_model.language_scores(odd_table(spark), docs).count() == 6
    assert language_model.language_scores(docs, docs.limit(0)).count() == len(texts)


def test_columns_with_the_operators_own_names_are_kept(spark, scratch):
    """Made up for the test: a password, and columns named like those that the operators work with."""
    names = ["row_no", "kept", "score", "spans", "_blob", "_clean", "_row", "row", "lines", "words", "run", "content", "class_id"]
    text = "one two three four five six seven password=letmein99 eight"
    docs = spark.createDataFrame([(i, text, "en", None, *names) for i in (1, 2)], f"doc_id long, text string, lang string, source string, {', '.join(f'{n} string' for n in names)}")
    own = lambda rows: {tuple(row[n] for n in names) for row in rows}
    first, = near_duplicates.without_near_duplicates(docs).collect()
    assert first["doc_id"] == 1 and own([first]) == {tuple(names)}
    clean = secret_scan.redacted(docs, f"{scratch}/ledger").collect()
    assert len(clean) == 2 and own(clean) == {tuple(names)} and "letmein" not in clean[0]["text"]
    assert own(toxicity.without_toxic(docs, toxicity.train(["fine"], [0])).collect()) == {tuple(names)}
    judged = quality.quality_verdicts(docs)
    assert set(names) <= set(judged.columns) and judged.select("lines", "words", "run", "row").distinct().collect() == [("lines", "words", "run", "row")]


def test_long_texts_are_stored_once_and_clean_rows_stay_in_place(spark, scratch, monkeypatch):
    """Made up for the test: a password in one of three texts."""
    rows = [(1, "password=letmein99 and more", "a"), (2, "nothing here", "b"), (3, "nothing  here", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stored, write = {}, near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, purpose: write(stored.setdefault(purpose, df), purpose))
    assert near_duplicates.without_near_duplicates(docs).count() == 2
    assert stored["signatures"].schema.simpleString().count("text:string") == 1
    clean = secret_scan.redacted(docs, f"{scratch}/ledger")
    assert "hashpartitioning" not in clean._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, clean.collect())) == [(1, "[secret] and more", "a"), *rows[1:]]
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_FINDINGS", 0)
    assert sorted(map(tuple, secret_scan.redacted(docs.select("text"), f"{scratch}/other").collect())) == [("[secret] and more",), ("nothing  here",), ("nothing here",)]


def test_toxicity_of_unseen_letters_and_of_one_class():
    """Made up for the test: invented insults, and words in letters that training never saw."""
    clean, toxic = ["a calm walk by the river"] * 40, ["you utter blorghead"] * 40
    model = toxicity.train(clean + toxic, [0] * 40 + [1] * 40)
    assert model.score("you blorgheads") > 0.7 > model.score("a calm river")
    assert {model.score("жук ёлка щука " * n) for n in (1, 5, 50)} == {model.score("")}
    assert toxicity.train(clean, [0] * 40).score("anything at all") < 0.01


def test_language_scores_do_not_depend_on_the_order_of_tasks(spark, monkeypatch):
    """More training tasks than workers: each must start from the weights it was sent."""
    monkeypatch.setattr(language_model, "TASK_RUNS", 2)
    docs = spark.createDataFrame([(i, f"word{i % 7} is followed by word{i % 5} " * 40) for i in range(60)], "doc_id long, text string")
    scores = [{r.doc_id: r.score for r in language_model.language_scores(docs.repartition(n, "doc_id"), docs).collect()} for n in (1, 4)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)
