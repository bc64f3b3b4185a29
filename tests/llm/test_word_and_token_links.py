"""Spelling variants, the shingle join and token alignment, each against a plain computation."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlens.llm import shingle_join
from vidlens.llm.buckets import with_both_ends
from vidlens.llm.shingle_join import similar_documents
from vidlens.llm.spelling import RankIndex, near_words, spelling_variants, word_totals
from vidlens.llm.token_alignment import align_tokens, common_ends
from vidlens.session import materialize


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def made_up_words(rng: random.Random, count: int) -> list[str]:
    """Made up for the test: so few letters that most words have near ones."""
    return sorted({"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(count)})


def test_index_finds_all_words_one_edit_away():
    rng = random.Random(1)
    for count in [1, 2, 5, 20, 60] * 6:
        words = made_up_words(rng, count)
        indexed = words[len(words) // 3:]  # the others are only asked for, also with unknown letters
        asked = [*words, "xyzxyz"]
        found = set()
        for forward in (True, False):
            found |= {(asked[i], indexed[j]) for i, j in zip(*RankIndex(indexed).near(asked, forward))}
        assert found == {(a, b) for a in asked for b in indexed if one_edit_apart(a, b)}


def test_near_words_over_many_split_indexes(spark):
    words = made_up_words(random.Random(2), 400)
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    found = {(r.word, r.near): r.near_n for r in near_words(table, index_words=10).collect()}
    assert found == {(a, b): i + 1 for a in words for i, b in enumerate(words) if one_edit_apart(a, b)}


def test_spelling_forms_and_roots(spark):
    rows = [("teaching", 500), ("teachin", 60), ("teachi", 7), ("teachxin", 12), ("reading", 10), ("roading", 10), ("alone!", 5), (None, 9)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {"teaching": (None, "teaching", 500, 1, None), "teachin": ("teaching", "teaching", 60, 3, 500),
                     "teachi": ("teachin", "teaching", 7, 1, 60), "teachxin": ("teachin", "teaching", 12, 1, 60),
                     "reading": (None, "reading", 10, 1, None), "roading": (None, "roading", 10, 1, None), "alone!": (None, "alone!", 5, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string, n long, root int")).collect() == []


def test_word_totals_of_odd_texts(spark):
    rows = [("Strasse STRASSE x_strasse2strasse",), (None,), ("",), ("STRASSE ÉTUDES étudeS Études etudes",), ("short " * 9,), ("z" * 50_000 + " ",)]
    found = {r.word: r.n for r in word_totals(spark.createDataFrame(rows, "text string")).collect()}
    assert found == {"strasse": 5}
    assert word_totals(spark.createDataFrame([], "text string")).collect() == []


def sets_of(rows):
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        yield doc_id, {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(rows) -> dict:
    """Every pair compared, and links followed to the smallest id."""
    sets, lowest = dict(sets_of(rows)), {doc_id: doc_id for doc_id, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {doc_id: (len(sets[doc_id]), lowest[doc_id]) for doc_id in sets}


def test_shingle_join_equals_comparing_all_pairs(spark):
    """Made up for the test: versions of a few texts with more and more changes, passages in common, and short texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(40)]
    texts = ["", None, " \n", "one two", "One  TWO", "a b c d e f g h i", "a b c d e f g h i j", "x y z"]
    for size in (8, 12, 30, 90, 400):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
        texts += [" ".join([*passage, *(word() for _ in range(n))]) for n in (1, 3, 5, 7, 9, 40)]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, content string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()}
    assert found == components(rows)


def test_versions_with_changes_of_their_own_are_not_paired(spark, monkeypatch):
    """Made up for the test: 300 versions of one text, a third of them close to it and the others too different for links."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for n in range(300):
        copy = list(base)
        for place in rng.sample(range(200), 2 if n < 100 else 9):
            copy[place] = f"new{rng.randrange(60)}"
        rows.append((n, " ".join(copy)))
    compared = []

    def counted(pairs, contents):
        compared.append(pairs.count())
        return with_both_ends(pairs, contents)

    monkeypatch.setattr(shingle_join, "with_both_ends", counted)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == components(rows)
    assert sum(compared) < 10 * len(rows)


def test_no_task_gets_very_many_shingles(spark, monkeypatch):
    """Made up for the test: eight long texts of different words."""
    docs = spark.range(8, numPartitions=1).select(F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(1, 300000), i -> hex(i * 8 + id)), ' ')").alias("text"))
    sent, send = [], shingle_join.send_shingles
    monkeypatch.setattr(shingle_join, "send_shingles", lambda *args: sent.append(materialize(send(*args), "sent")) or sent[0])
    assert similar_documents(docs).where("component_id = doc_id").count() == 8
    size = F.sum(F.octet_length("hashes") / 8).alias("size")
    own = sent[0].where("part >= 0")
    assert own.agg(size).first()[0] == 8 * 299_997
    assert max(own.groupBy(by).agg(size).agg(F.max("size")).first()[0] for by in ("part", "batch")) < 1_500_000


def test_shingle_join_of_null_ids_repeats_and_nothing(spark):
    text = "the same ten words in a row for this test"
    table = spark.createDataFrame([(None, text), (7, text), (7, text), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(table).collect()), key=str) == [(7, 7, 7), (7, 7, 7), (None, 0, None), (None, 7, 7)]
    assert similar_documents(table.limit(0)).collect() == []


def test_common_ends():
    rng = np.random.default_rng(4)
    for size in [1, 5, 40, 300] * 50:
        a, b = (np.unique(rng.integers(0, 2 * size, rng.integers(1, size + 1))) for _ in "ab")
        in_a, in_b = common_ends(a, b)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as byte_file, open(f"{folder}/piece_bpe_32k.model", "rb") as piece_file:
        byte_json, model = byte_file.read(), piece_file.read()
    byte_level = Tokenizer.from_str(byte_json)
    byte_level.encode_special_tokens = True
    return byte_json, model, byte_level, SentencePieceProcessor(model_proto=model)


def aligned_plainly(texts, byte_level, pieces):
    """Groups of each text, cut wherever both tokenizers have spelled out the same bytes."""
    marks = {mark: byte for mark, byte in zip(*byte_marks())}
    names = {i: bytes(map(marks.get, token)) for token, i in byte_level.get_vocab().items() if not token.startswith("<|")}
    for text in texts:
        a = [(i, names[i]) for i in byte_level.encode(" " + (text or "")).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        groups, left, right, spelled_a, spelled_b = [], [], [], b"", b""
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
            yield []
            continue
        while a or b:
            if len(spelled_a) <= len(spelled_b):
                token, more = a.pop(0)
                left.append(token)
                spelled_a += more
            else:
                token, more = b.pop(0)
                right.append(token)
                spelled_b += more
            if len(spelled_a) == len(spelled_b):
                groups.append((left, right))
                left, right = [], []
        yield groups


def byte_marks():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return [*map(chr, plain), *(chr(256 + i) for i in range(len(others)))], [*plain, *others]


@pytest.mark.parametrize("lookup", [1_000_000, 5, 0])
def test_alignment_equals_walking_along_both_sides(spark, tokenizers, lookup):
    byte_json, model, byte_level, pieces = tokenizers
    texts = ["Hello there, general. It's fine!", "Hello there,  general \n\n  x\t y ", "", None, " ", "  ", "naïve café 東京 🙂🙂", "a▁b", "<|endoftext|></s> <s>",
             "=" * 3000 + " " * 70 + "ab" * 500, "don't\r\n\x1c \x85 z", "trailing space ", "\n", "Hello there"]
    found = sorted(align_tokens(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pair int").repartition(2),
                                byte_json, model, lookup).collect())
    groups = list(aligned_plainly(texts, byte_level, pieces))
    links = [[(a, b) for left, right in each for a in left for b in right] for each in groups]
    docs = collections.Counter(pair for each in links for pair in set(each))
    most = {a: max(n for (x, _), n in docs.items() if x == a) for a, _ in docs}
    for row, each, linked in zip(found, groups, links):
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in each)
        assert tuple(row)[1:] == (sum(len(x) for x, _ in each), sum(len(y) for _, y in each), len(each), len(linked), sum(docs[x] == most[x[0]] for x in linked),
                                  sum(docs[x] for x in linked), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_alignment_of_no_documents(spark, tokenizers):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *tokenizers[:2]).collect() == []
