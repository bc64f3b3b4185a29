"""Token counts, fingerprints, chat formatting and secrets against plain versions. All texts, secrets
and chat turns here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

from vidlens.llm import chat_format, fingerprints, secret_scan, token_counts
from vidlens.session import new_run_folder

DOCS = "doc_id long, text string, lang string"
ODD = [(1, None, "en"), (None, "", None), (3, "a" * 5000, "en"), (3, "a" * 5000, "en"), (4, " \n\t", None)]


def random_texts(parts, n=400, most=12, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, most))) for _ in range(n)]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_equal_the_tokenizer(byte_fallback):
    from tokenizers import Tokenizer, models

    pieces = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -5.0), ("ba", -4.0), ("aba", -6.0), ("▁ab", -7.0), ("▁▁", -5.5)]
    vocab = [("<unk>", -1.0)] + pieces + ([(f"<0x{i:02X}>", -1.0) for i in range(256)] if byte_fallback else [])
    tokenizer = Tokenizer(models.Unigram(vocab, 0, byte_fallback))
    counter = token_counts.UnigramCounter(pieces, byte_fallback)
    for text in random_texts(["a", "b", " ", "é", "z", "ab", "\n"]):
        if text:
            assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), text


def test_token_counts_with_a_public_vocabulary():
    from tokenizers import Tokenizer, models

    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocab = [("<unk>", 0.0)] + pieces + [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram(vocab, 0, True))
    counter = token_counts.UnigramCounter(pieces)
    for text in random_texts(["the ", "Worth", "less", "ation ", "  ", "é", "😀", "12", "\n", "x"], 200, 30):
        if text:
            assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), text


def test_token_counts_of_odd_rows(spark):
    rows = token_counts.token_counts(spark.createDataFrame(ODD, DOCS), [("▁", -1.0), ("a", -1.0)]).collect()
    assert sorted(r.n_tokens for r in rows) == [0, 0, 4, 5001, 5001]
    assert token_counts.token_counts(spark.createDataFrame([], DOCS), [("a", -1.0)]).count() == 0


def test_differences_are_recovered_exactly():
    rng = random.Random(2)
    for size in (0, 1, 5, 40, 900):
        shared = [rng.getrandbits(64) for _ in range(50)]
        a, b = ([rng.getrandbits(64) for _ in range(rng.randint(0, size))] for _ in "ab")
        only_a, only_b = fingerprints.difference(shared + a, b + shared)
        assert sorted(only_a) == sorted(a) and sorted(only_b) == sorted(b)


def test_passages_cover_the_text():
    for text in random_texts(["a b", ".", "\n", "!", " ", "x" * 300]):
        assert "".join(fingerprints.PASSAGES(text)) == text


def test_versions(spark):
    text = "One. Two. Three. Four."
    rows = [(1, text, text), (2, text, "One. Two. Five. Six."), (3, None, ""), (4, "A.", "B.")]
    out = fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, new string"), "text", {"new": "new"}, ["doc_id"])
    got = {r.doc_id: r for r in out.collect()}
    assert [got[i].near_new for i in (1, 3, 4)] == [1.0, 1.0, 0.0]
    assert got[2].near_new == pytest.approx(2 / 6)
    assert got[1].fingerprint == got[1].new_fingerprint == got[2].fingerprint != got[2].new_fingerprint


MARKS = ["<", "/s>", "[", "INST]", "/INST]", "\\", " ", "[INST]", "</s>", "<<SYS>>", "<</SYS>>", "x", "[ROLE", "]", "[/ROLE]", "\n"]


def test_chat_template_is_reversible():
    for text in random_texts(MARKS, 3000, 8):
        for role in ("user", "assistant", "system", "", "a tool] \\"):
            piece = chat_format.instruction_template([(role, text)])
            assert chat_format.read_piece(piece) == (role, text)
            assert not re.search(r"\[/?INST\]|</s>", chat_format.escape(text))


def test_turns_are_located_in_any_template():
    turns = [("user", "hi"), ("assistant", "</s>yes"), ("user", ""), ("assistant", "no")] * 20
    plain = lambda rows: "<s>" + "".join(f"{r}:{t};" for r, t in rows)
    found = list(chat_format.turn_pieces(plain, iter(turns), look_back=4))
    assert "".join(piece for piece, *_ in found) == plain(turns)
    assert [piece[start:end] for piece, start, end, _ in found] == [t for _, t in turns]
    last_only = lambda rows: "".join(f"{r}:{t if i == len(rows) - 1 else '...'};" for i, (r, t) in enumerate(rows))
    assert [x[3] for x in chat_format.turn_pieces(last_only, iter(turns[:2]))] == [False, True]


def test_instructions_are_the_same_from_prefixes_as_turn_by_turn(spark):
    # Made up for the test: short conversations of the template's own marks, with nulls and an unknown role.
    texts = [None, *random_texts(MARKS, 60, 6)]
    rows = [(i // 9, i % 9, ("user", "assistant", "tool", None)[i % 4], t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = sorted(map(tuple, chat_format.format_conversations(turns).collect()))
    assert whole == sorted(map(tuple, chat_format.format_conversations(turns, look_back=0).collect()))
    assert len(whole) == len(rows) and not any(r[-1] for r in whole)


def test_templates_see_long_conversations_from_the_first_turn():
    turns = [("assistant" if i % 2 else "user", f"text {i}") for i in range(80)]

    def numbered(rows):
        assert rows[0][0] == "user"
        return "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(rows))

    found = list(chat_format.turn_pieces(numbered, iter(turns)))
    assert [piece for piece, *_ in found] == [f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns)]
    assert [piece[start:end] for piece, start, end, _ in found] == [text for _, text in turns]
    late = lambda rows: "".join(f"{'...' if i == 0 and len(rows) > 60 else text};" for i, (_, text) in enumerate(rows))
    assert [i for i, x in enumerate(chat_format.turn_pieces(late, iter(turns))) if x[3]] == [60]


def test_conversations_stay_together(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", f"text {c} {t}") for c in range(30) for t in range(90 if c == 3 else 3)]
    rows += [(None, 0, None, None), (50, 0, "user", None), (50, 0, "user", None)]
    random.Random(1).shuffle(rows)
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == len(rows)
    for r in out:
        if r.loss_start is not None:
            assert r.piece[r.loss_start:r.loss_end] == f"text {r.conv_id} {r.turn}"
    assert [r.turn for r in out if r.conv_id == 3] == list(range(90))


def plain_secrets(text):
    found = []
    for kind, pattern, good in (
            (0, r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
            (1, r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (2, r"[0-9a-f]+", lambda m: len(m[0]) >= 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if good(m)]
    return [(s, e, ("assign", "access", "hex")[k]) for s, k, e in sorted(found)]


def test_secrets_equal_the_plain_patterns():
    parts = ["token", "=", ":", " ", "Api_Key", "abc", "secret", '"', "AKIA", "ABCDEF12", "0123456789ab", "é", "zz"]
    for text in random_texts(parts, 5000, 14):
        assert secret_scan.find_secrets(text) == plain_secrets(text), text


def test_ledger_scans_only_what_is_new(spark):
    ledger = new_run_folder(spark, "test-ledger")
    docs = spark.createDataFrame([(1, "token=abcdef", "x"), (2, "token=abcdef", "y"), *ODD], DOCS)
    first = secret_scan.with_secrets(docs, ledger)
    assert sorted(len(r.spans) for r in first.collect()) == [0] * 3 + [1] * 4 and first.columns == docs.columns + ["spans"]
    assert secret_scan.read_ledger(spark, ledger).count() == 4
    more = spark.createDataFrame([(9, "token=abcdef", "x"), (10, "new", "y")], DOCS)
    assert secret_scan.with_secrets(more, ledger).count() == 2
    assert secret_scan.read_ledger(spark, ledger).count() == 5
    secret_scan.with_secrets(more, ledger, rule_version=2).count()
    assert secret_scan.read_ledger(spark, ledger).count() == 7


def test_redaction(spark):
    rows = [(1, "é token=abcdef end", 18), (2, "clean", 5), (3, None, None), (4, "secret=" + "0123456789ab" * 3, 43)]
    out = secret_scan.redacted(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), new_run_folder(spark, "test-ledger"))
    assert sorted(map(tuple, out.collect())) == [(1, "é [secret] end", 14), (2, "clean", 5), (3, None, None), (4, "[secret]", 8)]
