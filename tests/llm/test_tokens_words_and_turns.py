"""Sentence pieces, spelling variants and the conversation trie against the library or brute force, on invented rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import conversation_trie as trie
from ledgerloom.llm import sentence_pieces, spelling


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=sentence_pieces.default_model())


TEXTS = st.one_of(st.text(max_size=60), st.text("ab ▁\n", max_size=80), st.text("é中🏽<x0A> s/", max_size=30),
                  st.lists(st.sampled_from(["the", " The", "ing", "  ", "\t", "ää", "▁", "0", "ſ", " " * 17]), max_size=20).map("".join))


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_pieces_equal_the_library(library, texts):
    pieces = sentence_pieces.pieces(sentence_pieces.default_model())
    for text, ids in zip(texts, pieces.encode(texts)):
        assert ids.tolist() == library.encode(text) + [library.eos_id()]
        assert pieces.decode(ids) == library.decode(ids.tolist())


def test_long_runs_and_texts_in_parts(library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "PART", 50)
    pieces = sentence_pieces.Pieces(sentence_pieces.default_model())
    texts = ["a" * 20_000, " " * 5_000 + "x", "word " * 3_000, "".join(random.Random(1).choices("abcdefgh", k=5_000))]
    texts += [f"{' ' * n}{end}" for n in range(40) for end in ("", "b", "①")]
    monkeypatch.setattr(sentence_pieces, "MOST_REMEMBERED", 1_000)
    assert [i.tolist() for i in pieces.encode(texts)] == [library.encode(t) + [library.eos_id()] for t in texts]


def test_bytes_that_form_no_character(library):
    pieces = sentence_pieces.pieces(sentence_pieces.default_model())
    ids = [library.piece_to_id(p) for p in ("<0xE4>", "<0xB8>", "a", "<0xFF>", "<0xC3>", "<0xA9>", "</s>", "▁b")]
    assert pieces.decode(pieces.encode([""])[0][:0].astype(int)) == ""
    import numpy as np
    assert pieces.decode(np.array(ids)) == library.decode(ids)


def test_encoded_table_with_odd_rows(spark, library):
    rows = [(1, None), (2, ""), (3, " two  words "), (3, "É")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS ids", "1 AS DECODED")
    model = sentence_pieces.default_model()
    found = sentence_pieces.decode(sentence_pieces.encode(docs, model), model)
    assert sorted((r.doc_id, r.ids, r.decoded) for r in found.collect()) == sorted(
        (i, library.encode(t or "") + [library.eos_id()], t or "") for i, t in rows)
    assert sentence_pieces.encode(docs.limit(0), model).collect() == []


def test_registered_columns_of_encoded_documents(spark, library, scratch):
    spark.createDataFrame([(7, "Hello there")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    (row,) = sentence_pieces.encoded_documents(spark, scratch).collect()
    ids = library.encode("Hello there") + [library.eos_id()]
    assert tuple(row) == (7, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(b"Hello there").hexdigest())


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=50), st.lists(st.sampled_from(["İ", "ß.", "É,", "a.", " ", "word,", "<|", "ı", "..", "\u00a0"]), max_size=12).map("".join)))
def test_ids_for_packing_equal_the_tokenizer(text):
    """Upper-case Turkish words before a comma once differed."""
    from ledgerloom.llm import packing

    words = packing.word_ids(packing.default_tokenizer())
    ids = [*words.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert words.text(text) == b"".join(i.to_bytes(4, "little") for i in ids)


# ---------------------------------------------------------------- spelling

def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = len(os.path.commonprefix([a, b]))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def variants(n: dict[str, int]) -> dict[str, tuple]:
    around = {w: [u for u in n if near(w, u)] for w in n}
    best = {w: min(us, key=lambda u: (-n[u], u), default=None) for w, us in around.items()}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}
    root = {}
    for w in n:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (form[w], root[w], n[w], len(around[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters, lengths, block", [("ab", (5, 6, 7, 8, 9), 1024), ("ab", (7, 8), 16), ("aéz", (1, 2, 3, 4), 1024),
                                                     ("abcdefgh", (7, 8, 20, 33), 64)])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, letters, lengths, block):
    """Few letters make large groups of alike words; small blocks split those groups."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(len(letters) + block)
    n = {}
    for _ in range(250):
        word = "".join(rng.choices(letters, k=rng.choice(lengths)))
        at = rng.randrange(len(word))
        for w in (word, word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]):
            n[w] = rng.choice([2, 3, 30, 400, 5_000])
    found = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == variants(n)


def test_words_are_counted_over_whole_texts(spark):
    long_word = "x" * 30_000
    texts = [None, "", "Variant VARIANT1variant É", "ÉCLAIRS éclairs short", "ÉCLAIRS", f"{long_word} {'a ' * 9_000}{long_word}", "oncewritten"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("variant", 3), ("Éclairs", 2), (long_word, 2)}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).collect() == []


# ---------------------------------------------------------------- conversations

def nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    ends = {node: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)) for node, m in members.items()}
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
                   sha256(ends[node].encode()).hexdigest()) for node, m in members.items())


@pytest.mark.parametrize("stretch", [2, 64])
def test_trie_equals_brute_force(spark, monkeypatch, stretch):
    """Short stretches send even these conversations through several levels of cuts."""
    monkeypatch.setattr(trie, "STRETCH", stretch)
    monkeypatch.setattr(trie, "JOINED", 3)
    rng = random.Random(4)
    turns = [("user", "é"), ("user", "yes"), ("useryes", ""), ("", "")]  # invented turns; some read alike when joined
    made = {c: rng.choices(turns[: rng.randint(1, 4)], k=rng.randint(1, 7)) for c in range(60)}
    made |= {100 + c: made[3] for c in range(20)} | {200: turns * 9, 201: turns * 9 + turns[:1]}
    rows = [(c, i if i else None, role or None, text or None) for c, ts in made.items() for i, (role, text) in enumerate(ts)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "'x' AS prefix")
    ids = spark.createDataFrame([(c,) for c in (*made, 900, 901, 901, None)], "conv_id long")
    found = trie.conversation_trie(trie.numbered_turns(table), ids)
    assert sorted(tuple(r) for r in found.collect()) == nodes(made | {900: [], 901: []})


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.conversation_trie(trie.numbered_turns(none)).collect() == []
    only_ids = trie.conversation_trie(trie.numbered_turns(none), spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only_ids] == [(5, 0, None, 1, 0, 1, 0)]
