"""Text operators against brute-force versions, on small made-up documents with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import line_templates, mixing, ngram_join, packing, quality, repeated_spans, sharding
from ledgerloom.session import checkpoint

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: random ones, near and exact copies, a shared passage, and nulls."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    out = []
    for i in range(30):
        text = sentence(rng, rng.randint(30, 120))
        out.append((i, text, "en", f"src{i % 3}", 1))
        if i % 3 == 0:
            words = text.split()
            words[rng.randrange(len(words))] = "Other"
            out.append((100 + i, " ".join(words), "en", "src0", 1))
        if i % 7 == 0:
            out.append((200 + i, f"{sentence(rng, 9)}\n{passage}\nEnd number {i}", "fr", None, 1))
    out += [(300, None, None, None, None), (301, "", "en", "src1", 0), (302, " \n\t", "xx", "src1", 3), (303, "one two", "en", "src2", 7),
            (304, "One  TWO", "en", "src2", 8), (305, "é " * 3000, "fr", "src2", 9), (0, out[0][1], "en", "src0", 1), (None, "no id here", "en", "src0", 1)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns named like those that operators add."""
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return df.selectExpr("*", "1 AS size", "'x' AS slot", "2 AS SHARD", "3 AS n_words", "4 AS kept_text")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_sets_with_too_little_in_common_are_never_compared(spark):
    """Two families of alike sets, one member of each sharing a single n-gram with the other, where six are needed."""
    families = {set_id: range(10 * (set_id // 5), 10 * (set_id // 5) + 6) for set_id in range(10)}
    shared = [(s, g) for s, grams in families.items() for g in grams] + [(0, 99), (5, 99)]
    sets = spark.createDataFrame([(s, s, 100) for s in families], "doc_id long, set_id long, n_shingles long")
    blocks, pairs = ngram_join.block_pairs(sets, checkpoint(spark.createDataFrame(shared, "set_id long, gram long")))
    assert blocks.select("block").distinct().count() == 2
    assert pairs.where("a <> b").isEmpty()


def test_ngrams_of_texts_that_only_resemble_each_other_are_not_sent(spark, monkeypatch):
    """Pairs of invented texts with half of their words in common, which is too little to link them."""
    def compare(tables):
        raise AssertionError("n-grams were compared")

    monkeypatch.setattr(ngram_join, "overlap_parts", compare)
    rng = random.Random(5)
    rows = []
    for i in range(0, 6, 2):
        common = sentence(rng, 60)
        rows += [(i, f"{common} {sentence(rng, 60)}"), (i + 1, f"{common} {sentence(rng, 60)}")]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(i, i) for i in range(6)]


@pytest.mark.parametrize("within", [True, False])
def test_sketches_miss_no_similar_set(within):
    """Variants of random sets, of sizes for which bitmaps are equally long or one is twice as long."""
    rng = np.random.default_rng(4)
    for size in (1, 3, 15, 17, 60, 130, 510, 1030):
        base = rng.integers(0, 2**64, size, dtype=np.uint64)
        sets = [np.unique(np.r_[base[int(cut * size):], rng.integers(0, 2**64, int(more * size), dtype=np.uint64)])
                for cut in (0, 0.05, 0.12, 0.24, 0.5) for more in (0, 0.1, 0.3, 1)]
        at = np.r_[0, np.cumsum([len(s) for s in sets])]
        words, begins = ngram_join.sketches(np.concatenate(sets), at)
        bitmaps = [words[a:b] for a, b in zip(begins[:-1], begins[1:])]
        block = np.arange(len(sets)) % 2
        found = ngram_join.may_be_similar(np.diff(at), block, bitmaps, within)
        for i, a in enumerate(sets):
            others = [b for j, b in enumerate(sets) if (i != j if within else block[i] != block[j])]
            if any(100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)) for b in others):
                assert found[i]
        if size > 500:
            assert not found[-1]


def test_near_duplicates(docs, rows):
    got = {r["doc_id"]: r for r in ngram_join.near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {i: got[i]["component_id"] for i in sets} == label
    assert {i: got[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    kept = [r["doc_id"] for r in ngram_join.one_of_each(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(set(label.values())) and None in kept


def test_one_of_each_with_shared_and_missing_ids(spark):
    # Invented texts: two unrelated ones under one id, and near copies without ids.
    rng = random.Random(8)
    a, b, c = (sentence(rng, 80) for _ in range(3))
    rows = [(1, a), (1, b), (2, a + " end"), (None, c), (None, c + " end"), (None, b)]
    got = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {(r["doc_id"], r["text"]) for r in got}
    assert len(got) == 3 and {(1, a), (1, b)} < kept and kept - {(1, a), (1, b)} <= {(None, c), (None, c + " end")}


def test_repeated_spans(docs, rows):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = {}
    for _, b in texts:
        for i in range(len(b) - 199):
            count[b[i : i + 200]] = count.get(b[i : i + 200], 0) + 1
    expected = []
    for i, b in texts:
        covered = bytearray(len(b))
        for k in range(len(b) - 199):
            if count[b[k : k + 200]] > 1:
                covered[k : k + 200] = b"\1" * 200
        expected.append((i, len(b), sum(covered), bytes(x for x, c in zip(b, covered) if not c)))
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeated_spans.without_repeated_spans(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_quality_counts(docs, rows):
    measured = quality.judge(quality.measure(docs)).collect()
    assert len(measured) == len(rows)
    for r in measured:
        words = WORD.findall(r["text"] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = {w for w in windows if windows.count(w) > 1} if len(words) < 400 else set(windows)
        inside = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 8)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(inside))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_quality_words(spark):
    # Invented texts: prose with common words, and long word lists without them, with and without a language.
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(("the", "of", "and", "to", "in")) if i % 4 == 0 else sentence(rng, 1) for i in range(400))
    rows = [(i, prose(), "en" if i % 5 else None) for i in range(40)]
    rows += [(100 + i, sentence(rng, 400), "en" if i else None) for i in range(3)] + [(200 + i, sentence(rng, 400), "xx") for i in range(3)]
    kept = {r["doc_id"] for r in quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept == {*range(40), 200, 201, 202}


def test_shards(spark, docs, rows, scratch):
    sharding.write_shards(docs, f"{scratch}/shards", 5, bucket_bytes=2000)
    got = sharding.read_shards(spark, f"{scratch}/shards").collect()
    assert sorted((r["doc_id"], r["text"]) for r in got if r["doc_id"] is not None and r["text"]) == sorted(
        (i, t) for i, t, *_ in rows if i is not None and t)
    for shard in range(5):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    moves = spark.range(5000).select(sharding.shard_of("id", 5).alias("a"), sharding.shard_of("id", 6).alias("b")).where("a <> b").collect()
    assert {m["b"] for m in moves} == {5} and 600 < len(moves) < 1100


def test_mix(docs, rows):
    got = mixing.schedule(docs).collect()
    assert len(got) == len(rows) and sum(r["source_size"] == 0 for r in got) == 0
    targets = {r["source"]: (r["target"], r["source_size"]) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        own = [r for r in got if r["source"] == source]
        assert target <= 2 * size and abs(sum(r["size"] * r["copies"] for r in own) - target) <= max(r["size"] for r in own)
        assert max(r["copies"] for r in own) <= 2


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed_documents(docs, path, 64).collect()
    expected = sorted(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for _, t, *_ in rows)
    texts, packs = {}, {}
    for p in pieces:
        ids = [int.from_bytes(p["ids"][i : i + 4], "little") for i in range(0, len(p["ids"]), 4)]
        assert len(ids) == p["length"]
        packs.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        if p["doc_id"] != 0:
            texts.setdefault(p["doc_id"], {})[p["start"]] = ids
    for places in packs.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    whole = [tuple(x for _, ids in sorted(t.items()) for x in ids) for t in texts.values()]
    assert all(w in expected for w in whole) and len(whole) == len({r[0] for r in rows}) - 1


def test_recurring_lines(spark):
    # Invented lines: one template with a changing number and one with a changing name.
    rows = [(i, f"own text {chr(97 + i)} {'xyz'[i % 3]} stays here\nPage {i} of 90\nposted in the evening by user {chr(97 + i) * 3} of the club here") for i in range(9)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame([*rows, (50, None), (51, "")], "doc_id long, text string")).collect()
    kept = {r["doc_id"]: r["kept_text"] for r in got}
    assert kept[0] == rows[0][1] and kept[50] is None and kept[51] == ""
    assert all(kept[i] == rows[i][1].split("\n")[0] for i in range(1, 9))


def test_several_templates_in_a_leaf(spark):
    # Invented lines: two templates with equal length and leading words, and titles that share little else.
    name = lambda i: "".join("abcdefghij"[int(c)] for c in str(100 + i))
    lines = [f"posted in the evening by user {name(i)} of the club here" for i in range(20)]
    lines += [f"posted in the archive under topic {name(i)} for all our readers" for i in range(15)]
    lines += [f"How to make a {name(i)}" for i in range(9)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if not r["n_dropped"]} == {0, 20, *range(35, 44)}


def test_lines_of_numbers_and_dates_are_data(spark):
    # Invented documents: dates and numbers of their own, a number that many share, and a notice in which only a number changes.
    months = ("March", "April", "May")
    data = [f"{i} {7 * i} {100 + i}\n{1 + i} {months[i % 3]} {2001 + i}\n13\n{i}" for i in range(12)]
    rows = [(i, f"{text}\nPage {i} of the annual report\nAll rights reserved") for i, text in enumerate(data)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == {0: rows[0][1], **{i: data[i] for i in range(1, 12)}}


def test_recurring_lines_by_brute_force(spark):
    # Invented lines of four words, which must agree in all fixed words; numbers vary.
    rng = random.Random(6)
    pick = lambda: " ".join([rng.choice("ab"), rng.choice("cd"), rng.choice("ef"), rng.choice(["g", "h", str(rng.randrange(50))])])
    rows = [(i, "\n".join(pick() for _ in range(3))) for i in range(60)]
    mask = lambda line: re.sub("[0-9]+", "<*>", line)
    having = {}
    for i, text in rows:
        for line in text.split("\n"):
            having.setdefault(mask(line), set()).add(i)
    expected = {i: "\n".join(x for x in text.split("\n") if len(having[mask(x)]) < 5 or min(having[mask(x)]) == i) for i, text in rows}
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert expected != dict(rows)
    assert {r["doc_id"]: r["kept_text"] for r in got} == expected


def test_shards_of_an_empty_table(spark, scratch):
    # Through the query's own function, which reads and writes files.
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    got = sharding.sharded_documents(spark, f"{scratch}/none")
    assert got.collect() == [] and {"doc_id", "size", "shard", "slot", "grown_shard"} <= set(got.columns)


@pytest.mark.parametrize("operator", [
    ngram_join.near_duplicates, repeated_spans.without_repeated_spans, mixing.schedule, line_templates.drop_recurring_lines,
    quality.good_documents, lambda d: packing.packed_documents(d, packing.default_tokenizer())])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_copies_alone_share_no_ngrams(spark):
    # Texts made up for the test.
    alone = " ".join(f"alone{i}" for i in range(40))
    first, second = (" ".join([*(f"both{i}" for i in range(40)), end]) for end in ("one", "two"))
    docs = spark.createDataFrame([(1, alone), (2, alone), (3, first), (4, second), (5, None)], "doc_id long, text string")
    frequent = ngram_join.frequent_ngrams(docs.select("text"))
    described = ngram_join.sets_with_prefixes(docs, frequent)
    ids = {r["doc_id"]: r["set_id"] for r in described.collect()}
    for known in (frequent, np.sort(np.array(described.where("doc_id = 3").first()["prefix"], np.int64).view(np.uint64))):
        shared = ngram_join.shared_ngrams(described, known)
        assert {r["set_id"] for r in shared.collect()} == {ids[3], ids[4]}
        assert shared.count() == shared.distinct().count()
