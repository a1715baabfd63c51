"""Similar documents, whitening, conversation repair and leaks against plain Python. All rows are made up for these tests."""

import hashlib
import heapq
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermig.llm import conversations, decontaminate, language_id, minhash, token_files, whitening

WORDS = [f"w{i}" for i in range(400)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(sets, percent=85):
    """The smallest id that each id reaches, comparing all pairs."""
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def near_texts():
    rng = random.Random(4)
    texts = [None, "", " \t", "one", "ONE", "one two", "one two three", "x" * 40_000]
    for _ in range(6):
        base = rng.choices(WORDS, k=120)
        for changed in (0, 0, 1, 2, 3, 5, 9, 20):
            copy = list(base)
            for at in rng.sample(range(120), changed):
                copy[at] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("piece", [1000, 5])
def test_similar_documents_match_all_pairs(spark, near_texts, monkeypatch, piece):
    monkeypatch.setattr(minhash, "PIECE_SETS", piece)  # 5: each group is compared in several pieces
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(near_texts)], "doc_id long, text string, same string")
    found = {r["doc_id"]: r for r in minhash.find_similar(docs).collect()}
    sets = {i: shingles(t) for i, t in enumerate(near_texts)}
    assert {i: r["component_id"] for i, r in found.items()} == components(sets)
    assert all(found[i]["n_shingles"] == len(sets[i]) and found[i]["kept"] == (found[i]["component_id"] == i) for i in sets)
    assert minhash.find_similar(docs.limit(0)).count() == 0


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        items = rng.integers(0, 2**63, 130, dtype=np.uint64)
        one, other = minhash.signatures([np.sort(items[:115]), np.sort(items[15:])])
        errors.append((one == other).mean() - 100 / 130)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < (100 * 30 / 130**2 / minhash.REGISTERS) ** 0.5


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).round(3).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + vectors[:2] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in vectors + vectors[:2]])
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    found = whitening.whiten(table, components=4).collect()
    got = np.zeros((len(x), 4))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(x) and r["identity_error"] < 1e-9
        assert r["deviation"] == ((len(x) * x[r["vec_id"]] - x.sum(0)) ** 2).sum()
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert len(found) == 4 * len(x) and np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 0")).count() == 0  # one vector has no variance


def test_flat_directions_give_no_component():
    values, axes = whitening.eigen(np.diag([4.0, 0.0, 9.0]))
    assert np.allclose(values, [9, 4]) and axes.shape == (3, 2)


def cheapest(letters):
    """Least cost and first audit by a search over all repairs."""
    heap, seen = [(0, "", 0, conversations.START)], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if state is None:
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        follows = conversations.FOLLOWS[state]
        heapq.heappush(heap, (cost + 2, audit + "I", at, follows))
        if at == len(letters):
            if state in (conversations.START, conversations.ASSISTANT):
                heapq.heappush(heap, (cost, audit, at + 1, None))
            continue
        letter = letters[at]
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
        if letter.isalpha():
            extra = int(letter.isupper())
            keep = conversations.KEEPS[state].get(letter.lower())
            heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, follows))
            if keep is not None:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, keep))


def test_cheapest_edits_match_a_full_search():
    rng = random.Random(5)
    for length in (1, 2, 3, 5, 9, 16, 17, 40):
        for _ in range(60):
            letters = "".join(rng.choices("suaxSUAX15uauaua", k=length))
            assert conversations.cheapest_edits(letters) == cheapest(letters)


def test_conversations_are_repaired(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 1)  # conversations are brought together from pieces of two turns
    # Chat turns made up for this test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi"),
            (2, None, None, None), (3, 5, "assistant", "Well."), (3, 7, "tool", "So!"), (None, 1, "user", "Any\nlines?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.conversation_report(table).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (1, 0, 1, 1, 1, 4, "KKDK", sha("system:Be brief.", "user:Hello?", "assistant:Hi")),
        2: (0, 1, 0, 0, 0, 3, "D", sha()),
        3: (1, 0, 0, 0, 1, 4, "RR", sha("user:Well.", "assistant:So!")),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Any\nlines?", "assistant:"))}
    repaired = conversations.repair_conversations(table).where("conv_id = 1").orderBy("place").select("turn", "role").collect()
    assert [tuple(r) for r in repaired] == [(0, "system"), (1, "user"), (3, "assistant")]
    assert conversations.conversation_report(table.limit(0)).count() == 0


def test_a_sentence_of_many_items_makes_no_pairs(spark):
    common = "the quick brown fox jumps over the lazy dog near the river bank"
    docs = spark.createDataFrame([(i, f"{common} {chr(97 + i % 26)} end") for i in range(200)], "doc_id long, text string")
    own = [" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + j)}" for j in range(20)) for i in range(90)]
    items = spark.createDataFrame([(i, f"{common} {o}") for i, o in enumerate(own)], "item_id long, text string")
    held = spark.createDataFrame([(1000, f"before {common} {own[7]} after")], "doc_id long, text string")
    found = decontaminate.find_leaks(docs.unionByName(held), items).collect()
    assert [(r["id"], r["item"]) for r in found] == [(1000, 7)]


def test_texts_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "An English text", None), (2, "123", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language_id.keep_identified(docs).collect()] == [1]


def test_files_follow_their_numbers(spark):
    names = [(f"file:/t/part-{n:05d}-6a1e.txt",) for n in (99_999, 100_000, 7)]
    numbers = spark.createDataFrame(names, "path string").select(token_files.file_number(F.col("path")).alias("n"))
    assert [r["n"] for r in numbers.collect()] == [99_999, 100_000, 7]


def test_batch_size_may_carry_a_unit(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "16m")
    try:
        docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
        assert minhash.find_similar(docs).count() == 1
    finally:
        spark.conf.set(name, before)
