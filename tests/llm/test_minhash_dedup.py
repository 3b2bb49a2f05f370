import random
from collections import Counter

import numpy as np
import pyarrow as pa

from rental_close.llm import minhash_dedup, text
from tests_llm_data import invented_words


def shingles(value):
    words = value.lower().split()
    return Counter(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1))))


def similarity(a, b):
    return (shingles(a) & shingles(b)).total() / max((shingles(a) | shingles(b)).total(), 1)


def test_signatures_estimate_the_weighted_similarity():
    chance, words = random.Random(1), invented_words(60)
    for changed in (0.01, 0.05):
        first = chance.choices(words, k=60) * 6
        second = [w if chance.random() > changed else chance.choice(words) for w in first][:-30]
        data, offsets = text.text_bytes(pa.array([" ".join(first), " ".join(second)]))
        a, b = minhash_dedup.bag_minhash(*minhash_dedup.shingle_runs(data, offsets), 2, 4000)
        assert abs(np.mean(a == b) - similarity(" ".join(first), " ".join(second))) < 0.04


def documents():
    """Invented texts: groups of copies with some words changed, and texts of their own."""
    chance, words = random.Random(3), invented_words(2000)
    texts = []
    for _ in range(25):
        base = chance.choices(words, k=chance.randrange(40, 400))
        for _ in range(chance.randrange(1, 9)):
            rate = chance.choice((0, 0.005, 0.02, 0.06))
            texts.append(" ".join(w if chance.random() > rate else chance.choice(words) for w in base))
    return texts


def expected_classes(texts):
    first = list(range(len(texts)))

    def root(k):
        while first[k] != k:
            k = first[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if texts[a] == texts[b] or similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((root(a), root(b)))
                first[high] = low
    return {k: root(k) for k in range(len(texts))}


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    texts = documents()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = expected_classes(texts)
    for task in (2_000_000, 3000):  # the small one deals clusters into blocks
        monkeypatch.setattr(minhash_dedup, "TASK_SHINGLES", task)
        out = minhash_dedup.near_duplicates(rows).collect()
        assert {r["doc_id"]: r["class_id"] for r in out} == expected
        assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in out)


def test_one_row_stays_where_ids_are_missing_or_repeat(spark):
    """Made-up rows: copies and near copies of three texts."""
    chance, words = random.Random(4), invented_words(500)
    texts = [" ".join(chance.choices(words, k=200)) for _ in range(3)]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[0] + " more"), (None, texts[1]), (None, texts[1] + " more"),
            (3, texts[2]), (3, texts[1] + " other words")]
    out = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, out), key=str) == sorted(
        [(7, 7, True), (7, 7, False), (None, 7, False), (None, 3, False), (None, 3, False), (3, 3, True), (3, 3, True)], key=str)


def test_odd_and_no_documents(odd_documents, no_documents):
    out = sorted(map(tuple, minhash_dedup.near_duplicates(odd_documents).collect()))
    assert len(out) == odd_documents.count()
    classes = {row[0]: row[1] for row in out}
    assert classes[1] == 0 and classes[10] == 5 and classes[4] == 4  # NULL and empty; equal texts
    assert minhash_dedup.near_duplicates(no_documents).count() == 0
