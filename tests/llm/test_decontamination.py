import random

import numpy as np

from rental_close.llm import decontamination
from tests_llm_data import invented_words


def fewest_edits(item, window):
    """The usual table, whose first row is 0: the item may begin and end anywhere."""
    row = [0] * (len(window) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(window, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row), row.index(min(row))


def test_edit_distance_equals_the_full_table():
    chance = random.Random(3)
    for _ in range(2000):
        item = [chance.randrange(4) for _ in range(chance.randrange(1, 12))]
        window = [chance.randrange(4) for _ in range(chance.randrange(20))]
        found = decontamination.edit_distance_within(np.array(item), np.array(window, np.int64))
        assert found == fewest_edits(item, window)


def test_items_are_found_whole_and_edited(spark, monkeypatch):
    chance, words = random.Random(6), invented_words(300)

    def prose(count):
        return chance.choices(words, k=count)

    items = [prose(chance.choice((5, 9, 15, 40))) for _ in range(60)] + [["too", "short"], []]
    documents = []
    for k, item in enumerate(items):
        whole = prose(50) + item + prose(30)
        edited = [w for w in item if chance.random() > 0.04]
        documents += [(2 * k, " ".join(whole).upper() + "."), (2 * k + 1, ", ".join(prose(20) + edited))]
    clean = [(1000 + k, " ".join(prose(200))) for k in range(100)]
    table = spark.createDataFrame(documents + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(None, None)],
                                      "item_id long, text string")
    for passes in (20_000, 25):
        monkeypatch.setattr(decontamination, "PASS_ITEMS", passes)
        out = decontamination.benchmark_leaks(table, benchmark).collect()
        found = {(r["doc_id"], r["item_id"]): r["edits"] for r in out}
        assert all(found.get((2 * k, k)) == 0 for k in range(60))
        assert sum((2 * k + 1, k) in found for k in range(60) if len(items[k]) >= 15) >= 0.9 * sum(
            len(item) >= 15 for item in items)
        assert not any(doc_id >= 1000 for doc_id, _ in found) and len(out) == len(found)


def test_items_with_all_allowed_edits_are_found(spark):
    chance, words = random.Random(8), invented_words(300)
    items = [chance.choices(words, k=5 + k % 56) for k in range(224)]
    documents = []
    for k, item in enumerate(items):
        edits = len(item) // 5
        even = [int((j + 0.5) * len(item) / edits) for j in range(edits)]
        for places in (even, chance.sample(range(len(item)), edits)):
            edited = [w if j not in places else chance.choice(("", "new" + w, w + " new")) for j, w in enumerate(item)]
            documents.append((k, " ".join(chance.choices(words, k=31) + edited + chance.choices(words, k=20))))
    table = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_leaks(table, benchmark).where("doc_id = item_id").groupBy("doc_id").count()
    assert {r["doc_id"]: r["count"] for r in found.collect()} == dict.fromkeys(range(len(items)), 2)


def test_short_items_are_found_as_they_are(spark):
    table = spark.createDataFrame([(1, "What is the boiling point of lead?"), (2, "The boiling points, of lead")],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(1, "boiling point of lead"), (2, "Lead!"), (3, "point lead")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(table, items).collect()}
    assert found == {(1, 1), (1, 2), (2, 2)}


def test_odd_and_no_documents(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "word " * 20), (2, None)], "item_id int, text string")
    out = decontamination.benchmark_leaks(odd_documents, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in out] == [(8, 1, 0)]
    assert decontamination.benchmark_leaks(no_documents, benchmark).count() == 0
    assert decontamination.benchmark_leaks(odd_documents, benchmark.where("false")).count() == 0
