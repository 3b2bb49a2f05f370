import hashlib
import random

from rental_close.llm import repetitions
from tests_llm_data import invented_words


def every_run(words):
    """All runs by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                length = k - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = k + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_texts():
    """Invented texts of few different words, with repetitions of all lengths put into them."""
    chance, words = random.Random(4), invented_words(500)
    texts = []
    for k in range(400):
        own = words[:chance.choice((2, 3, 20, 500))]
        text = []
        for _ in range(chance.randrange(1, 5)):
            text += chance.choices(own, k=chance.randrange(60))
            period = chance.choices(own, k=chance.choice((1, 2, 5, 8, 9, 12, 13, 18, 19, 40, 61, 150)))
            length = int(len(period) * chance.uniform(2.5, 6))
            text += (period * 7)[:length]
        texts.append(chance.choice((" ", "\n", " \t ")).join(text))
    return texts


def test_runs_equal_those_of_a_full_comparison(spark):
    texts = repeating_texts()
    out = repetitions.collapse_repetitions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    total = 0
    for row in out.collect():
        words = texts[row["doc_id"]].split()
        runs = every_run(words)
        assert [tuple(run) for run in row["runs"]] == runs, row["doc_id"]
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in again)
        total += len(runs)
    assert total > 400


def test_a_very_long_text_is_searched_whole(spark):
    """Made up: several million characters with one run of a long period near the end."""
    chance, words = random.Random(5), invented_words(3000)
    text = chance.choices(words, k=600_000)
    period = chance.choices(words, k=20_011)
    text[500_000:560_033] = period * 3
    out = repetitions.collapse_repetitions(spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")).first()
    (run,) = out["runs"]
    assert (run["period"], len(out["collapsed"].split())) == (20_011, 600_000 - run["length"] + 20_011)
    assert run["start"] <= 500_000 and run["length"] >= 60_033


def test_summary_names_the_run_repeated_most(spark):
    rows = [(1, "x " * 30 + "a b " * 20), (2, "a b " * 15 + "c d " * 15), (3, "no run"), (4, None)]
    out = repetitions.summarize_repetitions(repetitions.collapse_repetitions(
        spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    found = {row["doc_id"]: tuple(row)[1:6] for row in out}
    assert found == {1: (2, 0, 30, 1, 30000), 2: (2, 0, 30, 2, 15000), 3: (0, None, None, None, None),
                     4: (0, None, None, None, None)}
    digests = {row["doc_id"]: (row["runs_sha256"], row["collapsed_sha256"]) for row in out}
    assert digests[2] == tuple(hashlib.sha256(text).hexdigest() for text in (b"0,30,2\n30,30,2\n", b"a b c d"))
    assert digests[4] == (hashlib.sha256(b"").hexdigest(),) * 2


def test_odd_and_no_documents(odd_documents, no_documents):
    out = repetitions.collapse_repetitions(odd_documents.withColumnRenamed("kept", "runs"))
    assert out.count() == odd_documents.count() and set(out.columns) == {
        "doc_id", "text", "runs", "n_lines", "quality", "collapsed"}
    assert {row["doc_id"]: row["collapsed"] for row in out.collect()}[8] == "word"
    assert repetitions.collapse_repetitions(no_documents).count() == 0
