from collections import Counter

import numpy as np

from rental_close.llm import line_dedup


def without_shared_lines(rows, min_docs):
    """The same by plain dictionaries."""
    def key(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    texts = [text or "" for _, text in rows]
    docs = Counter(k for text in texts for k in {key(line) for line in text.split("\n")} if k)
    return [(doc_id, "\n".join(line for line in text.split("\n") if docs[key(line)] < min_docs),
             text.count("\n") + 1, sum(docs[key(line)] >= min_docs for line in text.split("\n")))
            for (doc_id, _), text in zip(rows, texts, strict=True)]


ROWS = ([(k, f"own line {k}\n Shared\tLINE \nkeep {k % 7}\n\nÉTÉ") for k in range(40)]
        + [(40, None), (41, ""), (42, "shared\tline"), (43, "shared\tline\n"), (44, "\n\n"), (45, "été\nÉTÉ\r")])


def test_lines_that_many_documents_share_go(spark):
    for min_docs in (3, 6, 100):
        out = line_dedup.drop_repeated_lines(spark.createDataFrame(ROWS, "doc_id int, text string"), min_docs=min_docs)
        assert sorted(map(tuple, out.collect())) == without_shared_lines(ROWS, min_docs)


def test_an_index_of_several_passes_finds_the_same_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 2)
    monkeypatch.setattr(line_dedup, "PASS_SHARDS", 1)
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(ROWS, "doc_id int, text string"), min_docs=5)
    assert sorted(map(tuple, out.collect())) == without_shared_lines(ROWS, 5)


def test_the_first_document_can_keep_its_lines(spark):
    out = line_dedup.drop_repeated_lines(spark.createDataFrame([(k, "a\nb") for k in range(12)], "doc_id long, text string"),
                                         keep_first=True)
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["a\nb"] + [""] * 11


def test_odd_and_no_documents(odd_documents, no_documents):
    out = line_dedup.drop_repeated_lines(odd_documents)
    assert out.count() == odd_documents.count() and set(out.columns) == {*odd_documents.columns, "n_dropped"}
    assert {r["n_lines"] for r in out.where("doc_id in (0, 1)").collect()} == {1}
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_perfect_hash_has_one_slot_per_key():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    table = line_dedup.PerfectHash(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000)) and (table.find(keys[4000:]) == -1).all()
