import random

from rental_close.llm import byte_bpe, token_counts

SIGNS = "ab  \n\n'st12.,é\U0001F600 "


def test_counts_after_edits_equal_a_new_count(rank_file, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 6)
    coder = byte_bpe.Codec(byte_bpe.read_ranks(rank_file))
    chance = random.Random(2)

    def text(most):
        return "".join(chance.choice(SIGNS) for _ in range(chance.randrange(most)))

    for _ in range(1500):
        value = text(60)
        pieces = byte_bpe.split(value)
        tree = token_counts.CountTree(coder, value, *token_counts.leaves(pieces, coder.encode_pieces(pieces)))
        for _ in range(4):
            start, new = chance.randrange(len(value) + 3), text(chance.choice((4, 70)))
            stop = start + chance.randrange(9)
            value = value[:start] + new + value[stop:]
            tree.edit(start, stop, new)
            tokens = sum(map(len, coder.encode([value])[0])) // 4
            assert "".join(tree.parts) == value and tree.sums[1] == (len(value), tokens)


def test_edits_of_a_table(spark, rank_file):
    long = "An invented sentence of some length. " * 400
    rows = [(1, long, [(5, 9, "new"), (100, 100, " more")]), (2, None, [(0, 0, "text")]), (3, "same", None),
            (4, "gone", [(0, 99, None)]), (5, "", []), (3, "same", [None])]
    documents = spark.createDataFrame(rows, "doc_id int, text string, edits array<struct<start:int,stop:int,text:string>>")
    counted = token_counts.count_tokens(documents, rank_file)
    out = sorted(token_counts.apply_edits(counted, rank_file).collect())
    coder = byte_bpe.Codec(byte_bpe.read_ranks(rank_file))
    assert [r["text"] for r in out][1:] == ["text", "same", "same", "", ""]
    for row in out:
        assert row["n_tokens"] == sum(map(len, coder.encode([row["text"]])[0])) // 4 == sum(row["leaf_tokens"])
    assert 0 < out[0]["encoded_chars"] < 3000


def test_odd_and_no_documents(odd_documents, no_documents, rank_file):
    counted = token_counts.count_tokens(odd_documents, rank_file)
    assert counted.count() == odd_documents.count()
    assert {r["n_tokens"] for r in counted.where("coalesce(text, '') = ''").collect()} == {0}
    assert token_counts.count_tokens(no_documents, rank_file).count() == 0
