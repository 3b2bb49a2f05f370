import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rental_close.llm import packing
from tests_llm_data import invented_words


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(rows, texts, tokenizer_file, size):
    """Every id lies in one piece, and sequences are filled from 0 on without gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert len(ids) == row["length"] > 0
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        documents[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= size and total & (total - 1) == 0
    assert documents.keys() == texts.keys()
    for doc_id, pieces in documents.items():
        ids = [i for _, own, _ in sorted(pieces) for i in own]
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert {total for _, _, total in pieces} == {len(ids)}
        assert [start for start, _, _ in sorted(pieces)] == np.cumsum([0, *[len(own) for _, own, _ in sorted(pieces)]])[:-1].tolist()
    return sequences


def test_every_token_is_packed_once(spark, tokenizer_file, monkeypatch):
    """Invented texts of all lengths, some longer than a sequence."""
    chance, words = random.Random(2), invented_words(400)
    texts = {k: chance.choice((" ", "\n", "\t ", "'s, ")).join(chance.choices(words, k=chance.choice((0, 1, 30, 300))))
             for k in range(1200)}
    texts |= {5000: None, 5001: "Ünï   ÇÁ Σ\x1c\x85don't 12 \U0001F600"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, joined in ((2048, 256), (64, 2)):
        monkeypatch.setattr(packing, "JOINED_TASKS", joined)
        rows = packing.pack_documents(table.repartition(5), tokenizer_file, 1, size).collect()
        sequences = check_packing(rows, texts, tokenizer_file, size)
        assert sum(sum(n for _, n in pieces) < size for pieces in sequences.values()) <= 11 * 3


def test_documents_that_fit_stay_whole():
    windows = packing.OpenWindows(8, 2)
    pieces = [packing.Piece(k, 0, n, bytes(4 * n)) for k, n in enumerate((5, 6, 2, 3, 7, 4))]
    full = [[(p.doc_id, len(p.ids) // 4) for p in window] for piece in pieces for window in windows.place(piece)]
    assert full == [[(1, 6), (2, 2)], [(0, 5), (3, 3)]]
    assert [(p.doc_id, p.start) for p in windows.left()] == [(4, 0), (5, 0)]
    assert [[(p.doc_id, p.start) for p in window] for window in windows.place(packing.Piece(6, 0, 5, bytes(20)))] == [
        [(4, 0), (6, 0)], [(5, 0), (6, 1)]]


def test_odd_and_no_documents(odd_documents, no_documents, tokenizer_file):
    rows = packing.pack_documents(odd_documents, tokenizer_file, 1).collect()
    assert {row["doc_id"] for row in rows} == {row["doc_id"] for row in odd_documents.collect()}
    assert sum(row["doc_tokens"] for row in rows if row["start"] == 0 and row["doc_id"] in (0, 1)) == 2
    assert packing.pack_documents(no_documents, tokenizer_file, 1).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(no_documents, tokenizer_file, 1, size=1000)
