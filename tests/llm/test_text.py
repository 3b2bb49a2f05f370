import re

import numpy as np
import pyarrow as pa

from rental_close.llm import text


def words_of(value):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_word_hashes_tell_words_apart_and_texts_too():
    texts = ["One two ONE", None, "", "two", "one", "...", "élan Élan one2", "end"]
    data, offsets = text.text_bytes(pa.array(texts))
    hashes, ends = text.word_hashes(data, offsets)
    expected = [words_of(t) for t in texts]
    assert list(np.diff(ends)) == list(map(len, expected))
    names = {}
    for word, value in zip([w for own in expected for w in own], hashes.tolist(), strict=True):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_words_are_hashed_alike_in_any_slice(monkeypatch):
    values = ["a bcd " * 50, "x" * 300, "a bcd"]
    data, offsets = text.text_bytes(pa.array(values))
    whole, _ = text.word_hashes(data, offsets)
    monkeypatch.setattr(text, "SLICE_BYTES", 16)
    assert (text.word_hashes(data, offsets)[0] == whole).all()


def test_sliced_columns_keep_their_texts():
    column = pa.array(["aa", None, "bb", "cc dd"]).slice(1)
    data, offsets = text.text_bytes(column)
    assert data.tobytes() == b"bbcc dd" and list(offsets) == [0, 0, 2, 7]


def test_shingles_of_short_texts_cover_all_their_words():
    data, offsets = text.text_bytes(pa.array(["a b c d e f", "a b", "", "a b c d e", "a b c"]))
    shingles, ends = text.shingle_hashes(*text.word_hashes(data, offsets))
    assert list(np.diff(ends)) == [2, 1, 0, 1, 1]
    assert shingles[0] == shingles[3] and len(set(shingles.tolist())) == 4
