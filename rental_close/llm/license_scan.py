"""Licence mentions in files, found by the positions of their rarest words.

Every licence phrase or notice is a template of words. Of its key phrase, the two words that
the fewest files have are looked up in a file; where both stand at the distance that the
template asks for, the template may begin, and its key phrase is verified word by word.
Built-in functions do everything. The texts are read once and never shuffled: what the scan
needs later, the words of files that have a licence word, is written out on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_close.llm.storage import stored

#: Runs of ASCII letters and digits and of characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Words that most texts have; they are never looked up, only verified.
COMMON_WORDS = set("a an and any by can for free in into is it of or the this to under use with without you".split())

#: Phrases whose every mention counts, by label.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Opening words of notices and names of further licences: label, template, its key phrase.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification",
     "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "distribute this software for any purpose"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms",
     "is free software you can redistribute it"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("bsl", "boost software license", "boost software license"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
]
#: Share of a notice's words that must stand in their places.
MIN_SHARE = 0.8


def word_list(text: Column) -> Column:
    """The words of a text in lower case; capitals beyond A-Z don't occur in the templates."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licences that each file mentions.

    Returns per row of ``documents``: its id; ``n_words``; ``n_base`` (places of ``PHRASES``);
    ``first_word`` and ``last_word`` (the first and last word at which one begins, from 0; NULL
    without any); ``base_labels`` and ``labels`` (of the phrases, and of phrases and notices;
    distinct, sorted, joined by commas); ``score`` (1 for a phrase, else the largest share of a
    notice's words found in place, 0 without a notice). A NULL text counts as an empty one.
    Repeated rows give equal results; other columns are ignored.
    """
    templates = [(label, phrase.split(), phrase.split()) for label, phrase in PHRASES.items()]
    templates += [(label, text.split(), key.split()) for label, text, key in NOTICES]
    every = sorted({word for _, words, _ in templates for word in words} - COMMON_WORDS)
    words = F.col("words")
    files = documents.select(F.col(id_col), word_list(F.col(text_col)).alias("words"))
    files = files.select(id_col, "words", F.size("words").cast("bigint").alias("n_words"),
                         F.array_intersect("words", F.array(*map(F.lit, every))).alias("known"))
    files = stored(files.withColumn("words", F.when(F.size("known") > 0, words)), "licence-words")

    # A row per template word at most: in how many files it occurs.
    frequency = {row["word"]: row["count"] for row in
                 files.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    # The words looked up are those of the key phrase, so a notice with other words changed is found.
    rare = []
    for _, text, key in templates:
        offset = next(k for k in range(len(text)) if text[k:k + len(key)] == key)
        anchors = [offset + k for k, word in enumerate(key) if word not in COMMON_WORDS]
        rare.append(sorted(anchors, key=lambda k: (frequency.get(text[k], 0), k))[:2])
    looked_up = sorted({text[k] for (_, text, _), ks in zip(templates, rare, strict=True) for k in ks})
    files = files.withColumn("postings", F.filter(
        F.sequence(F.lit(0), F.size("words")), lambda i: F.get(words, i).isin(looked_up)))

    def places(template: list[str], anchors: list[int]) -> Column:
        def starts(k: int) -> Column:
            found = F.filter("postings", lambda i: F.get(words, i) == template[k])
            return F.transform(found, lambda i: i - k)

        return F.filter(F.array_intersect(starts(anchors[0]), starts(anchors[-1])), lambda start: start >= 0)

    def standing(starts: Column, phrase: list[str], offset: int) -> Column:
        """The starts at which the key phrase stands ``offset`` words later."""
        key = F.array(*map(F.lit, phrase))
        return F.filter(starts, lambda start: F.slice(words, start + offset + 1, len(phrase)) == key)

    def best_share(starts: Column, template: list[str]) -> Column:
        """The largest share of the template's words in place, over all its starts."""
        wanted, numbers = F.array(*map(F.lit, template)), F.sequence(F.lit(0), F.lit(len(template) - 1))
        return F.array_max(F.transform(starts, lambda start: F.size(F.filter(
            numbers, lambda k: F.get(words, start + k) == F.get(wanted, k))) / len(template)))

    base, notices = [], []
    for number, ((label, template, key), anchors) in enumerate(zip(templates, rare, strict=True)):
        found = places(template, anchors)
        if number < len(PHRASES):
            base.append((label, standing(found, key, 0)))
        else:
            offset = next(k for k in range(len(template)) if template[k:k + len(key)] == key)
            notices.append((label, best_share(standing(found, key, offset), template)))

    # Most files have none of the rare words; for them nothing more is worked out.
    some = F.size("postings") > 0
    files = files.select(
        id_col, "n_words",
        *[F.when(some, at).alias(f"base_{k}") for k, (_, at) in enumerate(base)],
        *[F.when(some, best).alias(f"notice_{k}") for k, (_, best) in enumerate(notices)])
    base_at = [F.col(f"base_{k}") for k in range(len(base))]
    base_labels = [F.when(F.size(at) > 0, F.lit(label))
                   for at, (label, _) in zip(base_at, base, strict=True)]
    best = [F.when(F.col(f"notice_{k}") >= MIN_SHARE, F.col(f"notice_{k}")) for k in range(len(notices))]
    more_labels = [F.when(share.isNotNull(), F.lit(label))
                   for share, (label, _) in zip(best, notices, strict=True)]

    def joined(labels: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")

    n_base = sum((F.coalesce(F.size(at), F.lit(0)) for at in base_at), F.lit(0))
    return files.select(
        id_col, "n_words", n_base.cast("bigint").alias("n_base"),
        F.least(*map(F.array_min, base_at)).cast("bigint").alias("first_word"),
        F.greatest(*map(F.array_max, base_at)).cast("bigint").alias("last_word"),
        joined(base_labels).alias("base_labels"), joined(base_labels + more_labels).alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce(F.greatest(*best), F.lit(0.0))).alias("score"))
