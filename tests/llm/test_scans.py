import os
import re

from rental_close.llm import license_scan, url_filter
from rental_close.llm.jobs import URL_RULES
from tests_llm_data import invented_words

PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}


def plain_scan(text):
    """Every place of every phrase, word by word."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for label, phrase in PHRASES.items():
        phrase = phrase.split()
        own = [k for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
        places += own
        labels |= {label} if own else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


#: Invented texts that mention licences.
TEXTS = ["Released under the MIT License.", "mit license MIT-LICENSE mit  \n license", "CC BY-NC 4.0 cc by", "mit lizenz",
         "GNU General Public License and the Apache\tLicense", "gnu general public", "license apache license", None, "",
         "Permission is hereby granted, free of charge, to any person obtaining a copy", "écc by cc\u00a0by cc by",
         "Redistribution and use in source and binary forms, with or without changes", "the Mozilla Public License"]


def test_mentions_equal_a_plain_scan(spark, root, odd_documents, no_documents):
    small = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    stored = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for table in (small, stored, odd_documents):
        texts = {row["doc_id"]: row["text"] for row in table.select("doc_id", "text").collect()}
        out = license_scan.scan_licenses(table).collect()
        assert len(out) == table.count()
        for row in out:
            assert tuple(row)[1:6] == plain_scan(texts[row["doc_id"]]), texts[row["doc_id"]]
    assert license_scan.scan_licenses(no_documents).count() == 0


def test_notices_add_labels(spark):
    out = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    found = {r["doc_id"]: (r["labels"], round(r["score"], 2)) for r in out.collect()}
    assert found[2] == ("cc-by,cc-by-nc", 1.0) and found[9] == ("mit", 1.0) and found[12] == ("mpl", 1.0)
    assert found[11] == ("bsd", 0.92) and found[3] == ("", 0.0)


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [own + begin for _, own, begin in URL_RULES if ("." + host).endswith("." + own) and path.startswith(begin)]
    return host, path, max(fits, key=len, default=None)


URLS = [None, "", "no scheme", "http://", "https://A.Example.COM/en/1?x=/es/", "x://www.example.com/en/", "http://net/es/",
        "http://b.net/es", "http://b.net?/es/", "http://b.net#a/fr/", "a://b://c/d", "http://notexample.com/en/2\n3", "://com/"]


def test_hosts_paths_and_rules_equal_a_plain_reading(spark, root):
    small = spark.createDataFrame([*enumerate(URLS), (5, URLS[5])], "page_id long, url string")
    for table in (small, spark.read.parquet(os.path.join(root, "pages.parquet"))):
        urls = {row["page_id"]: row["url"] for row in table.select("page_id", "url").collect()}
        out = url_filter.filter_urls(table, URL_RULES).collect()
        assert len(out) == table.count()
        decision = {host + path: verdict for verdict, host, path in URL_RULES}
        for row in out:
            assert tuple(row)[1:4] == plain_verdict(urls[row["page_id"]]), urls[row["page_id"]]
            assert row["verdict"] == decision[row["rule"]] if row["rule"] else row["verdict"] in ("allow", "block")
    assert url_filter.filter_urls(small.where("false"), URL_RULES).count() == 0


def test_templates_of_blocked_pages_block_their_other_pages(spark):
    """Rules name old sections; the same host's numbered pages without a rule follow their template."""
    urls = [f"http://shop.net/ads/{k}" for k in range(60)] + [f"http://shop.net/news/{k}" for k in range(60)]
    rules = [("block", "shop.net", f"/ads/{k}") for k in range(1, 6)] + [("allow", "shop.net", "/news/1")]
    out = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    verdict = {r["page_id"]: (r["verdict"], r["rule"]) for r in out.collect()}
    assert verdict[9] == ("block", None) and verdict[69] == ("allow", None)


def test_small_sections_without_a_rule_stay_allowed(spark):
    """Neither sections nor numbers follow the blocked sections beside them, large or small."""
    sizes = {"large.net": {"en": 700, "fr": 130, "es": 110, "de": 50, "it": 10, "2024": 10},
             "small.net": {"en": 980, "fr": 8, "es": 10, "it": 10, "2024": 10}}
    urls = [f"http://{host}/{section}/{k}" for host, sections in sizes.items()
            for section, pages in sections.items() for k in range(pages)]
    out = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES)
    verdicts = {(r["host"], r["path"].split("/")[1], r["verdict"]) for r in out.collect()}
    assert verdicts == {(host, section, "block" if section in ("fr", "es") else "allow")
                        for host, sections in sizes.items() for section in sections}


def test_a_deep_blocked_section_leaves_its_siblings_allowed(spark):
    folder = "http://site.org/a/b/c/d"
    urls = [f"{folder}/{section}/{name}" for section in ("ads", "news", "help") for name in invented_words(60)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = url_filter.filter_urls(table, [("block", "site.org", "/a/b/c/d/ads/")]).collect()
    verdicts = {(r["path"].split("/")[5], r["verdict"]) for r in out}
    assert verdicts == {("ads", "block"), ("news", "allow"), ("help", "allow")}
