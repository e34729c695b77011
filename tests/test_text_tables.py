"""Tokens, stop words and hashed counts over the review table against a plain-Python version."""

import functools
import re
from collections import Counter

import pytest

from pyspark.ml.feature import HashingTF, StopWordsRemover

from reviewpulse.plans import reviews as R

PUNCT = ",!?\"'`:;.—-”"
GAP = re.compile(f"(?:['’]s)?[{PUNCT}]*[ \t\n\x0b\f\r]+[{PUNCT}]*")


@functools.cache
def term_bucket(term, buckets):
    return HashingTF(numFeatures=buckets).indexOf(term)


def utf16_len(s):
    return len(s.encode("utf-16-le")) // 2


def py_tokens(text):
    return [t for t in GAP.split(text.lower()) if utf16_len(t) >= 2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tokens_match_plain_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    texts = {r["review_id"]: r["review"] for r in
             spark.read.parquet(f"{tables}/hotel_reviews.parquet").where("review IS NOT NULL").collect()}
    got = {r["review_id"]: r["tokens"] for r in R.tokenize_reviews(spark, tables).collect()}
    assert got.keys() == texts.keys()
    assert all(got[i] == py_tokens(t) for i, t in texts.items())


def test_stop_words_and_buckets_match_plain_python(spark, tables):
    words = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    assert len(words) == 181
    texts = {r["review_id"]: r["review"] for r in
             spark.read.parquet(f"{tables}/hotel_reviews.parquet").where("review IS NOT NULL").collect()}
    clean = {i: [t for t in py_tokens(x) if t.lower() not in words] for i, x in texts.items()}
    got = {r["review_id"]: r["tokens"] for r in R.remove_stop_words(spark, tables).collect()}
    assert got == clean
    want = Counter()
    for i, toks in clean.items():
        for t in toks:
            want[(i, term_bucket(t, 262_144))] += 1
    counts = {(r["review_id"], r["bucket"]): r["count"]
              for r in R.hashed_term_frequencies(spark, tables).collect()}
    assert counts == dict(want)


def test_idf_and_tfidf_match_plain_python(spark, tables):
    import math
    words = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    texts = {r["review_id"]: r["review"] for r in
             spark.read.parquet(f"{tables}/hotel_reviews.parquet").where("review IS NOT NULL").collect()}
    counts = {}
    for i, x in texts.items():
        c = Counter(term_bucket(t, 262_144) for t in py_tokens(x) if t.lower() not in words)
        counts[i] = c
    df = Counter(b for c in counts.values() for b in c)
    n = len(texts)
    idf = {b: math.log((n + 1) / (d + 1)) for b, d in df.items()}
    got = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in R.review_idf_weights(spark, tables).collect()}
    assert got.keys() == idf.keys()
    assert all(got[b][0] == df[b] and abs(got[b][1] - idf[b]) < 1e-12 for b in idf)
    w = {(r["review_id"], r["bucket"]): r["weight"] for r in R.tfidf_review_vectors(spark, tables).collect()}
    want = {(i, b): k * idf[b] for i, c in counts.items() for b, k in c.items()}
    assert w.keys() == want.keys() and all(abs(w[k] - want[k]) < 1e-9 for k in want)
