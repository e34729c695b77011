"""Tokens, stop words, hashed buckets and IDF on rows built here."""

import math

from pyspark.ml.feature import HashingTF, IDF

from reviewpulse.operators import text as TX


def term_bucket(term, buckets):
    return HashingTF(numFeatures=buckets).indexOf(term)


CASES = {
    "Great hotel, friendly staff!": ["great", "hotel", "friendly", "staff!"],
    "Great hotel, friendly staff! ": ["great", "hotel", "friendly", "staff"],
    "The hotel's pool": ["the", "hotel", "pool"],
    "check-in was ok,really": ["check-in", "was", "ok,really"],
    '"Nice" room (big) -- yes': ['"nice', "room", "(big)", "--", "yes"],
    "a B cd": ["cd"],
    "The hotel's pool, ok,really!": ["the", "hotel", "pool", "ok,really!"],
    "Hotel’s\tview” — x😀": ["hotel", "view", "x😀"],
    "": [],
}


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "review_id long, review string")
    got = {r["review_id"]: r["tokens"] for r in TX.tokenize(df).collect()}
    assert [got[i] for i in range(len(CASES))] == list(CASES.values())


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(1, ["The", "pool", "the", "pool", "and"]), (2, ["a", "an"])],
                               "review_id long, tokens array<string>")
    got = {r["review_id"]: r["tokens"] for r in TX.remove_stop_words(df).collect()}
    assert got == {1: ["pool", "pool"], 2: []}
    custom = {r["review_id"]: r["tokens"] for r in TX.remove_stop_words(df, words=["POOL"]).collect()}
    assert custom[1] == ["The", "the", "and"]


def test_hashed_counts_sum_to_token_count(spark):
    df = spark.createDataFrame([(1, ["x", "y", "x", "zz"]), (2, []), (3, ["x"])],
                               "review_id long, tokens array<string>")
    c = TX.hashed_counts(df, num_buckets=4)
    per = {r["review_id"]: r["s"] for r in c.groupBy("review_id").agg({"count": "sum"})
           .withColumnRenamed("sum(count)", "s").collect()}
    assert per == {1: 4, 3: 1}


def test_idf_hand_case(spark):
    df = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"])], "review_id long, tokens array<string>")
    counts = TX.hashed_counts(df, num_buckets=1 << 18)
    idf = {r["bucket"]: r["idf"] for r in TX.idf_weights(counts, 2).collect()}
    assert round(idf[term_bucket("aa", 1 << 18)], 6) == 0.0
    assert round(idf[term_bucket("bb", 1 << 18)], 6) == round(math.log(3 / 2), 6)
    assert round(math.log(3 / 1), 6) == 1.098612


def test_tfidf_matches_spark_ml(spark):
    df = spark.createDataFrame([(1, ["aa", "bb", "bb"]), (2, ["aa", "cc"]), (3, ["dd"])],
                               "review_id long, tokens array<string>")
    counts = TX.hashed_counts(df)
    ours = {(r["review_id"], r["bucket"]): r["weight"]
            for r in TX.tfidf(counts, TX.idf_weights(counts, 3)).collect()}
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TX.NUM_FEATURES).transform(df)
    ml = IDF(inputCol="tf", outputCol="v").fit(tf).transform(tf).collect()
    theirs = {(r["review_id"], int(i)): float(v) for r in ml
              for i, v in zip(r["v"].indices, r["v"].values)}
    assert ours.keys() == theirs.keys()
    assert all(abs(ours[k] - theirs[k]) < 1e-12 for k in ours)
