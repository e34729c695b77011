"""Validation, the exact seeded split and byte-exact CSV round trips."""

from pyspark.sql import functions as F

from reviewpulse.operators import dataset as D
from reviewpulse.plans import reviews as R
from reviewpulse.sources import files

# Made-up review texts for the test, with the characters CSV handling gets wrong.
ODD_TEXTS = ['He said "wow", then left', "line one\nline two", "crlf\r\nend", "tab\there",
             "  leading and trailing  ", "", None, "café 😀 日本", "lone\rcr", '"', ",", "a\\b"]


def test_validate_statuses(spark):
    rows = [(1, None, 5), (2, "x", None), (3, "x", 0), (4, "x", 6), (5, " ", 3), (6, "", 1)]
    df = spark.createDataFrame(rows, "review_id long, review string, rating int")
    got = {r["review_id"]: r["status"] for r in D.validate(df).collect()}
    assert got == {1: "missing_review", 2: "missing_rating", 3: "rating_out_of_range",
                   4: "rating_out_of_range", 5: "valid", 6: "valid"}


def test_split_is_exact_and_stable(spark):
    df = spark.range(11).withColumnRenamed("id", "review_id")
    sides = D.split(df, "review_id", seed=7)
    assert sides.where("side = 'test'").count() == 3
    big = spark.range(1003).withColumnRenamed("id", "review_id")
    a = {r["review_id"] for r in D.split(big, "review_id", 7, hash_bits=4).where("side='test'").collect()}
    b = {r["review_id"] for r in D.split(big.repartition(5).orderBy(F.rand()), "review_id", 7)
         .where("side='test'").collect()}
    assert len(a) == 201 and a == b
    c = {r["review_id"] for r in D.split(big, "review_id", 8).where("side='test'").collect()}
    assert c != a


def test_split_is_exact_with_repeated_and_missing_ids(spark):
    for ids in ([1] * 10, [None] * 6 + [2] * 7, [1, 1, 2, 2, 3, 3, None]):
        df = spark.createDataFrame([(i, str(n)) for n, i in enumerate(ids)], "review_id long, review string")
        sides = D.split(df, "review_id", seed=3)
        assert sides.count() == len(ids) and sides.where("side = 'test'").count() == D.test_size(len(ids), 0.2)


def test_split_of_tables_counts(spark, tables):
    sides = R.split_review_dataset(spark, tables)
    n = spark.read.parquet(f"{tables}/hotel_reviews.parquet").count()
    assert sides.count() == n
    assert sides.where("side = 'test'").count() == D.test_size(n, 0.2)


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(i, t, (i % 5) + 1 if i % 4 else None) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "review_id long, review string, rating int")
    files.write_csv(df, f"{scratch}/side.csv")
    back = files.read_labelled(spark, f"{scratch}/side.csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_written_split_round_trips(spark, tables, scratch):
    sides = R.split_review_dataset(spark, tables)
    paths = R.write_split(sides, scratch)
    for side in ("train", "test"):
        want = sides.where(F.col("side") == side).drop("side")
        got = files.read_labelled(spark, paths[side])
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    feed = spark.read.schema("review string").json(paths["feed"])
    assert feed.count() == sides.where("side = 'test'").count()


def test_feed_messages_parse_back(spark, tables):
    import json
    feed = R.publish_review_feed(spark, tables).collect()
    test = {r["review_id"]: r["review"] for r in
            R.split_review_dataset(spark, tables).where("side = 'test'").collect()}
    assert len(feed) == len(test)
    for r in feed:
        assert json.loads(r["value"]) == {"review": test[r["review_id"]]}


def test_repeated_review_texts_brute_force(spark, tables):
    from collections import defaultdict
    sides = {r["review_id"]: r["side"] for r in R.split_review_dataset(spark, tables).collect()}
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/hotel_reviews.parquet").collect():
        if r["review"] is not None:
            groups[r["review"].strip(" ").lower()].append(r)
    want = {k: (len(v), len({x["review"] for x in v}), len({x["rating"] for x in v if x["rating"] is not None}),
                sum(sides[x["review_id"]] == "train" for x in v), sum(sides[x["review_id"]] == "test" for x in v))
            for k, v in groups.items() if len(v) > 1}
    got = {r["text_key"]: (r["copies"], r["spellings"], r["ratings"], r["train_copies"], r["test_copies"])
           for r in R.repeated_review_texts(spark, tables).collect()}
    assert got == want


def test_term_frequency_by_rating_totals(spark, tables):
    by_rating = R.term_frequency_by_rating(spark, tables)
    overall = {r["token"]: r["occurrences"] for r in R.term_document_frequency(spark, tables).collect()}
    summed = {r["token"]: r["o"] for r in by_rating.groupBy("token").agg(F.sum("occurrences").alias("o")).collect()}
    assert set(summed) <= set(overall)
    assert all(summed[t] <= overall[t] for t in summed)
    assert by_rating.where("doc_share <= 0 OR doc_share > 1").count() == 0
