"""Document operators against plain-Python versions, on rows built here. All texts are made up."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken

from reviewpulse.llm import byte_bpe, common, exact_dedup, personal_data, shingle_join, source_mix, toxicity

SCHEMA = "doc_id long, text string, source string, fingerprint string, n_words int"


def make_docs(spark):
    """Copies, near copies, odd white space, nulls, a repeated row, a long text and clashing columns."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 4)))
    base = [" ".join(word() for _ in range(60)) for _ in range(12)]
    texts = base + base[:4] + [b.replace(" ", "\n\t", 3) for b in base[:3]]
    for b in base[:6]:
        for _ in range(6):
            words = b.split()
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(60)] = word()
            texts.append(" ".join(words))
    texts += [None, "", "  ", "one", "ONE", "one two", "x" * 3000, " ".join(base) * 20]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", "f", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_exact_duplicates(spark):
    docs = make_docs(spark)
    rows = docs.collect()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for r in rows:
        groups[norm(r.text)].append(r.doc_id)
    want = sorted((r.doc_id, min(g := groups[norm(r.text)]), len(g), r.doc_id == min(g), sha(norm(r.text).encode())) for r in rows)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns


def test_near_duplicates(spark):
    docs = make_docs(spark)
    rows = {r.doc_id: r.text for r in docs.collect()}

    def grams(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, least = {i: grams(t) for i, t in rows.items()}, {i: i for i in rows}
    for _ in rows:
        for i in rows:
            for j in rows:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    least[i] = min(least[i], least[j])
    found = shingle_join.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), least[i]) for i in rows}


def test_prefixes_are_unpacked_for_a_few_classes_at_a_time():
    batch = pd.DataFrame({"class": [i % 4_500 for i in range(9_000)]})
    parts = list(shingle_join._row_slices(iter([batch])))
    assert max(map(len, parts)) <= 2_000 and sorted(pd.concat(parts)["class"]) == list(range(4_500))


def test_one_row_stays_for_each_text_or_group(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(60)) for k in "abcd")
    near = a.replace("a59", "other")
    rows = [(1, a, "x"), (2, a, "x"), (2, b, "x"), (None, c, "x"), (None, c, "y"), (None, a, "x"), (3, d, "x"), (3, d, "x"),
            (None, b + " ", "z"), (4, None, "x"), (4, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = exact_dedup.drop_exact_duplicates(docs)
    assert Counter(map(tuple, left.collect())) == Counter(
        [(1, a, "x"), (2, b, "x"), (None, c, "x"), (3, d, "x"), (None, b + " ", "z"), (4, None, "x")])
    docs = spark.createDataFrame(rows[:8] + [(2, near, "x"), (None, near, "x")], docs.schema)
    assert Counter(map(tuple, shingle_join.drop_near_duplicates(docs).collect())) == Counter(
        [(1, a, "x"), (2, b, "x"), (None, c, "x"), (3, d, "x")])


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = make_docs(spark)
    found = source_mix.words_taken(docs, block_words=16, shard_blocks=8).collect()
    again = source_mix.words_taken(docs.repartition(3), block_words=16, shard_blocks=8).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_mix_takes_whole_documents(spark):
    words = lambda i, n: "\n".join(f"w{i}" for _ in range(n))
    rows = [(None if i % 3 else i // 6, words(i, 1 + i % 17), f"s{i % 2}") for i in range(90)]
    rows += [(7, "same  row", "s2")] * 40 + [(8, None, "s2"), (9, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for weights in ((5.0, 2.0, 1.0), (1.0, 6.0, 0.2)):
        mixed = Counter(map(tuple, source_mix.mixed_documents(docs, weights=weights).collect()))
        assert mixed == Counter(map(tuple, source_mix.mixed_documents(docs.repartition(5), weights=weights).collect()))
        copies = Counter(rows)
        assert all(n <= 3 * copies[row] for row, n in mixed.items())
        size = lambda counts, s: sum(n * len((t or "").split()) for (_, t, of), n in counts.items() if of == s)
        targets = source_mix.target_sizes({s: size(copies, s) for s in ("s0", "s1", "s2", None)}, weights)
        assert all(-1 <= size(mixed, s) - t < 17 for s, t in targets.items())


def test_targets_share_what_full_sources_leave():
    got = source_mix.target_sizes({"b": 100, "a": 10, None: 90})
    assert got == {"a": 30.0, "b": pytest.approx(170 * 2 / 3), None: pytest.approx(170 / 3)}


def test_tokens_equal_tiktoken_and_decode_back(spark):
    ranks = byte_bpe.load_ranks()
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = make_docs(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert r.ids == known.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    rng = random.Random(5)
    odd = ["a\n  b ", "a   b", "ab" * 400, "日本" * 50] + ["".join(rng.choice("ab \n.1'é") for _ in range(30)) for _ in range(500)]
    encoded = byte_bpe.WordEncoder(ranks).encode(odd)
    assert [len(e) // 4 for e in encoded] == [len(known.encode_ordinary(t)) for t in odd]
    # Words without an end, such as an embedded file, are made up here.
    endless = ["".join(rng.choice(signs) for _ in range(60_000)) for signs in ("abcdefghijklmnopqrstuvwxyz", "aBcDeFgHiJkLmNoPqRsTu", "éüß日本語")]
    encoded = byte_bpe.WordEncoder(ranks).encode(endless)
    assert [np.frombuffer(e, np.int32).tolist() for e in encoded] == [known.encode_ordinary(t) for t in endless]


def test_encoders_go_when_their_process_serves_another_operator():
    ranks = {bytes([b]): b for b in range(256)}
    batch = pa.record_batch({"doc_id": [1], "text": ["a made-up text"]})
    encode = byte_bpe._encoding(ranks)
    list(encode(iter([batch])))
    first = common._KEPT["encode"][1]
    list(encode(iter([batch])))
    assert common._KEPT["encode"][1] is first
    score = toxicity.scorer(toxicity.ToxicityModel({}, 0.0, np.zeros(0), np.zeros((0, 4)))).func
    assert [s.tolist() for s in score(iter([pd.Series(["a"])]))] == [[0.5]]
    assert not common._KEPT


def test_sources_are_listed_without_python_processes(spark):
    listed = source_mix._small_table(spark, [(1, None), (2, "a")], source_no=pa.int32(), source=pa.string())
    assert "LocalRelation" in listed._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, listed.collect())) == [(1, None), (2, "a")]


def test_anchors_find_what_patterns_find():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
                "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".") if p.isdigit()),
                "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    anchors, rng = personal_data.anchor_automaton(), random.Random(9)
    texts = ["4111 1111 1111 1111", "a@b.com@d.org", "1.2.3.4.5.6.7.8", ""]  # made-up values
    texts += ["".join(rng.choice("0123456789 -.+@()ab") for _ in range(50)) for _ in range(5000)]
    for text in texts:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.find_spans(text, anchors) if s[0] in patterns] == want
    text = "see https://a.example/x?y=1, IBAN DE00 1234 5678"  # made-up account
    assert [text[a:b] for _, a, b in personal_data.find_spans(text, anchors)] == ["https://a.example/x?y=1", "DE00 1234 5678"]


def test_runs_of_cues_take_no_longer_than_their_length():
    anchors = personal_data.anchor_automaton()
    began = time.process_time()
    assert personal_data.find_spans("account1 " * 100_000, anchors)[0][0] == "account"  # made-up values
    assert time.process_time() - began < 20


def test_toxicity_of_unseen_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id").where("toxic is not null")
    right = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] / (right[1, 1] + right.get((1, 0), 0)) > 0.8
    assert right.get((0, 1), 0) / right[0, 0] < 0.03


def test_empty_tables(spark):
    docs = make_docs(spark).limit(0)
    ranks = byte_bpe.load_ranks()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (exact_dedup.exact_duplicates(docs), shingle_join.near_duplicates(docs), source_mix.words_taken(docs),
                  source_mix.mixed_documents(docs), byte_bpe.token_digests(docs, ranks),
                  personal_data.span_report(personal_data.personal_spans(docs)), toxicity.toxicity_scores(docs, labels)):
        assert found.count() == 0
