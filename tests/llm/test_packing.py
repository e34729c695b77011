"""Packed sequences: exact tokens, no gaps, little padding, on texts built here. All texts are made up."""

import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from reviewpulse.llm import packing

SCHEMA = "doc_id long, text string, ids string, offset int"


def test_sequences_hold_every_token_once(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdé 1.'\n") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice([3, 40, 300, 2500]))) for _ in range(150)]
    texts += [None, "", " ", "  \n\n x  ", "we'll\t\tit's   ", "a  b\x1c\x1cc  d", "<|endoftext|> </s>", "z" * 30000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = packing.packed_sequences(docs, packing.load_ranks(), round_tokens=50_000).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == expected
        assert [r.start for r in pieces] == np.cumsum([0] + [len(r.ids) // 4 for r in pieces]).tolist()[:-1]
        assert {r.doc_tokens for r in pieces} == {len(expected)}
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces]).tolist()[:-1]
        total = sum(n for _, n in pieces)
        assert total >= packing.WINDOW - packing.SPARE and total <= packing.WINDOW or total & (total - 1) == 0
    assert packing.packed_sequences(docs.limit(0), packing.load_ranks()).count() == 0
    digests = packing.piece_digests(packing.packed_sequences(docs, packing.load_ranks()))
    assert digests.where("length < 1 or length > 2048 or ids_crc32 is null").count() == 0


def test_most_documents_that_fit_stay_whole():
    rng, packer = random.Random(6), packing._Packer(2048, 0)
    sizes = [rng.randint(1, 2048) for _ in range(3000)]
    for i, size in enumerate(sizes):
        packer.add(i, np.zeros(size, "<u4"))
    packer.finish()
    pieces = packer.rows()
    assert pieces["ids"].map(len).sum() == 4 * sum(sizes)
    assert len(pieces) - len(sizes) <= 0.05 * len(sizes)


def test_closest_fill_is_the_best_choice():
    rng = random.Random(5)
    for _ in range(200):
        counts = [0] * 40
        for _ in range(rng.randint(0, 4)):
            counts[rng.randint(1, 39)] = rng.randint(1, 3)
        room = rng.randint(1, 60)
        lengths = [k for k, n in enumerate(counts) if n]
        sums = [sum(k * n for k, n in zip(lengths, used)) for used in product(*(range(counts[k] + 1) for k in lengths))]
        chosen = packing.closest_fill(counts, sum(1 << k for k in lengths), room)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_fillings_use_every_rest():
    counts = [0] * 64
    for k in (1, 5, 17, 33, 60):
        counts[k] = 1000
    found = list(packing.fillings(counts, 64))
    assert [sum(c[k] * times for c, times in found) for k in range(64)] == counts
    assert len(found) < 30
