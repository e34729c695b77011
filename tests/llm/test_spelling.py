"""Spelling variants against a comparison of all words, on texts built here. All texts are made up."""

import random
import re
from collections import Counter

from reviewpulse.llm.spelling import letter_runs, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, near string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts):
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(out)


def test_equals_comparison_of_all_words(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeilmnorstéÉü") for _ in range(rng.randint(7, 11))) for _ in range(25)]
    chain = ["abcdefgh"] * 400 + ["abcdefgg"] * 40 + ["abcdeffg"] * 4
    words = [rng.choice(stems) for _ in range(600)] + chain
    for i in range(0, 600, 3):
        w, at = words[i], rng.randrange(len(words[i]))
        words[i] = rng.choice([w[:at] + w[at + 1:], w[:at] + rng.choice("aeé") + w[at:], w[:at] + "o" + w[at + 1:]])
    words += ["aaaaaaaa", "aaaaaaa", "aaaaaaab"] * 3 + ["y" * 5000, "y" * 5001] * 2
    texts = [" ".join(words[i:i + 50]).title() if i % 100 else "; ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "short words only", texts[0], "naïveté7naïveté naïveté×x"]
    docs = spark.createDataFrame([(i % 9 or None, t, "w", 1, "x") for i, t in enumerate(texts)], SCHEMA)
    result = brute(texts)
    assert sorted(map(tuple, spelling_variants(letter_runs(docs)).collect())) == result
    assert any(form and form != root for _, form, root, *_ in result)
    assert spelling_variants(letter_runs(docs.limit(0))).count() == 0
