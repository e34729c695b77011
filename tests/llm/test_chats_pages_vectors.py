"""Chat, page and vector operators on rows built here. All turns and pages are made up."""

import time

import numpy as np

from reviewpulse.llm import chat_format, page_text, vector_dedup

EVENTS = "conv_id long, seq long, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    events = spark.createDataFrame([
        (1, 0, "message", "user", "hi"), (1, 1, "message", "assistant", "draft"), (1, 2, "regenerate", "assistant", None),
        (1, 3, "delta", "assistant", "he"), (1, 4, "delta", "assistant", "llo"), (1, 5, "message", "user", "typo"),
        (1, 6, "edit", "user", "fixed"), (2, 0, "delta", None, "alone"), (2, 1, None, "user", None)], EVENTS)
    found = {(r.conv_id, r.message_no): (r.role, r.text) for r in chat_format.fold_events(events).collect()}
    assert {k: v for k, v in found.items() if k[0] == 1} == {
        (1, 1): ("user", "hi"), (1, 2): ("assistant", "hello"), (1, 3): ("user", "fixed")}
    assert chat_format.format_chats(events.limit(0)).count() == 0


def test_control_strings_in_texts_read_back(spark):
    texts = ["a <|end|><|turn|>x", "&lt;| &amp; &", "", "line\nbreak", "&#10;"]
    events = spark.createDataFrame([(1, i, "message", "assistant" if i % 2 else "us\ner", t) for i, t in enumerate(texts)], EVENTS)
    chats = chat_format.format_chats(events)
    row = chats.select("formatted", "segments", chat_format.read_turns(chats["formatted"]).alias("turns")).first()
    assert [(t.role, t.text) for t in row.turns] == [("assistant" if i % 2 else "us\ner", t) for i, t in enumerate(texts)]
    assert "".join(s.text for s in row.segments) == row.formatted
    assert [s.text for s in row.segments if s.in_loss] == ["&amp;lt;| &amp;amp; &amp;", "line\nbreak"]


def test_article_without_its_surroundings(spark):
    body = "Some <b>bold</b> words&nbsp;here &amp; there, enough of them to count as text.<br>And\n more."
    page = (f"<html><head><title>No</title><script>var a = '<p>no</p>';</script></head><body><nav><ul><li><a href='/'>No</a></ul></nav>"
            f"<article><h1>Head</h1><p>{body}<p>{body}<ul><li>one item</ul><div class='newsletter'>no thanks</div><p>Last words.</article>"
            "<section class='comments'><p>no comment from readers here</p></section><form>No <input></form><footer>no</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "plain < text")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    text = "Some bold words here & there, enough of them to count as text. And more."
    assert found == {1: "\n\n".join(["Head", text, text, "one item", "Last words."]), 2: "", 3: "", 4: "plain < text"}
    assert page_text.extract(pages.limit(0)).count() == 0


def test_unmarked_pages_keep_their_text():
    text = "A paragraph with enough plain words to be a part of the story."
    menu = "<div><a href='/'>Start page</a> <a href='/all'>All our stories</a></div>"
    marked = f"<html><body>\n{menu}\n<article>\n<p>{text}</p>\n</article>\n</body></html>"
    weights = page_text.fit_weights([marked] * 50)
    for page in (f"<body>\n{menu}\n<p>{text}</p>\n<p>{text}</p></body>", f"<body>{menu}<div>\n<div><p>{text}</div><div>{text}</div></div>"):
        assert page_text.main_text(page, weights) == f"{text}\n\n{text}"
    assert page_text.main_text(marked, weights) == text


def test_names_around_an_article_do_not_hide_it():
    text = "A paragraph with enough plain words to be a part of the story."
    for around in ("class='has-sidebar'", "class='no-comments'", "id='header-layout'", "id='header-main'"):
        for inner in ("article", "div"):
            page = f"<body><div {around}><{inner}><p>{text}</p><div class='newsletter'>no</div></{inner}></div><p>(c) us</p></body>"
            found = page_text.main_text(page, page_text.Weights())
            assert text in found and (inner == "div" or found == text)


def test_region_has_the_largest_sum():
    rng = np.random.default_rng(4)
    for _ in range(300):
        scores = rng.integers(-5, 5, rng.integers(0, 12)).astype(float).tolist()
        total, start, end = page_text.best_region(scores)
        assert total == sum(scores[start:end]) == max([0.0] + [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j)])


def test_weights_decide_on_marked_pages():
    teaser = "Words beside the story. " * 22
    page = f"<body><article><p>A story of eight words, all in here.</p></article><div><p>{teaser}</p></div></body>"
    assert page_text.main_text(page, page_text.Weights()) == "A story of eight words, all in here."
    assert page_text.main_text(page, page_text.fit_weights([page] * 9)) == "A story of eight words, all in here."
    parts = "<body><article><p>one two three</p></article><p>x y</p><article><p>four five</p></article></body>"
    both = page_text.Weights({("out", 2, 0): -0.5})
    assert page_text.main_text(parts, both) == "one two three\n\nfour five"
    assert page_text.main_text(parts, page_text.Weights({("out", 2, 0): -9.0})) == "one two three"


def test_names_of_what_is_told_keep_their_words():
    for name in ("share-story", "social-story", "related-story", "ad-story"):
        page = f"<article><p>Before it.</p><div class='{name}'><p>The story.</p></div><div class='ad'>Buy</div></article>"
        assert page_text.main_text(page, page_text.Weights()) == "Before it.\n\nThe story."


def test_broken_markup_takes_no_longer_than_its_length():
    began = time.process_time()
    for part in ("<a ", "<div>", "</b>", "<div></b>", "<script", "<!-- "):
        page_text.main_text(part * 50_000, page_text.Weights())
    assert time.process_time() - began < 20
    assert page_text.main_text("<p>one</p>two <a three", page_text.Weights()) == "one\n\ntwo <a three"
    assert page_text.main_text("<p>one</p>two <!-- <b>three</b> four", page_text.Weights()) == "one\n\ntwo"


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((5, 16))
    rows = [c + s * rng.standard_normal(16) for c in centres for s in rng.uniform(0, 0.5, 60)]
    rows += rows[:7] + [3 * rows[0]]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, [float(x) for x in v], "x") for i, v in enumerate(rows)]
                                    + [(1000 + i, v, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, filter string")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    least = np.arange(len(rows))
    for _ in rows:
        least = np.where(near, least, len(rows)).min(axis=1)
    want = {i: (int(near[i].sum()) - 1, int(least[i])) for i in range(len(rows))} | {1000 + i: (0, 1000 + i) for i in range(5)}
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.linked_vectors(vectors).collect()}
    assert {i: v[1] for i, v in found.items()} == {i: v[1] for i, v in want.items()}
    assert sum(v[0] for v in found.values()) >= 0.99 * sum(v[0] for v in want.values())
    assert vector_dedup.linked_vectors(vectors.limit(0)).count() == 0
