import random

import numpy as np

from wattlake.llm import main_text

WORDS = "river stone light market train winter letter garden music bread".split()


def page(draw, number):
    """A made-up page and the article text in it."""
    def say(n):
        return " ".join(draw.choices(WORDS, k=n)).capitalize() + "."

    title, parts = say(5), [say(draw.randrange(15, 60)) for _ in range(draw.randrange(1, 6))]
    tag = draw.choice(["article", "main"])
    links = "".join(f"<li><a href='/{w}'>{w}</a>" for w in draw.sample(WORDS, 5))
    html = (f"<!doctype html><html><head><title>{title}</title><style>p{{}}</style>"
            f"<script>var t='<p>no</p>';</script></head><body><header><p>{say(4)}</p></header>"
            f"<nav><ul>{links}</ul></nav><div class='cookie-notice'>{say(8)}</div>"
            f"<{tag}><h1>{title}</h1>" + "".join(f"<p>{p}" for p in parts) + f"</{tag}>"
            f"<aside class=sidebar><p>{say(12)}</p></aside>"
            f"<section class='comments'><p>{say(20)}</p></section>"
            f"<form><label>{say(2)}</label><select><option>x</select></form>"
            f"<footer>&copy; {number} {say(6)}</footer></body></html>")
    return html, " ".join([title, *parts])


def frame(spark, htmls):
    return spark.createDataFrame([(i, f"https://example.org/{i}", h) for i, h in enumerate(htmls)],
                                 "page_id long, url string, html string")


def test_articles_of_unseen_pages_are_found(spark):
    draw = random.Random(1)
    model = main_text.learn_blocks(frame(spark, [page(draw, i)[0] for i in range(80)]))
    assert model.trees
    unseen = [page(draw, i) for i in range(60)]
    rows = main_text.extract_main_text(frame(spark, [h for h, _ in unseen]), model).collect()
    right = sum(r["text"] == unseen[r["page_id"]][1] for r in rows)
    assert right >= 0.95 * len(unseen)
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_articles_without_a_mark_are_found(spark):
    draw = random.Random(2)
    model = main_text.learn_blocks(frame(spark, [page(draw, i)[0] for i in range(80)]))
    unseen = []
    for name in ("post-body", "entry-content", "content", "x1") * 5:
        html, text = page(draw, 0)
        for tag in ("article", "main"):
            html = html.replace(f"<{tag}>", f"<div class={name}>").replace(f"</{tag}>", "</div>")
        unseen.append((html, text))
    rows = main_text.extract_main_text(frame(spark, [h for h, _ in unseen]), model).collect()
    wrong = [(r["text"], unseen[r["page_id"]][1]) for r in rows if r["text"] != unseen[r["page_id"]][1]]
    assert len(wrong) <= 2, wrong[:2]


def test_many_siblings_and_unknown_sections():
    assert main_text.Page("a<![foo[x]]>b<![ [c>d").text(np.ones(1, bool)) == "abd"
    parsed = main_text.Page("<p>x" * 50_000)
    assert parsed.features(["p"]).shape == (50_001, 12)


def test_copies_of_a_page_do_not_fill_the_sample(spark):
    layouts = [f"<div class={word}>text</div>" for word in WORDS]
    model = main_text.learn_blocks(frame(spark, layouts * 12), training_pages=len(WORDS))
    assert set(WORDS) <= set(model.vocabulary)


def test_rare_marks_are_seen_among_many_common_words(spark):
    common = " ".join(a + b for a in "klmnopq" for b in "rstuvwxyz")
    pages = [f"<div class='{common}'>{i}</div>" for i in range(5)] + ["<div class=comments>x</div>"]
    vocabulary = main_text.learn_blocks(frame(spark, pages)).vocabulary
    assert "comments" in vocabulary and len(vocabulary) == main_text.TOKENS + 1


def test_blocks_references_and_white_space():
    html = "<article><p>a<b>b</b>&amp;c \n d<br>e<p>f&eacute;<div>g</div>h<ul><li>i<li>j</ul></article>"
    parsed = main_text.Page(html)
    assert parsed.text(np.ones(len(parsed.blocks), bool)) == "ab&c d e fé g h i j"


def test_choices_never_contradict_each_other():
    parsed = main_text.Page("<div><div><p>a</p><p>b</p></div><div><p>c</p></div></div>")
    draw = np.random.default_rng(1)
    for _ in range(200):
        scores = draw.normal(0, 3, len(parsed.blocks))
        scores[0] = 0
        keep = main_text.choose_blocks(parsed, scores)
        assert keep.dtype == bool and len(keep) == len(parsed.blocks)
    sure = main_text.choose_blocks(parsed, np.array([0, 0, 5, 5, -0.5, -5, -5]))
    assert sure.tolist()[2:] == [True, True, True, False, False]


def test_odd_pages_and_an_empty_table(spark):
    odd = [None, "", "plain text", "<", "<p", "<p>cut <b", "</div></p>", "<div>" * 3000 + "deep", "&am", "<article></article>"]
    pages = frame(spark, odd).selectExpr("*", "1 AS text", "2 AS n_chars")
    model = main_text.learn_blocks(pages)
    rows = main_text.extract_main_text(pages.union(pages), model).collect()
    assert len(rows) == 2 * len(odd) and all(r["text"] is not None for r in rows)
    assert {r["text"] for r in rows if r["page_id"] in (0, 1, 9)} == {""}
    empty = frame(spark, [])
    assert main_text.extract_main_text(empty, main_text.learn_blocks(empty)).count() == 0
