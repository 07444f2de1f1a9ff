"""Page text on made-up pages: broken markup, wrappers, and random pages whose article is known."""

import random
import time

import pytest
from pyspark.sql import functions as F

from nightcab.llm import page_text

PROSE = "The ferry left the harbour at noon and came back in the evening with forty people on board"


@pytest.fixture(scope="module")
def text_of(spark):
    def texts(pages):
        rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
        return [r.text for r in page_text.extract_text(rows).orderBy("page_id").collect()]

    return texts


def test_article_text_stays(text_of):
    cases = {
        "<article><p>First.</p><p>Last.</p></article><nav><a>Home</a></nav>": "First.\nLast.",
        "<article><p>Before.</p><p><a href=/x>All of it is a link</a></p><p>After.</p></article>": "Before.\nAll of it is a link\nAfter.",
        "<div class=with-sidebar><p>One.</p><p>Two.</p></div>": "One.\nTwo.",
        "<div class='page sidebar'><div id=menu>Home</div><article><p>One.</p></article></div>": "One.",
        "<article><p>One.</p><p class='share'>Share this<p>Two.<p>Three.</article>": "One.\nTwo.\nThree.",
        "<article><ul><li class=ad>Buy<li>One<li>Two</ul><table><tr><td class=ad>Buy<td>Three<tr><td>Four</table></article>": "One\nTwo\nThree\nFour",
        "<form id=page><article>One</article></form><div class=comments><article>I disagree</article></div>": "One",
        "<head><title>T</title><p>Text after a head that was never closed": "Text after a head that was never closed",
        "<article><a href=/x>Open link<p>One.</p></a></div></p></article>": "Open link\nOne.",
    }
    assert dict(zip(cases, text_of(cases))) == cases


def test_words_and_links_decide_without_an_article(text_of):
    menu = "".join(f"<div><a href=/{i}>Page {i}</a></div>" for i in range(4))
    pages = [f"{menu}<div>{PROSE}</div>{menu}", f"{menu}<div>Log in</div>{menu}", f"{menu}<h1>Ferry</h1><div>{PROSE}</div><div>The end.</div>{menu}"]
    assert text_of(pages) == [PROSE, "", f"Ferry\n{PROSE}\nThe end."]


def test_tree_follows_its_labelled_blocks(spark):
    labelled = page_text.labelled_blocks(spark)
    model = page_text.train_block_tree(labelled)
    decided = labelled.select("label", page_text.is_main_text(model, F.struct(*page_text.FEATURES)).alias("main"))
    assert all(r.main == (r.label == 1) for r in decided.collect())
    used = {name for name, weight in zip(page_text.FEATURES, model.featureImportances.toArray()) if weight}
    assert {"words", "link_density", "link_density_before"} <= used


def test_random_pages(text_of):
    rng = random.Random(5)
    beside = ["<nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav>", f"<div class='ad box'>{PROSE}</div>", f"<aside><p>{PROSE}</aside>",
              f"<form><label>Mail</label><input><p>{PROSE}</form>", "<script>var a = '<p>no</p>';</script>", "<!-- <p>no</p> -->"]
    pages, wanted = [], []
    for _ in range(60):
        parts, blocks = [], []
        for _ in range(rng.randrange(1, 9)):
            words = [rng.choice(["one", "<b>two</b>", "a&amp;b", "<a href=/x>three</a>", "<br>four", "&#8364;5"]) for _ in range(rng.randrange(1, 30))]
            tag = rng.choice(["p", "h2", "div", "blockquote"])
            parts.append(f"<{tag}>{'  '.join(words)}" + ("" if tag == "p" and rng.random() < 0.5 else f"</{tag}>") + rng.choice(["", "", *beside]))
            plain = " ".join(words)
            for mark, value in {"<b>": "", "</b>": "", "<a href=/x>": "", "</a>": "", "<br>": "", "&amp;": "&", "&#8364;": "€"}.items():
                plain = plain.replace(mark, value)
            blocks.append(plain)
        frame = rng.choice(beside)
        pages.append(f"<body>{frame}<article>{''.join(parts)}</article>{frame}<footer>{PROSE}</footer>")
        wanted.append("\n".join(blocks))
    assert text_of(pages) == wanted


@pytest.mark.parametrize("unit", ["<p>word", "<li><div>word", "<td><p class=share>word", "</div><a>word"])
def test_time_grows_with_the_page(unit):
    def seconds(n):
        start = time.process_time()
        page_text.page_blocks(unit * n)
        return time.process_time() - start

    assert seconds(20_000) < 25 * max(seconds(2_000), 0.01)
