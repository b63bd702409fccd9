import pytest

from marketlens.llm.extraction import extract_text, main_text

ARTICLE = "<h1>Title</h1><p>First &amp; long enough\n  paragraph.<br><p>Ab.</p><p><a href=x>Linked</a></p>"
TEXT = "Title\nFirst & long enough paragraph.\nAb.\nLinked"


@pytest.mark.parametrize("page, text", [
    ("", ""), ("   ", ""), ("<nav>menu</nav>", ""), ("plain words", "plain words"),
    (f"<article>{ARTICLE}</article>", TEXT),
    (f"<title>no</title><script>var t='</p>';</script><style>p{{}}</style><article>{ARTICLE}", TEXT),
    (f"<nav><ul><li><a href=/>Home</a></ul></nav><div class='ad'>{'Buy this. ' * 90}</div><article>"
     f"{ARTICLE}</article><section id=comments><p>{'Nice! ' * 200}</p></section>"
     f"<footer>&copy; {'x ' * 900}", TEXT),
    (f"<nav>never closed<article>{ARTICLE}</article>", TEXT),
    (f"<article>{ARTICLE}<aside>More</aside><div class='ad big'>Buy<div>now</div></div><p>End</article>",
     TEXT + "\nEnd"),
    (f"<header>Site</header><div>{ARTICLE.replace('<a href=x>Linked</a>', 'Last')}</div><ul>"
     "<li><a href=1>Other story</a><li><a href=2>And another</a></ul><footer>Legal</footer>",
     TEXT.replace("Linked", "Last")),
    ("<p>1 < 2 &lt;b&gt; &#233;&nbsp;&nbsp;&eacute; &unknown; <!-- gone --> x</p>",
     "1 < 2 <b> é é &unknown; x"),
    ("<article>" + "<p>word</p>" * 20_000, "\n".join(["word"] * 20_000)),
    (f"<div>{ARTICLE.replace('<a href=x>Linked</a>', 'Last')}<aside>More</aside><p>Next part.</p><nav>Menu</nav>"
     "<ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul><p>End.</p></div>",
     TEXT.replace("Linked", "Last") + "\nNext part.\nEnd."),
    ("<p>Before.</p><p><a href=x>Linked</a></p><p>After.</p>", "Before.\nLinked\nAfter."),
    ("<article><h2 id='related-work'>Related work</h2><p>a</p><section id=social-impact><p>b</p></section>"
     "<section id=search><h2>Search</h2><p>c</p></section><h2 id=share>Share</h2><div class='share'>Post</div>"
     "<p class=search-trees>d</p></article>", "Related work\na\nb\nSearch\nc\nShare\nd"),
    ("<article><p class=notice>Note<p>Text<div><p class=ad>Buy</div>More<ul><li class=ad>Buy<ul><li>now</ul>"
     "today<li>One<li class=ad>Buy</ul><p>End</article>", "Text\nMore\nOne\nEnd"),
    *((f"<div class='{name}'><p>Text.</p><div class=sidebar>More</div><p>End.</p></div>", "Text.\nEnd.")
      for name in ("page has-sidebar", "no-sidebar")),
    ("<body><form action=/><nav>Menu</nav><h1>Title</h1><p>Text.</p></form>", "Title\nText."),
    ("<div class=search-page><p>Text.</p></div>", "Text."),
    *((f"<article><p>Text</p><div class={name}><p>Other</div><p>End</article>", "Text\nEnd") for name in (
        "comment-list", "user-comments", "related-posts", "share-buttons")),
    ("<main><p>Text</p><div class=cookie-notice>We use cookies</div></main>", "Text"),
    ("<article><p>Text</article><section class=comments><article><p>Nice!</article><article>Me too</article>"
     "</section>", "Text"),
    ("<article><p>Text</article><aside><article><h3>Teaser</h3></article><article>Another</article></aside>",
     "Text"),
    ("<form><nav>Menu</nav><article><p>Text</article></form>", "Text"),
    ("<article><header><h1>Heading</h1></header><p>Te<b>x</b>t</article>", "Heading\nText"),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "t"), (None, "u", "<p>a</p>", "t"), (1, None, None, "t")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [
        (1, None, ""), (1, None, ""), (None, "u", "a")]
    assert extract_text(pages.limit(0)).count() == 0
