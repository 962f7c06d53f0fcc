"""Main-text extraction on pages made up for the tests, and its least cut against all labellings."""

import itertools
import random

from queuecast.llm import pages

LONG = "This sentence belongs to the story, and it is long enough to read like one. Another follows it. "

PAGES = {
    None: "", "": "", "plain &amp; simple&nbsp;text": None, "<p>cut off &am": None, "<script>var x = '<p>no</p>'": "",
    f"""<body class="has-sidebar"><header><h1>The Site</h1><nav><a href="/">Home</a></nav></header>
    <div class="cookie-notice">We use cookies.</div><form action="/"><input name="q">Search here<button>Go</button></form>
    <main><div class="breadcrumbs">Home &gt; News</div>
      <article class="post"><header><h2>A <i>small</i>  title</h2></header><p>First&nbsp;line<br>second <b>li</b>ne &lt;here&gt;
        <p>Yes.<aside>Read this too</aside><div class="ad">Buy!</div><ul><li>one<li>two</ul><!-- <p>hidden</p> -->
        <style>p {{}}</style>{LONG}</article>
      <section id="comments"><article class="comment"><p>{LONG}</p></article></section></main>
    <div id="rightSidebar"><p>{LONG}</p></div><footer>&copy; us</footer></body>""":
        "A small title First line second line <here> Yes. one two " + LONG.strip(),
    f"<form id=page><div><a href=1>One</a> <a href=2>Two</a></div><article>Short</article><p>{LONG}</form>": "Short",
    "<div>" * 3000 + "<article>deep</article>": "deep",
}


def test_pages():
    for html, text in PAGES.items():
        if text is not None:
            assert pages.main_text(html) == text, html
    blocks = pages.BlockReader("a &amp; b&nbsp;c<p>d &am").blocks
    assert [x.text for x in blocks] == ["a & b c", "d &am"]


def test_unmarked_page_with_learned_weights(spark):
    plain = f"<div><a href=1>Home</a></div><div><a href=2>News of today</a></div><div><p>{LONG}</p><p>{LONG}</p></div><div><a href=3>Imprint</a></div>"
    marked = [(i, f"<nav><a href={i}>Go to {i}</a><a href=x>More</a></nav><article><h1>Story {i}</h1><p>{LONG * (i % 5 + 1)}</p></article>", "clash")
              for i in range(60)]
    rows = spark.createDataFrame([*marked, (60, plain, "clash"), (60, plain, "clash"), (None, None, None)], "page_id long, html string, text string")
    found = pages.extract_text(rows, pages.train(rows)).where("page_id = 60 or page_id is null").collect()
    assert sorted(r["text"] for r in found) == ["", *2 * [f"{LONG}{LONG}".strip()]]
    assert pages.train(rows.limit(0)) == list(pages.UNTRAINED) and pages.extract_text(rows.limit(0)).count() == 0


def test_least_cut():
    draw = random.Random(5)
    for _ in range(300):
        size = draw.randint(1, 8)
        costs = [draw.randint(-9, 9) for _ in range(size)]
        edges = [(a, b, draw.randint(0, 6)) for a, b in itertools.combinations(range(size), 2) if draw.random() < 0.5]

        def price(side):
            return sum(abs(c) for i, c in enumerate(costs) if (c > 0) != (i in side) and c) + sum(w for a, b, w in edges if (a in side) != (b in side))

        best = min(price({i for i in range(size) if bits >> i & 1}) for bits in range(1 << size))
        assert price(pages.source_side(costs, edges)) == best
