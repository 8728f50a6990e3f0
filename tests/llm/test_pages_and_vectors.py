"""Web page text and vector links against plain versions."""

import numpy as np

from rarefit.llm import embedding_dedup, html_wrapper


def test_article_text(spark):
    """Made-up pages of two hosts: one marks its article, the other does not."""
    marked = (
        '<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>'
        "<article><h1>Title {0}</h1><p>One &amp; t<b>w</b>o<p>three\n  {0}<script>var x='</p>';</script><ul><li>a<li>b</ul></article>"
        '<section class="comments"><p>Nice!</p></section><footer>Imprint'
    )
    plain = (
        '<body><div class="top">My site</div><div><a href="1">first link</a> <a href="2">second link</a></div><div id="c"><h2>Head {0}</h2>'
        "<p>Long text of page {0} goes here.</p><p>More of it, {0} times.</p></div><div>All rights reserved</div></body>"
    )
    rows = [(i, f"http://a.example/{i}", marked.format(i)) for i in range(4)] + [(10 + i, f"https://b.example:80/{i}", plain.format(i)) for i in range(4)]
    rows += [(20, None, "<p>no host</p>"), (21, "http://a.example/x", None), (22, "http://a.example/y", ""), (23, "http://c.example/", "only text &lt;here&gt;")]
    got = {r.page_id: r for r in html_wrapper.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i].text == f"Title {i} One & two three {i} a b"
        assert got[10 + i].text == f"Head {i} Long text of page {i} goes here. More of it, {i} times."
    assert [got[i].text for i in (20, 21, 22, 23)] == ["no host", "", "", "only text <here>"]
    assert all(r.n_chars == len(r.text) for r in got.values())


def _texts(pages):
    whole = None
    for page in pages:
        new = html_wrapper.wrapper_of(html_wrapper.parse(page), page)
        whole = html_wrapper.join(whole, new) if whole else new
    return [html_wrapper.extract(html_wrapper.parse(p), html_wrapper.content_rules(whole)) for p in pages]


def test_names_of_layout_boxes():
    """Made-up pages; the box around the article is named after what stands beside it."""
    for name in ("content has-sidebar", "sidebar-layout", "no-comments"):
        for tag in ("article", "div"):
            page = f'<body><div class="{name}"><{tag}><p>The text of page {{0}}.</p></{tag}><div class="comments">Nice!</div></div></body>'
            assert _texts([page.format(i) for i in range(4)]) == [f"The text of page {i}." for i in range(4)]


def test_text_beside_the_largest_part():
    """Made-up pages without an article element: a heading beside the text, copies, and texts with the same opening."""
    page = "<body><h1>Head {0}</h1><div><p>Long text of page {0}, much longer than its head.</p><p>More {0}.</p></div><div class=imprint>Our site</div></body>"
    assert _texts([page.format(i) for i in range(4)]) == [f"Head {i} Long text of page {i}, much longer than its head. More {i}." for i in range(4)]
    assert _texts(["<body><p>One text.</p></body>"] * 4) == ["One text."] * 4
    same = "same words " * 30
    assert _texts([f"<body><p>{same}{i}</p></body>" for i in range(4)]) == [f"{same}{i}" for i in range(4)]


def test_unusual_markup():
    """Made-up pages: a form around everything, anchors named like page furniture, stray quotes, custom elements, very deep nesting."""
    whole = '<body><form id="aspnetForm"><nav>Menu</nav>{}<footer>Imprint</footer></form></body>'
    article = "<article><h1>Head {0}</h1><p>The text of page {0}.</p></article>"
    assert _texts([whole.format(article.format(i)) for i in range(4)]) == [f"Head {i} The text of page {i}." for i in range(4)]
    plain = "<div><h1>Head {0}</h1><p>The text of page {0}, without an article element.</p></div>"
    assert _texts([whole.format(plain.format(i)) for i in range(4)]) == [f"Head {i} The text of page {i}, without an article element." for i in range(4)]
    cases = {
        '<h2 id="search">Search</h2><section id="discussion"><p>We discuss.</p></section>': "Search We discuss.",
        '<p>Text.</p><form><p>Your name</p></form><section id="comments"><p>Nice!</p></section>': "Text.",
        '<p>One <img alt="5" tall"> two</p><p title="a > b">three "four"</p>': 'One two three "four"',
        "<title-card>Card</title-card><p>Text.</p>": "Card Text.",
        "<div>" * 3000 + "<p>a</p><p>b</p>" + "</div>" * 3000 + "c": "a b c",
        "<b>" * 3000 + "a" + "</b>" * 3000 + "b": "ab",
        "<nav>" * 3000 + "menu" + "</nav>" * 3000 + "<p>a</p>": "a",
        "<div>" * 300 + "<p>a</p><nav>menu</nav><p>b</p>" + "</div>" * 300: "a b",
    }
    for page, text in cases.items():
        assert _texts([f"<body><article>{page}</article></body>"]) == [text]


def test_wrapper_groups():
    one = html_wrapper.wrapper_of(html_wrapper.parse("<body><h2>a</h2><p>b</p><h2>c</h2><p>d</p></body>"))
    two = html_wrapper.wrapper_of(html_wrapper.parse("<body><h2>a</h2><p>b</p><hr><table><tr><td>x</table></body>"))
    body = html_wrapper.join(one, two)[html_wrapper.PARTS][0]
    signs = [(p[html_wrapper.SIGN], p[html_wrapper.REPEATED], p[html_wrapper.OPTIONAL]) for p in body[html_wrapper.PARTS]]
    assert signs == [("h2", True, False), ("p", True, False), ("table", False, True)]


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)  # so that one group spans several blocks
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(32)
    x = [*(centre + 0.15 * rng.standard_normal((150, 32))), *rng.standard_normal((300, 32))]
    x += [x[0], x[0] * 1e-3, x[200], x[201] + 0.2 * rng.standard_normal(32)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [1.0, None]), (904, [float("nan")] * 32), (905, [float("inf")] * 32), (906, [1.0, 2.0])]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        new = np.array([label[row].min() for row in linked])
        if (new == label).all():
            break
        label = new
    true = linked.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum()
    assert np.mean([got[i].component_id == label[i] for i in range(len(x))]) > 0.99
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
