import random

import pytest

from moodwire.llm.page_text import extract_text, main_text, shared

MENU = "<nav><ul><li><a href='/a'>{}</a></li><li>Two</li></ul></nav>"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "p", "k") for i, (url, html) in enumerate(rows)],
                                 "page_id long, url string, html string, place string, keys string")


def texts(spark, rows):
    found = extract_text(pages(spark, rows)).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


@pytest.mark.parametrize("most_bytes", [None, 0])
def test_template_without_markup_is_found_by_comparison(spark, monkeypatch, most_bytes):
    if most_bytes is not None:  # as for very many hosts
        monkeypatch.setattr("moodwire.llm.page_text.BROADCAST_BYTES", most_bytes)
    page = "<body><div>Welcome to our site</div><div><p>{}</p><p>{}</p></div><div>All rights reserved</div></body>"
    rows = [(f"http://h.example/news/{i}", page.format(f"First {i}", f"Second {i}")) for i in range(4)]
    assert texts(spark, rows) == [f"First {i}\nSecond {i}" for i in range(4)]


def test_more_template_than_text(spark):
    page = "".join(f"<div>Menu entry {i}</div>" for i in range(6)) + "<p>One {0}</p><p>Two {0}</p><p>Three {0}</p><p>Four {0}</p>"
    rows = [(f"http://h.example/news/{i}", page.format(i)) for i in range(3)]
    assert texts(spark, rows) == [f"One {i}\nTwo {i}\nThree {i}\nFour {i}" for i in range(3)]


def test_articles_stay_whole(spark):
    page = MENU + "<div class='ad'>Buy {}</div><article><h1>Title</h1><p>Same &amp; <b>bold<br>text<p>Own {}</p></article><div>about {}</div><footer>&copy; {}</footer>"
    rows = [(f"http://h.example/{i}/", page.format(*[i] * 5)) for i in range(3)]
    rows += [("http://alone.example/x", page.format(*"99999"))]
    assert texts(spark, rows) == [f"Title\nSame & bold text\nOwn {i}" for i in (0, 1, 2, 9)]


def test_text_beside_the_article_stays_unless_shared(spark):
    names = ["red", "green", "blue"]
    page = "<div>Our site</div><div>Headline {0}</div><article><p>Text {0}</p></article><div>Body {0}</div><div>Page 1{1}</div>"
    rows = [(f"http://h.example/news/{x}", page.format(x, i)) for i, x in enumerate(names)]
    assert texts(spark, rows) == [f"Headline {x}\nText {x}\nBody {x}" for x in names]


def test_copies_are_no_template(spark):
    page = "<p>The whole text</p><p>of a page</p>"
    assert texts(spark, [("http://h.example/a/1", page), ("http://h.example/a/2", page)]) == ["The whole text\nof a page"] * 2


def test_odd_pages(spark):
    rows = [(None, None), ("", ""), ("no url", "<p>text"), ("http://h.example", "<script>if (a < b) x()</script><p>a\n  b</p><!-- c --><style>p{}</style>"),
            ("http://h.example/%", "<div id=sidebar>x</div><section class='reader comments'><p>y</p></section>&lt;z&gt; <em>w</em>ord</b>"),
            ("http://h.example/long", "<p>" + "word " * 50_000)]
    assert texts(spark, rows) == ["", "", "text", "a b", "<z> word", ("word " * 50_000).strip()]
    assert extract_text(pages(spark, rows[:1]).limit(0)).count() == 0


def test_forms_and_headers_are_no_text():
    html = "<header>Site</header><main><header><h1>Title</h1></header><p>Text</p><form>Name <input> <button>Send</button></form></main><aside>More</aside>"
    assert main_text(html, []) == "Title\nText"


def test_names_never_hide_the_article():
    article = "<h2 id='search-results'>Results</h2><h2 id='search'>Search</h2><p>Text of the article</p>"
    want = "Results\nSearch\nText of the article"
    for page in ("<main class='has-sidebar'>{}</main>", "<div id='content' class='no-sidebar'>{}</div>", "<main class='widget'>{}</main>",
                 "<div class='widget'><div class='ad'>Buy</div><article>{}</article></div>"):
        assert main_text(page.format(article), []) == want
    assert main_text(f"<div>{article}</div><div class='related'><article>More</article></div>", []) == want


def test_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = next_row(row, x, b)
        return row[-1]

    def next_row(last, x, b):
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
        return row

    rng = random.Random(13)
    for _ in range(300):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 9))] for _ in range(2))
        found, rest = sorted(shared(a, b)), iter(b)
        assert len(found) == length(a, b)
        assert all(a[i] in rest for i in found)
