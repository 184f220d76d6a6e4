"""Main text of web pages. All pages here are made up for the tests."""

from windlytics.llm.html_text import extract_main_text, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a>b">One</a><li>Two</ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>no</p> --><div id='sidebar'><p>Side</p></div>
<article><header><h1>Head &amp;   line</h1></header><p>First <b>bold</b>&nbsp;word<br>next<p>Second &lt;tag&gt;
line<script>var a = "</p>";</script></p><ul><li>x<li>y</ul><form><p>Mail</p></form><pre>a
  b</pre><section class="comments"><p>Nice!</p></section></article><aside>More</aside><footer>&copy;</footer></body></html>"""


def texts(page):
    return [text for _, text in page_blocks(page)]


def test_article_only():
    assert texts(PAGE) == ["Head & line", "First bold word next", "Second <tag> line", "x", "y", "a b"]


def test_broken_and_empty_pages():
    assert texts(None) == texts("") == texts("<!-- open <p>x") == texts("<script>x") == []
    assert texts("plain") == ["plain"]
    assert texts("<p>a<p>b</div></p>c < d <b>e") == ["a", "b", "c < d e"]
    assert texts("<p " + "a='" * 3000 + ">x") != []
    assert len(texts("<div>" * 3000 + "deep")) == 1


def test_article_in_a_noise_named_wrapper():
    story = "<article><h1>Head</h1><p>A story</p><form><p>Mail</p></form></article>"
    side = "<div class=sidebar><article><p>Teaser</p></article></div>"
    for page in (f'<div class="content-sidebar-wrap"><p>Top</p>{story}{side}</div>', f'<div class="page no-sidebar">{story}</div>{side}',
                 f"<form id=f><div>Menu</div>{story}</form>", f"<form><div class=menu>Menu</div><main>{story}</main></form>",
                 f"<main><div class=no-sidebar>{story}</div></main>", f"<div class=has-comments><main>{story}</main></div>"):
        assert texts(f"<body>{page}</body>") == ["Head", "A story"], page
    assert texts(f"<div class=content-sidebar-wrap>{side}{story}</div>")[-2:] == ["Head", "A story"]
    assert texts(f"<div class=menu>{story}<article>More</article></div>") == ["Head", "A story", "More"]


def test_comments_built_of_articles_stay_out():
    reply = "<article><p>Nice!</p></article>"
    assert texts(f"<p>Text</p><div class=comments>{reply * 2}</div>") == ["Text"]
    assert texts(f"<article>Text</article><section><article class='comment even'>{reply}</article></section>") == ["Text"]
    assert texts(f"<div class=no-sidebar><article>Text</article><ol id=comments><li>{reply}</ol></div>") == ["Text"]


def test_frame_of_a_site_is_removed(spark):
    rows = [(i, f"http://a.example/{i}", f"<body><div class=x7>Always the same words</div><div class=main><p>Story {i} tells of {i * 7}</p>"
             f"<p>Common closing line</p></div><div class=k2>Printed by the same press</div></body>", 0) for i in range(30)]
    rows += [(100 + i, "http://b.example/", "<body><p>One page many times</p></body>", 0) for i in range(20)]
    rows += [(200, None, "<div>Without host</div>", 0), (201, "http://c.example", None, 0)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, low int")
    got = {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()}
    assert len(got) == len(rows)
    assert got[3] == "Story 3 tells of 21\nCommon closing line"
    assert got[100] == "One page many times" and got[200] == "Without host" and got[201] == ""
    assert extract_main_text(frame.limit(0)).count() == 0


def test_articles_copied_over_a_site_stay(spark):
    story = lambda i: f"<h1>Title {i}</h1>" + "".join(f"<p>Part {k} of story {i} goes on for a while</p>" for k in range(6))
    page = lambda n, i, more="": f"<body><!-- {n} --><div class=x7>Read on paper too</div><article>{story(i)}{more}</article></body>"
    few = [(n, "http://few.example/", page(n, min(n, 1))) for n in range(5)]
    many = [(100 + n, "http://many.example/", page(n, max(0, n - 40), "<div class=k2>Printed by us</div>")) for n in range(60)]
    near = [(200 + n, "http://near.example/", page(n, max(0, n - 40), f"<p>Seen {n} times</p>")) for n in range(60)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(few + many + near, "page_id bigint, url string, html string")).collect()}
    whole = lambda i: "\n".join([f"Title {i}", *(f"Part {k} of story {i} goes on for a while" for k in range(6))])
    assert all(got[n].endswith(whole(min(n, 1))) for n in range(5))
    assert all(got[100 + n] == whole(max(0, n - 40)) for n in range(60))
    assert all(got[200 + n].endswith(f"{whole(max(0, n - 40))}\nSeen {n} times") for n in range(60))
