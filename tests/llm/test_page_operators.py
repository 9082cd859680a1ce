"""Page text and URL rules on small made-up pages."""

from itertools import combinations

from tessera.llm import page_text, url_rules

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="ad">Buy!</div><article><h1>Caf&eacute; &amp; bar</h1><p><b>First
 line<br>goes on<p>Second</p><section id="comments"><p>Nice!</p></section></article><footer>&copy; x</footer>"""


def pages(spark, *rows):
    return spark.createDataFrame([(i, url, html) for i, (url, html) in enumerate(rows)], "page_id long, url string, html string")


def test_article_text_without_other_parts(spark):
    rows = page_text.extract_text(pages(spark, ("http://a.example/1", PAGE), (None, None), ("x", ""), ("http://a.example/2", PAGE))).collect()
    text = {r.page_id: r.text for r in rows}
    assert text == {0: "Café & bar\nFirst line goes on\nSecond", 1: "", 2: "", 3: text[0]}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_left_out_elements_without_end_tag_end_where_html_ends_them():
    text = lambda html: [line.text for line in page_text.page_lines(html)]
    article = "<article><p>Text</article>"
    assert text('<p class="notice">x<p>Text</p>') == ["Text"]
    assert text('<div><p class="notice">x</div>Text') == ["Text"]
    assert text(f'<ul><li class="menu">a<ul><li>b<li>c</ul>d<li class="menu">e</ul>{article}') == ["Text"]
    assert text(f'<dl><dt class="menu">a<dd>b</dl>{article}') == ["b", "Text"]
    assert text(f'<table><tr class="menu"><td>a<table><tr><td>b</table>c<tr><td class="ad">d<td>e</table>{article}') == ["e", "Text"]


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda own: f"<body><p>Welcome</p><p>{own}</p><p>All rights reserved</p>"
    found = page_text.extract_text(pages(spark, ("http://a.example/x/1", page("one")), ("http://a.example/x/2", page("two")), ("http://b.example/x/1", page("alone"))).coalesce(1))
    text = {r.page_id: r.text for r in found.collect()}
    assert (text[0], text[1], text[2]) == ("one", "two", "Welcome\nalone\nAll rights reserved")


def test_names_that_only_mention_a_part_leave_nothing_out():
    text = lambda html: [line.text for line in page_text.page_lines(html)]
    article = '<article><p class="share-price">Text</p></article>'
    for start in ('<div class="content has-sidebar">', '<div id="page" class="no-sidebar">', '<div class="site-footer"><div>', '<div class="menu">Home'):
        assert text(f"{start}{article}</div>")[-1] == "Text"
    comments = '<section id="comments"><article class="comment">Nice!</article></section>'
    assert text(f'<div class="site-footer">x</div>{article}{comments}<div class="Cookie_Notice">y</div>') == ["Text"]


def test_copies_of_a_page_keep_their_own_lines(spark):
    page = lambda own: f"<body><p>Welcome</p><p>{own}</p>"
    found = page_text.extract_text(pages(
        spark, ("http://a.example/x/1", page("one")), ("http://a.example/x/1?again", page("one")), ("https://a.example/x/1", page("one")),
        ("http://a.example/x/2", page("two")), ("http://c.example/", page("alone")), ("http://c.example/", page("alone")),
    ).coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {0: "one", 1: "one", 2: "one", 3: "two", 4: "Welcome\nalone", 5: "Welcome\nalone"}


def test_shared_lines_are_a_longest_common_subsequence():
    for ours, theirs in (("abcab", "bacba"), ("", "ab"), ("aaa", "aa"), ("xaybz", "ab"), ("abc", "xyz")):
        place = sorted(page_text.shared_lines(list(ours), list(theirs)))
        common = lambda s, t: any("".join(c) == s for c in combinations(t, len(s)))
        best = max(n for n in range(len(ours) + 1) if any(common("".join(c), theirs) for c in combinations(ours, n)))
        assert len(place) == best and common("".join(ours[i] for i in place), theirs)


def test_rules_and_links_decide(spark):
    link = '<link href="{}" rel="canonical">'
    refresh = '<META HTTP-EQUIV="refresh" content="0; url={}">'
    rows = url_rules.judge_pages(pages(
        spark,
        ("https://Shop.example.ORG/es/1?q#f", None),
        ("http://a.example.com/fr/2", link.format("http://x.example.org/es/")),
        ("http://a.example.net/3", link.format("http://b.example.net/4")),
        ("http://b.example.net/4#top", refresh.format("//c.example.com/de/5")),
        ("http://d.example.net/6", ""),
        (None, None),
        ("no address", None),
        ("http://e.example.net/7", link.format("/8")),
        ("http://e.example.net/8", link.format("http://q.example.org/en/9")),
    )).collect()
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in rows}
    assert found == {
        0: ("shop.example.org", "example.org/es/", "block"),
        1: ("a.example.com", "com/fr/", "allow"),
        2: ("a.example.net", None, "block"),
        3: ("b.example.net", None, "block"),
        4: ("d.example.net", None, "allow"),
        5: ("", None, "allow"),
        6: ("", None, "allow"),
        7: ("e.example.net", None, "allow"),
        8: ("e.example.net", None, "allow"),
    }


def test_canonical_links_hide_no_redirect_and_relative_links_count(spark):
    both = '<link rel="canonical" href="http://a.example.net/x/1"><meta http-equiv="refresh" content="0; url={}">'
    rows = url_rules.judge_pages(pages(
        spark,
        ("http://a.example.net/x/1", both.format("http://c.example.com/de/5")),
        ("http://b.example.net/x/y/1", '<link rel="canonical" href="../page2.html?a=1">'),
        ("http://b.example.net/x/page2.html?a=1", '<link rel="canonical" href="http://c.example.com/de/6">'),
        ("http://d.example.net", '<link rel="canonical" href="page3.html">'),
        ("http://d.example.net/page3.html", '<link rel="canonical" href="http://c.example.com/de/7">'),
    )).collect()
    assert {r.page_id: r.verdict for r in rows} == dict.fromkeys(range(5), "block")


def test_pages_without_an_address_pass_no_verdict_on(spark):
    link = '<link rel="canonical" href="{}">'
    rows = url_rules.judge_pages(pages(
        spark,
        (None, link.format("http://c.example.com/de/5")),
        (None, link.format("http://ok.example.net/x")),
        ("no address", link.format("http://c.example.com/de/5")),
        ("http://ok.example.net/x", ""),
    )).collect()
    assert {r.page_id: r.verdict for r in rows} == dict.fromkeys(range(4), "allow")
