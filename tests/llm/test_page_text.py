"""Main text of small web pages, all made up for these tests."""

import re
from html import unescape

from boutique.llm.page_text import extract_text, main_text, page_texts

PROSE = "The walk along the river was long and it is not the first time that we had to turn back."


def test_an_article_keeps_all_its_blocks_and_nothing_else():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{x}}</style><script>var a="</p><p>no</p>";</script></head><body>
      <nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>ad</p> --><div class="ad">{PROSE}</div>
      <article><h1>A  title &amp;&nbsp;more</h1><p><b>Bold<br>line<p>{PROSE}</p><p>a | b | c</p><p>THE!! END!!</p>
      <aside>{PROSE}</aside><div id="comments"><p>{PROSE}</p></div><form><label>Mail</label></form></article>
      <footer>&copy; site. {PROSE}</footer></body></html>"""
    assert main_text(html) == f"A title & more Bold line {PROSE} a | b | c THE!! END!!"


def test_names_of_elements_around_the_article_do_not_count():
    page = f'<article><p>{PROSE}</p></article><div class="sidebar"><p>{PROSE}</p></div>'
    for html in (
        f'<html class="sticky-header"><body class="has-sidebar">{page}</body></html>',
        f'<body class="cookies header-fixed"><div class="with-sidebar"><div id="nav-wrapper">{page}</div></div></body>',
        f'<div class="page-sidebar"><main>{PROSE}</main></div>',
        f'<div class="with-sidebar"><p>{PROSE}</p><div class="sidebar">{PROSE}</div></div>',
        f'{page}<div id="comments"><article class="comment"><p>{PROSE}</p></article></div>',
    ):
        assert main_text(html) == PROSE


def test_text_outside_of_teaser_articles():
    teasers = '<article><h3><a href="/a">Another page</a></h3><p>Read on</p></article>' * 3
    assert main_text(f"<div>{PROSE}</div><div>Short.</div><div>{PROSE}</div>{teasers}<div><a href=x>one</a></div>") == f"{PROSE} Short. {PROSE}"
    for text in ("Река была длинной, дорога вдоль неё вела через старый лес к маленькому дому у моста.", "这条河很长沿着河边的路穿过古老的森林一直通向桥边的小房子"):
        assert main_text(f"<div>{text}</div>{teasers}") == text
    assert main_text(f"<div>My site</div><article><h1>Title</h1><p>{PROSE}</p></article><div>Imprint</div>") == f"Title {PROSE}"


def test_pages_inside_one_form_or_without_an_end_of_the_head():
    menu = '<div class="menu"><a href="/a">Home</a></div>'
    assert main_text(f'<form id="aspnetForm" action="/"><input>{menu}<div><p>{PROSE}</p><p>Short.</p></div></form>') == f"{PROSE} Short."
    assert main_text(f"<form><header>Site</header><article><p>{PROSE}</p></article></form>") == PROSE
    assert main_text(f"<div>{PROSE}</div><form><p>{PROSE} {PROSE}</p></form>") == PROSE
    assert main_text('<form class="newsletter"><label>Mail</label></form>') == ""
    for start in "<body>", "<div>", "":
        assert main_text(f"<html><head><meta charset=utf-8><title>T</title><style>p</style>{start}<p>{PROSE}</p>") == PROSE


def test_other_languages_beside_a_menu():
    text = "Река была длинной, дорога вдоль неё вела через старый лес к маленькому дому у моста."
    menu = "<div><a href=/a>Главная</a> <a href=/b>Новости</a></div>"
    for around in "", "form":
        assert main_text(f"<{around or 'div'}>{menu}<div>{text}</div><div>{text}</div></{around or 'div'}>{menu}") == f"{text} {text}"


def test_ids_of_headings_and_sections_are_anchors():
    html = f"""<article><h2 id="related-work">Related work</h2><p>{PROSE}</p><h2 id='market-share'>Market share</h2>
      <section id="social-media"><p>{PROSE}</p></section><section id="comments"><p>{PROSE}</p></section></article>"""
    assert main_text(html) == f"Related work {PROSE} Market share {PROSE}"


def test_formulas_and_stray_quotes():
    formula = "<math><semantics><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow><annotation>a+1</annotation></semantics></math>"
    assert main_text(f'<article><p class="a"">Let {formula} be.</p><p title="x > y" class=b\'>{PROSE}</p></article>') == f"Let a+1 be. {PROSE}"


def test_short_blocks_inherit_without_an_article():
    html = f"<div>{PROSE}</div><div>Short.</div><div>{PROSE}</div><div><a href=x>one</a> <a href=y>two</a></div><div>Tail</div><div><a>three</a></div>"
    assert main_text(html) == f"{PROSE} Short. {PROSE}"


def test_broken_markup_and_odd_pages(spark):
    rows = [
        (1, None, None), (2, "u", ""), (3, "u", "plain text"), (4, None, "<article><p>cut &am"), (5, "u", "<article><p>cut <a hre"),
        (6, "u", "<p>a<b>b</b>c &lt;p&gt; &#233;</p>"), (7, "u", "<script>x"), (8, "u", "<article>" + "<div>" * 5000 + "deep"), (None, "u", "< 3 > 2"),
        (9, "u", "<p title=\"" + "x'" * 20000),
    ]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    expected = {1: "", 2: "", 3: "plain text", 4: "cut &am", 5: "cut", 6: "abc <p> é", 7: "", 8: "deep", None: "< 3 > 2"}
    assert {key: found[key][0] for key in expected} == expected
    assert all(n == len(text) for text, n in found.values())
    assert extract_text(pages.limit(0)).collect() == []


def test_whole_articles_of_the_test_pages(spark, sf_small):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    for r in page_texts(spark, sf_small).collect():
        article = re.sub(r"</article>.*", "", (pages[r.page_id] or "").partition("<article>")[2], flags=re.DOTALL)
        assert r.text == " ".join(unescape(re.sub(r"<[^>]*(>|$)", " ", article)).split())
