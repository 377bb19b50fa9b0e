"""Web page operators. All pages are made up for the test."""

from __future__ import annotations

import hashlib

from loyaltyspark.llm import page_text, web_archive

ARTICLE = "<h1>A  title</h1><p>First paragraph with &lt;some&gt; text\n of a fair length, so that it counts.<p>Second one, also long enough to be content, with <b>bold</b> words.<p>Ok."
TEXT = "A title\nFirst paragraph with <some> text of a fair length, so that it counts.\nSecond one, also long enough to be content, with bold words.\nOk."


def test_main_text_leaves_out_everything_around_the_article():
    around = '<nav><a href="/">Home</a></nav><div class="ad">Buy now, this is a long advert with many words in it.</div>'
    after = '<section id="comments"><p>I disagree with all of this, and at some length as well.</section><footer>&copy; us</footer><script>var a = "</p>";</script>'
    for element in ("article", "main", "div"):
        page = f"<html><head><title>t</title></head><body>{around}<{element}>{ARTICLE}</{element}>{after}</body></html>"
        assert page_text.main_text(page) == TEXT
    assert page_text.main_text(f"<article>{ARTICLE}") == TEXT
    assert [page_text.main_text(x) for x in (None, "", "<nav>menu</nav>", "<p", "plain")] == ["", "", "", "", "plain"]


def test_main_text_has_every_part_of_the_content():
    lines = [f"Paragraph {k} is written at some length, so that it counts as content of the page." for k in range(12)]
    texts = [f"<p>{line}</p>" for line in lines]
    menu = '<nav><a href="/">Home</a></nav>'
    articles = f"<body>{menu}<main><article>{''.join(texts[:7])}</article><article>{''.join(texts[7:])}</article></main></body>"
    beside = f"<body>{menu}<div>{texts[0]}<div>{''.join(texts[1:11])}</div>{texts[11]}</div></body>"
    assert page_text.main_text(articles) == page_text.main_text(beside) == "\n".join(lines)


def test_class_names_are_only_hints():
    body = ARTICLE[ARTICLE.index("<p>"):]
    comments = f'<div id="comments"><article class="comment">{"I disagree with all of this, at some length. " * 9}</article></div>'
    aside = '<div class="sidebar">Some other things that one may want to read after this.</div>'
    pages = (
        f'<div class="layout with-sidebar"><article>{ARTICLE}</article>{aside}</div>',
        f'<div class="content sidebar"><article>{ARTICLE}</article></div>{aside}',
        f'<article class="post comments-open">{ARTICLE}</article>{comments}',
        f'<article><p class="disclaimer">Paid for by somebody else.{ARTICLE}</article>',
        f'<article><div class="article-header"><h1>A title</h1></div>{body}</article>',
        f'<div><div class="article-header"><h1>A title</h1></div>{body}</div>{comments}',
    )
    for page in pages:
        assert page_text.main_text(f"<body>{page}</body>") == TEXT


def test_unmarked_menus_and_adverts_are_left_out():
    links = [f'<a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")]
    advert = "<div>Buy now, this is a long advert with many words in it.</div>"
    for menu in (f"<div>{' '.join(links)}</div>", f"<div><ul><li>{'<li>'.join(links)}</ul></div>"):
        assert page_text.main_text(f"<body>{menu}{advert}<div>{ARTICLE}</div>{advert}</body>") == TEXT


def test_unclosed_elements_stand_side_by_side():
    for opening, tag in (("<table><tr>", "<td>"), ("<ul>", "<li>"), ("<dl>", "<dd>"), ("", "<p>")):
        page = page_text.PageBlocks()
        page.feed(opening + f"{tag}cell" * 500)
        assert len(page._open) <= 4
        assert page_text.main_text(opening + f"{tag}cell" * 500) == "\n".join(["cell"] * 500)


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, None, f"<article>{ARTICLE}</article>", 0), (2, "u", None, 0)], "page_id bigint, url string, html string, text int")
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_pages(pages).collect()} == {1: (TEXT, len(TEXT)), 2: ("", 0)}
    assert page_text.extract_pages(pages.where("false")).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long, other = "é\r\n\r\n" + "x" * 200, "WARC/1.1\r\n" * 30
    rows = [(1, "http://a/\n1", "short"), (2, None, "short"), (3, "http://b", long), (4, "http://c", long), (5, "http://d", None), (6, "http://e", other), (7, "http://f", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    found = {r["page_id"]: r for r in web_archive.archive_pages(pages).collect()}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (found[key]["payload_bytes"], found[key]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {4: 3, 7: 3}
    index = web_archive.write_archives(pages, str(tmp_path))
    chosen = web_archive.read_records(index.where("page_id IN (3, 6)"), str(tmp_path), with_payload=True).collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in chosen} == {"3": long, "6": other}
    assert web_archive.archive_pages(pages.where("false")).count() == 0


def test_neighbouring_ranges_are_read_together():
    gap = web_archive.GAP_BYTES
    assert list(web_archive.join_ranges([(500, 10), (0, 100), (510 + gap + 1, 5)])) == [[(0, 100), (500, 10)], [(510 + gap + 1, 5)]]
