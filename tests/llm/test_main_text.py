"""Main text of pages: made-up pages with every kind of surrounding part."""

from __future__ import annotations

from moodtide.llm.main_text import extract_main_text, main_text

STORY = "The first paragraph tells a long story about a river, its banks and the people who live there."
MORE = "A second one goes on for some time, names a few places and ends with a question, doesn't it?"


def test_declared_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
      <header><a href="/">Home</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>River &amp; banks</h1><p><b>{STORY}<br>After  a
      break<p>{MORE}<form><input>Send</form><!-- <p>hidden</p> --></article>
      <aside>Sidebar</aside><section id="comments"><p>{STORY} I liked it. {MORE}</p></section><footer>&copy; x</footer>"""
    assert main_text(page) == f"River & banks {STORY} After a break {MORE}"


def test_undeclared_article_is_the_densest_part():
    links = "".join(f'<li><a href="/{k}">Link number {k} to a page</a></li>' for k in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><h2>Title of it</h2><p>{STORY}</p><p>{MORE}</p></div><div class='footer'>end</div></body>"
    text = main_text(page)
    assert STORY in text and MORE in text and "Link number" not in text and "end" not in text.split()


def test_undeclared_article_keeps_its_title_and_other_sections():
    assert main_text(f"<div><h1>Title</h1><div><p>{STORY}</p><p>{MORE}</p></div></div>") == f"Title {STORY} {MORE}"
    links = "".join(f'<li><a href="/{k}">Link number {k}</a></li>' for k in range(9))
    page = f"""<body><div>My site</div><ul>{links}</ul><div><div><h1>Title</h1><div>By A. Writer</div></div>
      <div><div><p>{STORY}</p><p>{MORE}</p><p>{STORY}</p></div></div><h2>Later</h2>
      <div><div><div><p>{MORE}</p><p>{STORY}</p></div></div></div></div><div>All rights kept</div>"""
    assert main_text(page) == f"Title By A. Writer {STORY} {MORE} {STORY} Later {MORE} {STORY}"


def test_odd_pages(spark):
    pages = [(1, None, "a"), (2, "", "b"), (3, "no tags at all", "c"), (4, "<p>un<b>closed", "d"), (5, "<" * 5000, "e"),
             (6, "<div>" * 3000 + "deep", "f"), (6, "<div>" * 3000 + "deep", "f"), (7, "<!-- never ends", "g"), (8, '<a href="x' * 500, "h")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id int, html string, main_text string")).collect()
    texts = {r.page_id: r.main_text for r in rows}
    assert len(rows) == len(pages)
    assert [texts[k] for k in (1, 2, 3, 4, 6, 7)] == ["", "", "no tags at all", "unclosed", "deep", ""]
