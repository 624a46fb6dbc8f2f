"""Tests for HTML link extraction. All pages and hosts are synthetic."""

from collections import defaultdict
from html.parser import HTMLParser

import pytest

from fleetgauge.operators.links import extract_links
from fleetgauge.plans.deliveries.downloads import pdf_download_manifest
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.tables import make_df

PAGES = {
    "<A\n HREF = '/a.pdf'><a href=/b.pdf ><a/href=\"/c.pdf\"/>": [
        "/a.pdf",
        "/b.pdf",
        "/c.pdf",
    ],
    '<a title="x > y" class=z href="/a.pdf" href="/second.pdf">': ["/a.pdf"],
    "<a href href=/a.pdf><a data-href=/b.pdf><area href=/c.pdf><a hreflang=/d.pdf>": [],
    '<a href="/a.PDF"><a href="/b.pdf "><a href="/c.pdf#p2"><a href=/d.pdf/>': [],
    "<p title='<a href=/a.pdf>'><a title=' href=/b.pdf '>": [],
    "<!-- <a href=/a.pdf> --><!--><a href=/b.pdf><!-- --!><a href=/c.pdf>": [
        "/b.pdf",
        "/c.pdf",
    ],
    "<!-- never closed <a href=/a.pdf>": [],
    "<SCRIPT>'<a href=/a.pdf></scripts>'</script ><a href=/b.pdf>": ["/b.pdf"],
    "<script><!--<script></script><a href=/a.pdf>--></script><a href=/b.pdf>": [
        "/b.pdf"
    ],
    "<script><!-- </script><a href=/a.pdf>": ["/a.pdf"],
    "<textarea><a href=/a.pdf></TEXTAREA><style><!--</style><a href=/b.pdf>": [
        "/b.pdf"
    ],
    "1 < 2 <a href=/a.pdf><?x <a href=/b.pdf><a href=/never-closed.pdf ": ["/a.pdf"],
    '<a title="never closed><a href=/a.pdf>': [],
    '<a href="/m&aring;l&amp;&#230;&#xF8;&amp;amp;&period;pdf">': ["/mål&æø&amp;.pdf"],
    '<a href="/?a&copy=1&copyright&copy.pdf">': ["/?a&copy=1&copyright©.pdf"],
    f'<a href="/&#{"9" * 5000};\r\n.pdf">': ["/\N{REPLACEMENT CHARACTER}\n.pdf"],
    None: [],
}


def test_extracts_links_only_from_valid_anchor_tags(spark):
    pages = [(f"http://{index}.example", html) for index, html in enumerate(PAGES)]
    expected = [(url, url + href) for url, html in pages for href in PAGES[html]]
    assert_same_rows(
        extract_links(make_df(spark, "link_pages", pages), ".pdf"), expected
    )


def test_relative_hrefs_are_appended_to_origin(spark):
    html = "<a href=http://b.example/1.pdf><a href=2.pdf>"
    pages_df = make_df(
        spark, "link_pages", [("https://a.example/x/y", html), ("no slashes", html)]
    )
    links = {link for _, link in collect_rows(extract_links(pages_df, ".pdf"))}
    assert links == {
        "http://b.example/1.pdf",
        "https://a.example2.pdf",
        "no slashes2.pdf",
    }


def test_large_page_is_fully_parsed(spark):
    repeats = 200_000
    parts = ["<p", " a=b" * repeats, "><!--", "-x" * repeats, "-->"]
    parts += ["<script><!--", "<a " * repeats, "</script>"]
    html = "".join([*parts, "<a", " x" * repeats, " href=/last.pdf>"])
    pages_df = make_df(spark, "link_pages", [("http://a", html)])
    assert collect_rows(extract_links(pages_df, ".pdf")) == [
        ("http://a", "http://a/last.pdf")
    ]


class AnchorParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.targets = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.targets.append(dict(reversed(attrs)).get("href") or "")


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_manifest_matches_reference_html_parser(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    pages_by_link = defaultdict(set)
    for url, html in fetch_sql_rows(
        input_dir, "FROM link_pages WHERE html IS NOT NULL"
    ):
        for href in AnchorParser(html).targets:
            if href.endswith(".pdf"):
                origin = "" if href.startswith("http") else "/".join(url.split("/")[:3])
                pages_by_link[origin + href].add(url)
    expected = [
        (link, link.split("/")[-1], len(urls)) for link, urls in pages_by_link.items()
    ]
    assert_same_rows(pdf_download_manifest(spark, input_dir), expected)
