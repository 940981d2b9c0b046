"""Link resolution against a publisher's site follows the browser's rules."""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from obralens.functions.urls import resolve_url

BASES = ["https://sinduscon.example.org/cub/tabela/index.html", "https://a.example.org", "https://a.example.org/x/"]
HREFS = [
    "arquivo.pdf", "./docs/a.pdf", "../a.PDF", "../../../../a.pdf", "/root.pdf", "/a/./b/../c.pdf?x=1#f",
    "sub/dir/", "?q=1", "#top", "https://other.example.org/A.pdf", "http://x.example.org", "a%20b.pdf",
    "arquivo com espaço.pdf", "..", ".", "a/..", "",
]


def test_matches_standard_library(spark):
    rows = [(h, b) for b in BASES for h in HREFS]
    df = spark.createDataFrame(rows, "href string, base string")
    got = df.select("href", "base", resolve_url("href", "base").alias("url")).collect()
    for r in got:
        # A browser gives an empty site path as '/', which the standard library does not.
        base = r.base if urlsplit(r.base).path else r.base + "/"
        want = r.href if r.href.startswith("http") else urljoin(base, r.href)
        assert r.url == want, (r.href, r.base, r.url, want)


def test_resolve_urls_job_agrees_with_standard_library(spark, data_dir):
    from obralens.plans.runs import resolve_urls
    from obralens.sources.tables import Tables

    tables = f"{data_dir}/odd"
    got = resolve_urls(spark, tables)
    sites = {r.source_id: r.base_url for r in Tables(spark, tables).publishers.collect()}
    caps = {r.capture_id: r.source_id for r in Tables(spark, tables).captures.select("capture_id", "source_id").collect()}
    checked = 0
    for r in got.collect():
        base = sites[caps[r.capture_id]]
        if r.href.startswith("//"):
            continue
        want = r.href if r.href.startswith("http") else urljoin(base, r.href)
        assert r.url == want, (r.href, base, r.url, want)
        checked += 1
    assert checked > 0
