"""URL parts and rules against plain Python, and reputations on made-up labels."""

import re

from pyspark.sql import functions as F

from boutique.llm.hosts import host_reputation, html_text, judge_urls, text_outcomes

RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def plain(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate({i: i + 32 for i in range(65, 91)})
    fits = [(len(h + p), h + p, v) for (h, p), v in RULES.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "http://A.Example.NET/en/x?q=/de/#f", "https://example.net/en", "x://net", "x://net/", "x://planet/",
        "http://sub.example.com/de/1", "http://example.com/fr/", "http://É.ORG/fr/\nline?x", "a://b.org/fr/://c.net/", "http://h?://x/", "://n.net#/",
    ]
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "page_id long, url string, host string")
    nothing = spark.createDataFrame([], "page_id long, good boolean")
    found = {r.page_id: r for r in judge_urls(pages, nothing).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        r = found[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), nothing).collect() == []


def test_reputation_needs_evidence(spark):
    hosts = [("bad.shop.eu", 60, 0.05), ("good.shop.eu", 60, 0.95), ("fine.eu", 80, 0.9), ("once.eu", 1, 0.0), ("new.eu", 0, 0.0)]
    pages, labels = [], []
    for host, labelled, share in hosts:
        for i in range(labelled + 2):
            pages.append((len(pages), f"http://{host}/{i}"))
            if i < labelled:
                labels.append((pages[-1][0], i < share * labelled))
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, good boolean"))
    verdicts = {r.host: (r.verdict, r.good_share) for r in found.collect()}
    assert {host: verdict for host, (verdict, _) in verdicts.items()} == {
        "bad.shop.eu": "block", "good.shop.eu": "allow", "fine.eu": "allow", "once.eu": "allow", "new.eu": "allow",
    }
    assert verdicts["once.eu"][1] < verdicts["new.eu"][1] < verdicts["good.shop.eu"][1]


def test_a_junk_site_is_blocked_and_its_neighbours_are_not(spark):
    """Made-up pages; the sites under com.cn belong to different owners."""
    prose, junk = "the river runs past the old house and the stone bridge ", "BUY now!!! cheap pills $$$ click "
    documents = spark.createDataFrame([(i, (junk if i % 2 else prose) * (1 + i % 5)) for i in range(60)], "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2 == 0).alias("good"))
    hosts = ["pills.com.cn", "user@pills.com.cn:8080", "news.com.cn", "museum.com.cn", "garden.com.cn"]
    rows = [(i, f"http://{hosts[i % 5]}/{i}", f"<style>p{{}}</style><p class='x'>{junk if i % 5 < 2 else prose}</p><script>if (a < b) buy()</script>") for i in range(200)]
    pages = spark.createDataFrame([*rows, (200, "http://empty.com.cn/", None)], "page_id long, url string, html string")
    outcomes = text_outcomes(pages.select("page_id", html_text(F.col("html")).alias("text")), documents, labels)
    assert {r.page_id: r.good for r in outcomes.collect()} == {**{i: i % 5 >= 2 for i in range(200)}, 200: None}
    assert {r.host: r.verdict for r in judge_urls(pages, outcomes).collect()} == {
        **{host: "block" if "pills" in host else "allow" for host in hosts}, "empty.com.cn": "allow",
    }
    unknown = text_outcomes(pages.select("page_id", F.col("html").alias("text")), documents, labels.where("good"))
    assert unknown.where("good IS NOT NULL").count() == 0 and unknown.count() == 201


def test_shares_equal_a_plain_version(spark):
    counts = {"a.x.com": (9, 1), "b.x.com": (2, 8), "y.com": (5, 5), "z.co.uk": (0, 7), "w.co.uk": (6, 1), "v.org": (3, 0), "u.org": (0, 0)}
    rows = [(host, good) for host, (g, b) in counts.items() for good in [True] * g + [False] * b + [None]]
    found = {r.host: r.good_share for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}

    def groups(level):
        total = {}
        for host, (g, b) in counts.items():
            parts = host.split(".")
            suffix = ".".join(parts[-2:]) if host.endswith("co.uk") else parts[-1]
            name = {"suffix": suffix, "domain": ".".join(parts[-len(suffix.split(".")) - 1 :]), "host": host}[level]
            old = total.get(name, (0, 0, None))
            total[name] = (old[0] + g, old[1] + b, suffix if level == "domain" else ".".join(parts[-len(suffix.split(".")) - 1 :]))
        return total

    good, bad = (sum(c[i] for c in counts.values()) for i in (0, 1))
    mean = {None: (good + 1) / (good + bad + 2)}
    for level in ("suffix", "domain", "host"):
        members = [(name, g, b, mean[None if level == "suffix" else parent]) for name, (g, b, parent) in groups(level).items()]
        seen = [(g, g + b, m) for _, g, b, m in members if g + b]
        observed, chance = sum(n * (g / n - m) ** 2 for g, n, m in seen), sum(m * (1 - m) for _, _, m in seen)
        between = max((observed - chance) / sum(n for _, n, _ in seen), 1e-9)
        weight = min(max(sum(n * m * (1 - m) for _, n, m in seen) / sum(n for _, n, _ in seen) / between - 1, 1.0), 1000.0)
        mean = {None: None, **{name: (g + m * weight) / (g + b + weight) for name, g, b, m in members}}
    assert found.keys() == counts.keys()
    assert all(abs(found[host] - mean[host]) < 1e-9 for host in counts)
