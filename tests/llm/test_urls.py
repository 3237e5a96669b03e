import random

from cardrisk.llm.urls import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("org", "/fr/", "block"), ("a.example.net", "/en/x", "block"), (None, "/", "block")]
SCHEMA = "page_id long, url string, verdict string"


def plain(url):
    """Reference: try every rule on every url."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest.split("#")[0].split("?")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_equals_trying_every_rule(spark):
    rng = random.Random(1)
    hosts = ["example.net", "a.example.net", "b.a.EXAMPLE.net", "example.com", "xexample.com", "org", "w.org", "net", ""]
    urls = [None, "", "no scheme", "http://", "x://net", "http://net?x=/en/", "http://a://b/c", "http://é.org/fr/é"]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/x1', '/de/1', '/fr/', '/fr'])}"
             f"{rng.choice(['', '?q=/en/', '#/fr/'])}" for _ in range(400)]
    urls += ["http://hot.net/en/"] * 300
    df = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], SCHEMA)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.id: tuple(r)[1:] for r in judge_urls(df, rules, ranges=7).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}


def test_odd_rows(spark):
    rules = spark.createDataFrame(RULES[:1], "host string, path string, verdict string")
    df = spark.createDataFrame([(None, "http://a.net/", None), (1, None, None), (1, None, None)], SCHEMA)
    got = sorted(map(str, (tuple(r) for r in judge_urls(df, rules).collect())))
    assert got == ["(1, '', '', None, 'allow')"] * 2 + ["(None, 'a.net', '/', 'net/', 'block')"]
    assert judge_urls(df.limit(0), rules).count() == 0
    assert judge_urls(df, rules.limit(0)).where("rule IS NOT NULL").count() == 0
