import random
import re

from examlens.llm.url_filter import GlobSet, UrlRule, apply_url_rules

RULES = [UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"), UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow")]


def test_globs_as_regular_expressions():
    import numpy as np

    rnd = random.Random(3)
    for _ in range(60):
        globs = ["".join(rnd.choices(["a", "b", "/", "*", "**"], k=rnd.randint(0, 40))) for _ in range(8)]
        texts = ["".join(rnd.choices("ab/", k=rnd.randint(0, 30))) for _ in range(40)]
        parts = [re.split(r"(\*+)", g) for g in globs]
        patterns = [re.compile("".join(re.escape(p) if "*" not in p else "[^/]*" if p == "*" else ".*" for p in own)) for own in parts]
        at = np.cumsum([0, *map(len, texts)])
        got = GlobSet(globs).matches(np.frombuffer("".join(texts).encode(), np.uint8), at)
        assert got.tolist() == [[bool(p.fullmatch(t)) for p in patterns] for t in texts]


def test_longest_rule_wins(spark):
    expected = {
        "http://a.example.net/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://EXAMPLE.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badnet/x": ("badnet", "/x", None, "allow"), "http://net": ("net", "", None, "allow"),
        "http://x.com/a.net/en/": ("x.com", "/a.net/en/", None, "allow"),
        "ftp://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "//x.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://É.org/fr/ü": ("É.org", "/fr/ü", "org/fr/", "allow"), "a://b://c.net/": ("b:", "//c.net/", None, "allow"),
        "http://y.net/" + "a" * 3000: ("y.net", "/" + "a" * 3000, "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in expected], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in apply_url_rules(pages, RULES).collect()}
    assert got == expected
    assert apply_url_rules(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in apply_url_rules(pages, [], "block").collect()} == {"block"}
