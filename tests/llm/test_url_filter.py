"""URL verdicts: rules by hand-written cases, trees on addresses that they did not learn from."""

import random

from pyspark.sql import functions as F

from riverkit.llm.url_filter import Rule, url_verdicts

RULES = [
    Rule("allow", "com"), Rule("block", "shop.com", "/ads/"), Rule("allow", "www.shop.com", "/ads/"), Rule("block", "org", "/x"),
]


def judged(spark, urls, rules=RULES, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "id long, url string").withColumn("rule", F.lit("an older column"))
    return [tuple(x) for x in url_verdicts(pages, rules, **options).orderBy("id").select("host", "path", "rule", "verdict").collect()]


def test_rules(spark):
    urls = [
        "http://a.SHOP.com/ads/1?q=http://org/x", "http://www.shop.com/ads/1", "http://m.www.shop.com/ads/", "http://shop.com/Ads/",
        "https://notshop.com/ads/#top", "http://com/", "x://b.org/xy", "http://b.org/X", "http://b.org", "http://a.com#f/x",
        "//a.com/", "", None,
    ]
    found = judged(spark, urls)
    assert [x[:3] for x in found] == [
        ("a.shop.com", "/ads/1", "shop.com/ads/"), ("www.shop.com", "/ads/1", "www.shop.com/ads/"),
        ("m.www.shop.com", "/ads/", "www.shop.com/ads/"), ("shop.com", "/Ads/", "com/"), ("notshop.com", "/ads/", "com/"),
        ("com", "/", "com/"), ("b.org", "/xy", "org/x"), ("b.org", "/X", None), ("b.org", "", None), ("a.com", "", None),
        ("", "", None), ("", "", None), ("", "", None),
    ]
    assert [x[3] for x in found[:7]] == ["block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert all(x[3] in ("allow", "block") for x in found)


def test_nothing_to_learn(spark):
    assert [x[3] for x in judged(spark, ["http://a.net/", None])] == ["allow", "allow"]
    assert [x[3] for x in judged(spark, ["http://a.org/x", "http://a.net/"])] == ["block", "block"]
    assert judged(spark, ["http://a.net/"], rules=[])[0][2:] == (None, "allow")
    empty = spark.createDataFrame([], "id long, url string")
    assert url_verdicts(empty, RULES).count() == 0


def test_trees_judge_unknown_addresses_by_their_form(spark):
    """Blocked sites have long query strings full of digits; the trees see other sites of both kinds."""
    random.seed(3)

    def address(host, bad):
        name = "".join(random.choices("abcdefgh", k=6))
        numbers = "&".join(f"{k}={random.randrange(10**6)}" for k in "pqrs")
        return f"http://{host}/{name}?{numbers}" if bad else f"http://{host}/{name}/{name}.html"

    kinds = [k % 2 == 0 for k in range(400)]
    urls = [address("bad.net" if bad else "good.net", bad) for bad in kinds] + [address("new.net", bad) for bad in kinds]
    rules = [Rule("block", "bad.net"), Rule("allow", "good.net")]
    found = [x[3] == "block" for x in judged(spark, urls, rules, max_training=300)][400:]
    assert sum(a == b for a, b in zip(found, kinds, strict=True)) > 380


def test_plan_has_no_python(spark):
    pages = spark.createDataFrame([("http://a.org/x",), ("http://a.com/",), ("http://a.net/",)], "url string")
    plan = url_verdicts(pages, RULES)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
