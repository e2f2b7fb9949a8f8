"""URL parts and rules, and the character models on held-out hosts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from zonerate.llm import urls


def test_parts_and_rules(spark):
    cases = [("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/"), ("x://net", "net", "", None),
             ("http://net/", "net", "/", "net/"), ("http://fnet/", "fnet", "/", None), ("s://example.com/de/?q=/", "example.com", "/de/", "example.com/de/"),
             ("s://example.com/DE/", "example.com", "/DE/", None), ("s://b.org/fr/x", "b.org", "/fr/x", "org/fr/"),
             ("no scheme/fr/", "", "", None), (None, "", "", None), ("a://h?u=b://org/fr/", "h", "", None), ("", "", "", None)]
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = urls.judge(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [c[1:] for c in cases]
    verdicts = {"example.net/en/": "allow", "org/fr/": "allow", "net/": "block", "example.com/de/": "block", None: "allow"}
    assert [r.verdict for r in got] == [verdicts[c[3]] for c in cases]
    assert urls.judge(pages.limit(0)).count() == 0


def test_model_blocks_unlisted_variants(spark):
    rng = random.Random(5)
    plain = ["garden", "river", "school", "museum", "forest", "history", "science", "music"]
    bad = ["casino", "poker", "pills"]
    made = [(f"http://{rng.choice(plain)}{rng.choice(plain)}.example.com/en/{i}", False) for i in range(2000)]
    made += [(f"http://{rng.choice(bad)}-{rng.choice(bad)}{rng.randrange(9)}.example.com/en/{i}", True) for i in range(300)]
    made += [(f"http://best-{w}{i}.example.com/en/1", True) for i in range(5) for w in ("casin0", "pokerr", "pillls")]
    pages = spark.createDataFrame(made * 2, "url string, bad boolean")
    judged = urls.judge(pages).withColumn("blocked", (F.col("verdict") == "block").cast("int"))
    blocked = {r.bad: r.blocked for r in judged.groupBy("bad").agg(F.avg("blocked").alias("blocked")).collect()}
    assert blocked[False] < 0.01 and blocked[True] > 0.95
    assert judged.where("host LIKE 'best-%'").agg(F.avg("blocked")).first()[0] > 0.95


def test_model_blocks_a_frequent_unlisted_host(spark):
    rng = random.Random(6)
    plain = ["garden", "river", "school", "museum", "forest", "history", "science", "music"]
    bad = ["casino", "poker", "pills"]

    def page():
        return "".join(rng.choices("aeioulmnrst", k=6))
    made = [(f"http://{rng.choice(plain)}{rng.choice(plain)}.example.{end}/{page()}", "good")
            for end in ("org/fr", "org/en", "com/en") for _ in range(700)]
    made += [(f"http://{rng.choice(bad)}-{rng.choice(bad)}{rng.choice(plain)}.example.com/en/{page()}", "listed") for _ in range(300)]
    made += [(f"http://casin0-pokerr-pillls.example.com/en/{page()}", "unlisted") for _ in range(600)]
    got = urls.judge(spark.createDataFrame(made, "url string, kind string"))
    blocked = {r.kind: r.blocked for r in got.groupBy("kind").agg(F.avg((F.col("verdict") == "block").cast("int")).alias("blocked")).collect()}
    assert blocked["unlisted"] > 0.95 and blocked["listed"] > 0.95 and blocked["good"] < 0.01
