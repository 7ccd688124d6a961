"""URL filter tests. All hosts and URLs are synthetic."""

from pyspark.sql import functions as F

from tallyweir.llm.queries import URL_RULES
from tallyweir.llm.url_filter import PathTree, classify_urls
from tests.llm.corpus import collect_by_id, make_df_with_ids, words


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
        "http://É.com/DE/\nx": ("É.com", "/DE/\nx", None, "allow"),
        "http://casino.com/fr/1": ("casino.com", "/fr/1", "com/fr/", "allow"),
        "example.com/de/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = collect_by_id(
        classify_urls(make_df_with_ids(spark, list(cases), "pages"), URL_RULES)
    )
    assert [classified[n][1:5] for n in range(len(cases))] == list(cases.values())


def test_labels_propagate_within_templates_but_not_across_dissimilar_branches(
    spark_at_scale,
):
    training_urls = [
        (f"shop.test/{tag}/{n}", True)
        for tag in ("tag", "sort", "cart")
        for n in range(3)
    ]
    training_urls += [(f"shop.test/help/{slug}", None) for slug in words(5, 1)]
    training_urls += [(f"news.test/story/{slug}", False) for slug in words(20, 2)]
    training_urls += [(f"news.test/promo/{slug}", True) for slug in words(20, 3)]
    training_urls += [("tiny.test/a/1", True)]
    cases = {
        "shop.test/tag/99": ("/*/*", "block"),
        "shop.test/help/returns": ("/help/*", "allow"),
        "news.test/promo/unseen": ("/promo/*", "block"),
        "news.test/story/unseen": ("/story/*", "allow"),
        "other.test/promo/unseen": ("/*/*", "allow"),
        "tiny.test/a/2": ("/*/*", "allow"),
        "deep.test" + "/x" * 5000: ("/*/*/**", "allow"),
    }
    rows = [
        (n, f"https://{url}", is_bad)
        for n, (url, is_bad) in enumerate(training_urls, len(cases))
    ]
    rows += [(n, f"https://{url}", None) for n, url in enumerate(cases)]
    pages = spark_at_scale.createDataFrame(
        rows, "page_id long, url string, flagged boolean"
    )
    classified = collect_by_id(
        classify_urls(pages, is_bad=F.col("flagged"), tree=PathTree(depth=2))
    )
    assert [(classified[n].template, classified[n].verdict) for n in range(7)] == list(
        cases.values()
    )
    assert classified[0].purity == 9 / 10


def test_spam_keywords_label_pages_by_default(spark):
    urls = [
        f"http://{host}/en/{n}"
        for host in ("big-casino.test", "roads.test")
        for n in range(5)
    ]
    classified = collect_by_id(classify_urls(make_df_with_ids(spark, urls, "pages")))
    assert [classified[n].verdict for n in range(10)] == ["block"] * 5 + ["allow"] * 5


def test_distinguishes_branches_at_any_depth(spark):
    expected = {"rare.test" + "/x" * 5000: ("/*" * 5000, "allow")}
    for host, prefix in (("six.test", "/a/b/c/d/e"), ("deep.test", "/x" * 5000)):
        for branch, verdict in (("casino", "block"), ("help", "allow")):
            for n in range(4):
                expected[f"{host}{prefix}/{branch}/{n}"] = (
                    f"{prefix}/{branch}/*",
                    verdict,
                )
    classified = collect_by_id(
        classify_urls(
            make_df_with_ids(spark, [f"http://{url}" for url in expected], "pages")
        )
    )
    for n, (template, verdict) in enumerate(expected.values()):
        assert (classified[n].template, classified[n].verdict) == (template, verdict)
