from custodia.llm.url_filter import judge_urls


def test_rules_and_parts(spark):
    """Made-up URLs with odd shapes."""
    urls = {1: "http://A.Example.NET/en/x?q#f", 2: "https://example.net/de/", 3: "http://notexample.com/de/", 4: "http://www.example.com/de/a",
            5: "x://b.org/fr/", 6: "http://b.org?/fr/", 7: None, 8: "no scheme", 9: "http://net", 10: "http://q.org/en/1", 11: ""}
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string")).collect()}
    assert {k: got[k].rule for k in urls} == {1: "example.net/en/", 2: "net/", 3: None, 4: "example.com/de/", 5: "org/fr/", 6: None,
                                             7: None, 8: None, 9: None, 10: None, 11: None}
    assert (got[1].host, got[1].path, got[6].path, got[7].host) == ("a.example.net", "/en/x", "", "")
    assert [got[k].verdict for k in (1, 2, 4, 5)] == ["allow", "block", "block", "allow"]
    assert {got[k].verdict for k in urls} == {"allow", "block"}


def test_models_tell_kinds_apart(spark):
    """Made-up hosts: spam words lie under a blocked rule, news words under an allowed one."""
    rows = [(f"http://win-casino-{i}.example.net/de/bets" if i % 2 else f"http://daily-news-{i}.example.net/en/story") for i in range(80)]
    rows += ["http://casino-bets.example.org/en/win", "http://news-daily.example.org/en/story"]
    got = judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).where("rule IS NULL")
    assert [r.verdict for r in got.orderBy("page_id").collect()] == ["block", "allow"]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
