from custodia.llm.page_text import extract_text, learn_wrapper, main_text, match, parse


def made_page(k, body, notice="Read our terms."):
    """A made-up page in one template."""
    return (f"<html><head><title>t{k}</title><script>var a='</p>';</script></head><body><div id=top>Site name</div><nav><a>m{k}</a></nav>"
            f"<div class='ad'>buy {k}</div><div class=story><p>{notice}</p>{body}</div><div class='comments'><p>me too {k}</p></div><footer>f{k}</footer>")


def test_wrapper_separates_template_from_content():
    pages = [made_page(k, f"<h1>Title {k}</h1><p>Story &amp; <b>bo</b>ld {k} {'word ' * 30}<p>more {k}") for k in range(4)]
    region, constant = learn_wrapper(pages)
    assert main_text(pages[2], region, set(constant)) == f"Title 2 Story & bold 2 {'word ' * 30}more 2"


def test_copies_are_no_template():
    pages = [made_page(1, "<p>" + "the same story " * 20)] * 5
    region, constant = learn_wrapper(pages)
    assert "the same story" in main_text(pages[0], region, set(constant))


def test_matching_counts_pairs():
    a, b = parse("<ul><li>x<li>y<li><b>z</b></ul>"), parse("<ul><li>x<li><b>z</b></ul><p>new")
    assert match(a, b)[0] == 7


def test_pages(spark):
    rows = [(k, f"http://h.org/{k}", made_page(k, f"<p>Text\n\n {k} {'w ' * 40}</p>"), "x") for k in range(5)]
    rows += [(10, None, None, "x"), (11, "http://h.org/", "", "x"), (12, "http://other.org/", "<p>cut off &amp; <a hre", "x"),
             (13, "http://third.org", "plain &lt;text&gt;", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in extract_text(df).collect()}
    assert got[3].text == f"Text 3 {'w ' * 40}".strip() and got[3].n_chars == len(got[3].text)
    assert [got[k].text for k in (10, 11, 12, 13)] == ["", "", "cut off &", "plain <text>"]
    assert extract_text(df.limit(0)).count() == 0


def test_marks_never_take_the_article_along():
    story = "<p>" + "The story goes on. " * 9 + "</p>"
    for page in (f"<head><meta charset=utf-8><title>t</title><body>{story}", f"<head><title>t</title>{story}",
                 f"<div class='content-sidebar-wrap'>{story}</div>", f"<main class=no-sidebar>{story}</main>",
                 f"<article class='post category-social'>{story}</article>", f"<div class=widget><article>{story}</article></div>",
                 f"<body><form><nav><a>menu</a></nav>{story}<div class=comments>{'me too ' * 90}</div></form>"):
        assert main_text(page, *learn_wrapper([page])) == ("The story goes on. " * 9).strip()


def test_headline_and_short_sections_outside_the_body_stay():
    pages = [f"<nav>menu</nav><article><h1>Title {k}</h1><div class=body><p>{f'word{k} ' * 90}</p></div><p>End {k}</p></article>" for k in range(4)]
    region, constant = learn_wrapper(pages)
    assert main_text(pages[1], region, set(constant)) == f"Title 1 {'word1 ' * 90}End 1"


def test_deep_pages():
    for page in ("<table>" + "<tr><td>cell" * 3000, "<dl>" + "<dt>cell<dd>cell" * 1500, "<div>cell" * 3000):
        region, constant = learn_wrapper([page, page + "<p>more"])
        assert main_text(page, region, set(constant)) == ("cell " * 3000).strip()


def test_template_is_found_beside_copies_and_second_layouts(spark):
    """Made-up pages: most are copies of one, and a few have a layout and a notice of their own."""
    pages = [f"<div class=story><p>Read our terms.</p><p>{'copied story ' * 20}</p></div><p>{k}</p>" for k in range(40)]
    pages += [f"<div class=story><p>Read our terms.</p><p>{f'story{k} ' * 20}</p></div>" for k in range(6)]
    pages += [f"<div class=report><p>All rights kept.</p><p>{f'report{k} ' * 20}</p></div><p>End {k}</p>" for k in range(5)]
    rows = [(k, "http://h.org/", page) for k, page in enumerate(pages)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == f"{'copied story ' * 20}7"
    assert got[42] == ("story2 " * 20).strip()
    assert got[48] == f"{'report2 ' * 20}End 2"
