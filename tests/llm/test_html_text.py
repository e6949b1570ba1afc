from strata.llm.html_text import common_lines, main_text, page_blocks, template_lines

# Made up for the test: a page with every kind of furniture around and inside its article.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies <p>OK?</p></div>
<article><h1>A&nbsp;title &lt;3</h1><p><b>First\n  line<br>goes on<p>Second <i>li</i>ne</p>
<div class="ad">Buy</div><form>Mail <input name=q></form><aside>See also</aside><ul><li>One<li>Two</ul></article>
<section id="comments"><article class="comment">Nice!</article></section><footer>&copy; us</footer></body>"""


def test_page_blocks_keep_only_the_article():
    assert page_blocks(PAGE) == (["A title <3", "First line goes on", "Second line", "One", "Two"], True)
    assert page_blocks("") == ([], False)
    assert page_blocks("plain a < b text") == (["plain a < b text"], False)
    assert page_blocks("<div>cut <b>off <p class=x") == (["cut off <p class=x"], False)


def test_an_empty_icon_hides_no_text():
    assert page_blocks('<p>One <svg class="i"/>two<p>Three <svg><text>x</text></svg>four') == (["One two", "Three four"], False)


def test_names_that_tell_the_topic_do_not_drop_text():
    inside = '<h2 id="social-impact">Impact</h2><section id="related-work">Work</section><div class="ad">Buy</div>'
    assert page_blocks(f'<article class="commentary">{inside}</article>') == (["Impact", "Work"], True)
    assert page_blocks(f'<div class="post tag-search">{inside}</div><div id="comments">Nice</div>') == (
        ["Impact", "Work"], False)


def test_common_lines_is_a_longest_common_subsequence():
    assert "".join("abcbdab"[i] for i in sorted(common_lines(list("abcbdab"), list("bdcaba")))) in ("bdab", "bcba", "bcab")
    assert common_lines([], ["x"]) == set()


def test_names_count_only_as_a_whole():
    furniture = ["notice", "alert", "user-comments", "advertisement-block", "sidebar-left", "share_buttons", "site-footer"]
    topics = ["search-results-explained", "commentary", "related-work", "social-impact", "has-sidebar", "main-content"]
    for around in ("<article>%s</article>", "<div>%s</div>"):
        parts = "".join(f'<div class="{name}">{name}</div>' for name in furniture + topics)
        assert page_blocks(around % (parts + '<div id="comments">Nice</div><h2 id="notice">N</h2>'))[0] == topics + ["N"]


def test_template_lines_stand_on_all_neighbours_in_order():
    assert template_lines([1, 2, 3, 4], [[1, 9, 3, 4], [1, 3, 8]]) == [0, 2]
    assert template_lines([1, 2], [[2, 1]]) in ([0], [1])
    assert template_lines([1, 2], []) == []


def _texts(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return {r.page_id: r.text for r in main_text(pages, **options).collect()}


def test_repeated_notices_leave_articles_and_quotes_stay(spark):
    quote = "<p>A paragraph that two neighbours quote"
    rows = [(i, f"http://h.example/{i}", f"<article><p>Read our new terms<p>Story {i} of its own{quote * (i in (3, 4))}</article>")
            for i in range(7)]
    assert _texts(spark, rows) == {
        i: f"Story {i} of its own" + "\n\nA paragraph that two neighbours quote" * (i in (3, 4)) for i in range(7)}


def test_short_articles_in_a_large_template_lose_it(spark):
    menu = "".join(f"<p>Entry {i} of a long menu" for i in range(12))
    assert _texts(spark, [(i, f"http://h.example/{i}", f"{menu}<p>Short piece of news, number {i}{i}") for i in range(4)]) == {
        i: f"Short piece of news, number {i}{i}" for i in range(4)}


def test_unmarked_pages_lose_lines_shared_with_the_nearest_url(spark):
    rows = [(1, "http://h.example/a/1", "<p>Menu<p>Only here, and long enough", "x"),
            (2, "http://h.example/a/2", "<p>Menu<p>Something else that is long", "x"),
            (3, "http://other.example/", "<p>Menu<p>Alone", "x"), (4, None, None, "x"),
            (None, "http://h.example/b", PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {1: "Only here, and long enough", 2: "Something else that is long", 3: "Menu\n\nAlone", 4: "",
                     None: "A title <3\n\nFirst line goes on\n\nSecond line\n\nOne\n\nTwo"}
    assert main_text(pages.limit(0)).count() == 0


def test_neighbours_are_found_across_runs(spark):
    rows = [(i, f"http://h.example/{i}", f"<p>Menu<p>Text {i} of its own, long enough") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for run_pages in (1, 2, 1000):
        found = {r.page_id: r.text for r in main_text(pages, run_pages=run_pages).collect()}
        assert found == {i: f"Text {i} of its own, long enough" for i in range(5)}


def test_copies_are_passed_over_as_neighbours(spark):
    article = "<p>A long article that all of its copies show"
    rows = [(i, f"http://h.example/a/{i}", f"<p>Menu{article}") for i in range(5)]
    rows += [(5, "http://h.example/b", "<p>Menu<p>Something else that is long")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for run_pages in (2, 1000):
        found = {r.page_id: r.text for r in main_text(pages, run_pages=run_pages).collect()}
        assert found == {i: article[3:] for i in range(5)} | {5: "Something else that is long"}
