from tagpulse.llm.main_text import Page, extract_main_text


def text_of(html):
    return Page(html).text(set())


def test_side_elements_markup_and_references():
    html = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no";</script></head><body>
        <header>Site</header><nav><ul><li>Menu</li></ul></nav><div class="ad-box">Buy</div>
        <article><header><h1>Title &amp; more</h1></header><p><b>First<br>line<p>Second\n\t line&nbsp;end
        <ul><li>one<li>two</ul><form>Search</form><!-- <p>hidden</p> --><div id="comments"><p>Nice!</p></div></article>
        <footer>&copy;</footer>"""
    assert text_of(html) == "Title & more\nFirst line\nSecond line end\none\ntwo"


def test_names_of_an_article_or_its_surroundings_do_not_drop_it():
    assert text_of('<div class="content-sidebar-wrap"><main><p>Story</main><div class="sidebar">Side</div></div>') == "Story"
    assert text_of('<article class="post has-sidebar"><p>One</article><article class="comments-open"><p>Two</article>') \
        == "One\nTwo"
    assert text_of('<main><div class="share-wrap"><article><p>Story</article></div>'
                   '<div id="comments"><article><p>Nice!</article></div></main>') == "Story"


def test_pages_without_an_article_or_with_broken_markup():
    assert text_of("<p>a</div></p></b>b<p>c < d") == "a\nb\nc < d"
    assert text_of("plain & simple") == "plain & simple"
    assert text_of("") == text_of("<script>x") == ""


def test_template_of_a_host_goes_and_repeated_quotes_stay(spark):
    def page(i, host):
        return (i, f"http://{host}/{i}", f"<body><div><div>Subscribe today</div></div><div><p>Story {i}</p>"
                                         f"<p>We quote this often.</p></div></body>")

    rows = [*(page(i, "big.example") for i in range(12)), *(page(i, "small.example") for i in range(12, 15)),
            (15, None, None), (16, "odd", ""), (17, "http://big.example/", "<p>alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in extract_main_text(pages.union(pages)).collect()}
    assert extract_main_text(pages.union(pages)).count() == 36
    assert found[3] == "Story 3\nWe quote this often."
    assert found[13] == "Subscribe today\nStory 13\nWe quote this often."
    assert (found[15], found[16], found[17]) == ("", "", "alone")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_a_block_that_few_of_a_hosts_articles_share_stays(spark):
    rows = [(i, f"http://big.example/{i}", f"<div>Menu</div><article><p>Story {i}</p>"
             + "<ul><li>Shared list</ul>" * (i < 12) + "</article>") for i in range(150)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in extract_main_text(pages).collect()}
    assert (found[3], found[140]) == ("Story 3\nShared list", "Story 140")


def test_every_variant_of_a_menu_goes_without_help_from_tags_or_names(spark):
    def menu(i):
        return f"<div><div>Home {i % 25}</div><ul><li>Topic {i % 25}<li>More</ul></div>"

    # Half of the pages mark their article.  A table that 12 of 500 stories share is content.
    rows = [(i, f"http://big.example/{i}", menu(i) + f"<{tag}><p>Story {i} is about something new.</p>"
             + "<table><tr><td>Shared table</table>" * (i < 12) + f"</{tag}>")
            for i in range(500) for tag in [("div", "article")[i // 25 % 2]]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in extract_main_text(pages).collect()}
    assert found == {i: f"Story {i} is about something new." + "\nShared table" * (i < 12) for i in range(500)}
    unchanged = {row.page_id: row.text for row in extract_main_text(pages, template_pages=501).collect()}
    assert unchanged[0].startswith("Home 0\nTopic 0")
