"""The crawl cutoff rule on small made-up crawls."""

import datetime as dt

from gleaner.operators import crawl

SCHEMA = ("crawl_id bigint, search_id bigint, page_start int, url string, fetched_at timestamp, "
          "http_status int, html string")


def card(name):
    # A made-up job card.
    return (f'<li><table class="jobCard_mainContent big6_visualChanges"><tr>'
            f'<td class="resultContent"><h2 class="jobTitle"><a href="/viewjob?jk={name}">'
            f'<span>{name}</span></a></h2><span class="companyName">Co</span>'
            f'<div class="companyLocation">Town</div></td></tr></table></li>')


def page(*names):
    items = "".join(card(n) for n in names)
    return (f'<div id="mosaic-provider-jobcards"><ul class="jobsearch-ResultsList">{items}'
            f"</ul></div>")


def pages_of(crawl_id, *htmls):
    start = dt.datetime(2026, 1, 5, 12, 0, 0)
    return [(crawl_id, 1, 10 * i, f"u{10 * i}", start + dt.timedelta(seconds=i),
             None if h is None else 200, h) for i, h in enumerate(htmls)]


def cutoff(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {(r["crawl_id"], r["page_start"]): (r["n_new"], r["keep"])
            for r in crawl.crawl_cutoff(df).collect()}


def test_cutoff_keeps_the_first_page_without_new_listings(spark):
    rows = pages_of(1, page("a", "b"), page("b", "c"), page("a", "c"), page("d"))
    rows += pages_of(2, page("a"), page(), page("b"))
    got = cutoff(spark, rows)
    assert got[(1, 0)] == (2, True) and got[(1, 10)] == (1, True)
    assert got[(1, 20)] == (0, True) and got[(1, 30)] == (1, False)
    assert got[(2, 0)] == (1, True) and got[(2, 10)] == (0, True) and got[(2, 20)] == (1, False)


def test_a_broken_page_ends_the_crawl_unwritten(spark):
    challenge = "<html><body>are you a robot?</body></html>"
    rows = pages_of(3, page("a"), challenge, page("b"))
    rows += pages_of(4, page("a"), None, page("b"))
    got = cutoff(spark, rows)
    assert got[(3, 0)] == (1, True) and got[(3, 10)] == (0, False) and got[(3, 20)] == (1, False)
    assert got[(4, 10)] == (0, False) and got[(4, 20)] == (1, False)


def test_a_crawl_without_a_stop_keeps_every_page(spark):
    got = cutoff(spark, pages_of(5, page("a"), page("b"), page("c")))
    assert all(keep for _, keep in got.values()) and len(got) == 3


def test_one_listing_per_fingerprint_per_page_first_position_last_values(spark):
    def titled(title, company):
        # A made-up card whose title and company are given.
        return (f'<li><table class="jobCard_mainContent big6_visualChanges"><tr>'
                f'<td class="resultContent"><h2 class="jobTitle"><a href="/v?jk=1">{title}</a>'
                f'</h2><span class="companyName">{company}</span>'
                f'<div class="companyLocation">x</div></td></tr></table></li>')
    html = (f'<div id="mosaic-provider-jobcards"><ul class="jobsearch-ResultsList">'
            f'<li>ad</li>{titled("ab", "c")}{titled("other", "z")}{titled("a", "bc")}</ul></div>')
    rows = [(9, 1, 0, "u", dt.datetime(2026, 1, 5), 200, html)]
    out = crawl.crawl_extract_listings(spark.createDataFrame(rows, SCHEMA)).collect()
    collided = [r for r in out if r["JobTitle"] in ("a", "ab")]
    assert len(out) == 2 and len(collided) == 1
    assert collided[0]["card_pos"] == 1
    assert (collided[0]["JobTitle"], collided[0]["Company"]) == ("a", "bc")
