"""The HTML tree walk: card extraction rules and page normalization.

The pages, companies and links below are made up for the tests.
"""

from gleaner.functions import html as H


def page(*items, container_id="mosaic-provider-jobcards", list_class="jobsearch-ResultsList css-0"):
    body = "".join(f"<li>{item}</li>" for item in items)
    return (f'<html><body><div id="{container_id}"><ul class="{list_class}">{body}</ul>'
            f"</div></body></html>")


def card(title="Data Engineer", href="/viewjob?jk=1&amp;s=2", company="A &amp; B",
         location="Montr&eacute;al, QC", table_class="jobCard_mainContent big6_visualChanges",
         badge=""):
    return (f'<table class="{table_class}"><tr><td class="resultContent">'
            f'<h2 class="jobTitle css-1">{badge}<a href="{href}"><span>{title}</span></a></h2>'
            f'<span class="companyName">{company}</span>'
            f'<div class="companyLocation">{location}</div></td></tr></table>')


def test_one_card_with_entities_decoded():
    error, cards = H.extract_cards(page(card()))
    assert error is None
    assert cards == [(0, "Data Engineer", "A & B", "Montréal, QC", "/viewjob?jk=1&s=2", None)]


def test_badge_text_precedes_title():
    _, cards = H.extract_cards(page(card(badge='<span class="new">new</span>')))
    assert cards[0][1] == "newData Engineer"


def test_items_without_card_table_are_skipped_but_keep_positions():
    html = page('<div class="ad">sponsored</div>', card(title="Second"))
    _, cards = H.extract_cards(html)
    assert [(c[0], c[1]) for c in cards] == [(1, "Second")]


def test_reordered_classes_do_not_match():
    html = page(card(table_class="big6_visualChanges jobCard_mainContent"), card(title="ok"))
    _, cards = H.extract_cards(html)
    assert [(c[0], c[1]) for c in cards] == [(1, "ok")]


def test_missing_parts_give_incomplete_cards():
    no_company = card().replace('class="companyName"', 'class="other"')
    no_link = card().replace('<a href="/viewjob?jk=1&amp;s=2">', "<a>")
    _, cards = H.extract_cards(page(no_company, no_link, card()))
    assert [c[0] for c in cards] == [0, 1, 2]
    assert cards[0][5] == cards[1][5] == "incomplete_card"
    assert cards[0][1:5] == (None, None, None, None)
    assert cards[2][5] is None


def test_no_container():
    assert H.extract_cards(page(card(), container_id="other"))[0] == "no_container"
    assert H.extract_cards(page(card(), list_class="other"))[0] == "no_container"
    assert H.extract_cards("<html><body>challenge</body></html>") == ("no_container", [])


def test_only_direct_li_children_are_cards():
    nested = card() + '<ul><li>snippet one</li><li>snippet two</li></ul>'
    _, cards = H.extract_cards(page(nested, card(title="Next")))
    assert [c[0] for c in cards] == [0, 1]


def test_link_at_any_depth_and_untrimmed_text():
    deep = card(href="/x").replace('<a href="/x">', '<div><a href="/x">').replace(
        "</a></h2>", "</a></div></h2>")
    html = page(deep.replace(">A &amp; B<", ">\nA &amp; B \n<"))
    _, cards = H.extract_cards(html)
    assert cards[0][4] == "/x"
    assert cards[0][2] == "\nA & B \n"


def test_unclosed_tags_nest_and_stray_end_tags_are_ignored():
    root = H.parse("<div><p>one<p>two</div></span><b>x")
    div = root.children[0]
    assert div.tag == "div"
    first_p = div.children[0]
    assert first_p.tag == "p" and first_p.children[1].tag == "p"
    assert root.children[1].tag == "b"


def test_script_text_is_not_page_text():
    root = H.parse('<div><script>var s="</p>";</script>shown</div>')
    assert root.children[0].text() == "shown"


def test_normalize_is_one_node_per_line_and_deterministic():
    html = '<!DOCTYPE html><html><head><meta charset="utf-8"></head><body><p>A &amp; B<br>next</body></html>'
    out = H.normalize_html(html)
    assert out == "\n".join([
        "<html>", " <head>", '  <meta charset="utf-8"/>', " </head>", " <body>", "  <p>",
        "   A &amp; B", "   <br/>", "   next", "  </p>", " </body>", "</html>"])
    assert H.normalize_html(html) == out


def test_normalize_handles_deep_nesting_without_recursion():
    html = "<p>" * 5000 + "x"
    assert H.normalize_html(html).count("\n") == 2 * 5000


def test_card_class_is_compared_as_written():
    card = '<table class="{}"></table>'
    wanted = H.CARD_TABLE_CLASS
    assert H.parse(card.format(wanted)).find("table", class_=wanted)
    # Made-up variants of the class attribute that are not a card's.
    for other in (wanted.replace(" ", "  "), wanted + " ", " ".join(reversed(wanted.split()))):
        assert H.parse(card.format(other)).find("table", class_=wanted) is None
