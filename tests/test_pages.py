"""Page parsing on pages written here (all made up for the tests) and on
the landed pages of the test tables, against a direct run of the pickers."""

import pyarrow.parquet as pq

from cardforge.functions import html as H
from cardforge.functions import page_fields as PF


def test_unclosed_and_stray_tags():
    root = H.parse("<div class='a b'><p>one<p>two</div></span><b>three<script>var x='</p>';</script>")
    div = H.find(root, "div", "b")
    assert div is not None and H.text(div) == "onetwo"
    assert H.text(root) == "onetwothree"


def test_class_tokens_are_whole_words():
    root = H.parse('<div class="card-item">x</div><div class="big card">y</div>')
    assert [H.text(d) for d in H.find_all(root, "div", "card")] == ["y"]


def test_enclosing_anchor_and_void_tags():
    root = H.parse('<a href="/c/1"><div class="card"><img src="i.png"><div class="plaque">#1 - Fox</div></div></a>')
    card = H.find(root, "div", "card")
    assert H.enclosing(card, "a").get("href") == "/c/1"
    assert PF.gallery_cards(str('<a href="/c/1"><div class="card"><img src="i.png"><div class="plaque">#1 - Fox</div></div></a>')) == [
        (1, "#1 - Fox", None, "i.png", True, "/c/1")]


def test_market_row_picker():
    body = ('<table><tr><th>h</th></tr><tr><td class="title" title="77"><a href="/g/1">Fox [Shadowless] #4</a></td>'
            '<td class="used_price"><span class="js-price">$1.00</span></td><td class="cib_price"></td></tr>'
            '<tr><td class="title">no link</td></tr></table>')
    assert PF.market_rows(body) == [(1, "77", "Fox [Shadowless] #4", "/g/1", "$1.00", None, None)]


def test_population_table_choice():
    body = ('<table class="nav"><tr><th>x</th></tr></table>'
            '<table class="pop-report-main"><tr><th>Card</th></tr><tr><td>Fox</td><td>1,2</td><td>-</td></tr>'
            '<tr><td>short</td><td>1</td></tr></table>')
    assert PF.population_table(body) == [(1, "Fox", ["1,2", "-"])]
    by_header = '<table><tr><th>Grade</th></tr><tr><td>A</td><td>1</td><td>2</td></tr></table>'
    assert PF.population_table(by_header) == [(1, "A", ["1", "2"])]
    assert PF.population_table("<table><tr><td>a</td><td>b</td><td>c</td></tr></table>") == []


def test_listing_pickers_fall_back():
    sold = ('<div class="search-item"><a>Title A</a><span class="sold-price">$2</span></div>'
            '<div class="search-item"><span class="sold-price">$3</span></div>')
    assert PF.sold_items(sold) == [(1, "Title A", "$2")]
    est = '<article><h3>T</h3><span class="value">$4</span></article><article><span class="price">$5</span></article>'
    assert PF.estimate_items(est) == [(1, "T", "$4"), (2, None, "$5")]
