"""Per-page field pickers for each source's HTML layout.

Each function takes one page body (and the search text where the source
needs it) and returns the raw strings of the records on it, with their
position on the page.  They only locate elements; numbers, names, links and
validation are computed afterwards by Spark expressions.
"""

from __future__ import annotations

from cardforge.functions import html as H

CANDIDATES_PER_SET = 50  # cards looked at per gallery or article set page
ITEMS_PER_SEARCH = 5  # listings looked at per sold or estimates search page


def market_rows(body: str) -> list[tuple]:
    """(pos, id, title, href, ungraded, graded, sealed) per price-list row
    that has a title cell holding a link."""
    out = []
    for tr in H.find_all(H.parse(body), "tr"):
        cell = H.find(tr, "td", "title")
        if cell is None:
            continue
        link = H.find(cell, "a")
        if link is None:
            continue
        prices = []
        for cls in ("used_price", "cib_price", "new_price"):
            price_cell = H.find(tr, "td", cls)
            span = H.find(price_cell, "span", "js-price") if price_cell is not None else None
            prices.append(H.raw_text(span) if span is not None else None)
        out.append((len(out) + 1, cell.get("title", ""), H.text(link), link.get("href", ""), *prices))
    return out


def gallery_cards(body: str) -> list[tuple]:
    """(pos, caption, data_src, src, has_img, anchor_href) for the first
    candidate card blocks; caption is None without a plaque, anchor_href is
    None without an enclosing link."""
    out = []
    for pos, div in enumerate(H.find_all(H.parse(body), "div", "card")[:CANDIDATES_PER_SET], start=1):
        plaque = H.find(div, "div", "plaque")
        img = H.find(div, "img")
        anchor = H.enclosing(div, "a")
        out.append((
            pos, H.text(plaque) if plaque is not None else None,
            img.get("data-src") if img is not None else None,
            img.get("src") if img is not None else None,
            img is not None,
            anchor.get("href", "") if anchor is not None else None,
        ))
    return out


def article_cards(body: str) -> list[tuple]:
    """(pos, title, href, image) for the first candidate articles that hold
    a card-image link."""
    out = []
    for pos, art in enumerate(H.find_all(H.parse(body), "article", "type-pkmn_card")[:CANDIDATES_PER_SET], start=1):
        link = H.find(art, "a", "card-image-link")
        if link is None:
            continue
        img = H.find(art, "img", "card-image")
        out.append((pos, link.get("title", ""), link.get("href"), img.get("src") if img is not None else None))
    return out


def population_table(body: str) -> list[tuple]:
    """(row_pos, card_name, cells) per row of the page's population table."""
    root = H.parse(body)
    table = H.find_class_matching(root, "table", "population|pop-report|results")
    if table is None:
        for t in H.find_all(root, "table"):
            header = " ".join(H.raw_text(th) for th in H.find_all(t, "th")).lower()
            if "grade" in header or "pop" in header:
                table = t
                break
    if table is None:
        return []
    out = []
    for pos, tr in enumerate(H.find_all(table, "tr")[1:], start=1):
        tds = H.find_all(tr, "td")
        if len(tds) < 3:
            continue
        out.append((pos, H.text(tds[0]), [H.text(td) for td in tds[1:]]))
    return out


def sold_items(body: str) -> list[tuple]:
    """(item_pos, title, price_text) of the first sold-listing items that
    have both a title and a price element."""
    root = H.parse(body)
    items = H.find_all(root, "div", "sold-item") or H.find_all(root, "div", "search-item")
    out = []
    for pos, item in enumerate(items[:ITEMS_PER_SEARCH], start=1):
        title = H.find(item, None, "item-title") or H.find(item, "a")
        price = H.find(item, None, "item-price") or H.find(item, None, "sold-price")
        if title is None or price is None:
            continue
        out.append((pos, H.text(title), H.raw_text(price)))
    return out


def estimate_items(body: str) -> list[tuple]:
    """(item_pos, title or None, price_text) of the first estimate items
    that have a price element."""
    root = H.parse(body)
    items = H.find_all(root, "div", "card-item") or H.find_all(root, "article")
    out = []
    for pos, item in enumerate(items[:ITEMS_PER_SEARCH], start=1):
        title = H.find(item, None, "title") or H.find(item, "h3")
        price = H.find(item, None, "price") or H.find(item, None, "value")
        if price is None:
            continue
        out.append((pos, H.text(title) if title is not None else None, H.raw_text(price)))
    return out


def arrow_mapper(picker, key_names: list[str], arrow_schema):
    """A ``mapInArrow`` function: for each input page row (key columns and
    ``body``), one output row per record the picker finds, keys first."""
    import pyarrow as pa

    def run(batches):
        names = arrow_schema.names
        for batch in batches:
            cols = batch.to_pydict()
            out = {n: [] for n in names}
            for i in range(batch.num_rows):
                body = cols["body"][i]
                if body is None:
                    continue
                keys = [cols[k][i] for k in key_names]
                for rec in picker(body):
                    for n, v in zip(names, (*keys, *rec)):
                        out[n].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run
