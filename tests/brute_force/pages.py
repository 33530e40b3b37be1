"""Reference implementations of the theft extraction jobs, using Python's ``html.parser``."""

import re
from html.parser import HTMLParser

from tests.brute_force.names import fold_to_ascii
from tests.support import read_rows

# Multi-word brand names.
COMPOUND_BRANDS = [
    "ALFA ROMEO",
    "MERCEDES BENZ",
    "MERCEDES-BENZ",
    "ROLLS ROYCE",
    "LAND ROVER",
]
COMPOUND_BRANDS += ["AGRALE CAMINHOES", "AGRALE TRATORES", "CHERY EQ"]


class _FirstTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.place = "before"
        self.rows = []
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and self.place == "before":
            self.place = "inside"
        elif self.place != "inside":
            return
        elif tag == "tr":
            self.rows.append([])
            self.cell = None
        elif tag in ("td", "th"):
            self.cell = []
            self.rows[-1] += [self.cell] * int(dict(attrs).get("colspan", 1))
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self.cell = None
        if tag == "table" and self.place == "inside":
            self.place = "after"

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def _table(page):
    parser = _FirstTableParser()
    parser.feed(page["html"] or "")
    parser.close()
    return [[" ".join("".join(cell).split()) for cell in row] for row in parser.rows]


def _detect_layout(table):
    if not table:
        return "no_table", None, [None] * 4
    headers = [
        re.sub(r"\s+", "_", fold_to_ascii(cell).lower()).replace("(*)", "")
        for cell in table[0]
    ]
    headers = [
        name.replace("%", "pct").replace("/", "_").replace("__", "_")
        for name in headers
    ]
    positions = [
        next(
            (
                position
                for position, name in enumerate(headers, 1)
                if re.search(pattern, name)
            ),
            None,
        )
        for pattern in ("^modelo", "indice.*pct|pct.*indice", "expostos", "sinistro")
    ]
    return "ok" if all(positions[:2]) else "missing_column", headers, positions


def _parse_number(text):
    try:
        return float(re.sub("[^0-9,-]", "", text).replace(",", "."))
    except ValueError:
        return None


def _split_brand_model(label):
    if " - " in label:
        return label.split(" - ", 1)
    for brand in COMPOUND_BRANDS:
        if label.startswith(f"{brand} "):
            return brand.replace("-", " "), label.removeprefix(f"{brand} ")
    return label.partition(" ")[::2]


def html_table_cells(source):
    pages = read_rows(source, "risk_pages")
    return [
        (page["page_id"], *row) for page in pages for row in enumerate(_table(page))
    ]


def page_layout_audit(source):
    for page in read_rows(source, "risk_pages"):
        table = _table(page)
        status, headers, positions = _detect_layout(table)
        yield page["page_id"], status, headers, *positions, len(table[1:])


def theft_extract(source):
    for page in read_rows(source, "risk_pages"):
        table = _table(page)
        status, _, positions = _detect_layout(table)
        for row in table[1:] if status == "ok" else []:
            label, *metrics = (
                dict(enumerate(row, 1)).get(position, "") for position in positions
            )
            if label := " ".join(fold_to_ascii(label).upper().split()):
                yield page["page_id"], *_split_brand_model(label), *map(
                    _parse_number, metrics
                ), page["fetched_at"]
