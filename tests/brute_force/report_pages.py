"""Reference parser for class reports, using the standard library's HTML parser and dictionary lookups for areas."""

import re
from collections import defaultdict, namedtuple
from html.parser import HTMLParser
from itertools import product

from tests.support import input_rows

HEADERS = ("U.S. Regional Level", "ID Code", "U.S. Regional Title")

ReportRow = namedtuple("ReportRow", "level id_code title cells")
Count = namedtuple(
    "Count", "class_code page_id level id_code title geoid name rule year patents"
)


class TableCollector(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.tables, self.row, self.cell = [], [], None
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.row, self.cell = [], None
            if "display:none" not in attrs.get("style", ""):
                self.tables[-1].append(self.row)
        elif tag in ("td", "th"):
            self.cell = {
                "text": "",
                "down": int(attrs.get("rowspan", 1)),
                "across": int(attrs.get("colspan", 1)),
            }
            self.row.append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self.cell = None

    def handle_data(self, data):
        if self.cell:
            self.cell["text"] += data


def extract_largest_table(page: str) -> list[list]:
    largest = [[]]
    for table in filter(None, TableCollector(page).tables):
        grid = {}
        for y, row in enumerate(table):
            for cell in row:
                x = next(x for x in range(10_000) if (y, x) not in grid)
                for position in product(
                    range(y, y + cell["down"]), range(x, x + cell["across"])
                ):
                    grid.setdefault(position, " ".join(cell["text"].split()) or None)
        width = sum(y == 0 for y, _ in grid)
        if (len(table) - 1) * width > (len(largest) - 1) * len(largest[0]):
            largest = [
                [grid.get((y, x)) for x in range(width)] for y in range(len(table))
            ]
    return largest


def has_table(page: dict) -> bool:
    return "<table" in (page["html"] or "").lower()


def select_page_versions(data_dir: str, age: int = 0) -> list[dict]:
    """Return each class's latest valid page, or the one ``age`` versions before it."""
    pages_by_class = defaultdict(list)
    for page in sorted(
        input_rows(data_dir, "report_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        if page["http_status"] == 200 and has_table(page):
            pages_by_class[page["class_code"]].append(page)
    return [pages[-1 - age] for pages in pages_by_class.values() if len(pages) > age]


def number(text: str | None) -> float | None:
    text = (text or "").replace(",", "")
    return (
        float(text) if re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)", text, re.ASCII) else None
    )


def parse_report_rows(page: dict) -> list[ReportRow]:
    header, *rows = extract_largest_table(page["html"])
    if not set(HEADERS) <= set(header):
        return []
    year_columns = [
        (int(text), x)
        for x, text in enumerate(header)
        if re.fullmatch("[0-9]{4}", text or "")
    ]
    return [
        ReportRow(
            *(row[header.index(name)] for name in HEADERS),
            [(year, number(row[x])) for year, x in year_columns],
        )
        for row in rows
    ]


def is_area(row: ReportRow) -> bool:
    return "Statistical Area" in (row.level or "") and bool(
        re.fullmatch("[0-9]+", row.id_code or "")
    )


def words(name: str) -> list[str]:
    return re.findall("[A-Z0-9]+", name.upper())


def area_names(data_dir: str) -> dict[str, str]:
    return {
        area["geoid"]: area["area_name"]
        for area in input_rows(data_dir, "area_boundaries")
    }


def counts(
    data_dir: str, age: int = 0, geoid_name_pairs: list[tuple[str, str]] | None = None
) -> list[Count]:
    name_by_geoid = dict(geoid_name_pairs or area_names(data_dir))
    geoid_by_tokens = {
        tuple(words(name)): geoid
        for geoid, name in sorted(geoid_name_pairs or name_by_geoid.items())
    }
    records = []
    for page in select_page_versions(data_dir, age):
        for row in filter(is_area, parse_report_rows(page)):
            code = f"{int(row.id_code) % 100_000:05d}"
            geoid, rule = ("31080", "override") if code == "31100" else (code, "code")
            if row.title and tuple(words(row.title)) in geoid_by_tokens:
                geoid, rule = geoid_by_tokens[tuple(words(row.title))], "name"
            area = (
                (geoid, name_by_geoid[geoid], rule)
                if geoid in name_by_geoid
                else (geoid, row.title, "none")
            )
            records += [
                Count(
                    page["class_code"],
                    page["page_id"],
                    *row[:3],
                    *area,
                    year,
                    value or 0.0,
                )
                for year, value in row.cells
            ]
    return records


def group_rows(rows, *fields: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, field) for field in fields)].append(row)
    return groups


def total(rows) -> float:
    return float(sum(row.patents for row in rows))
