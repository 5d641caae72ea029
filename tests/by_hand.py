"""Pure-Python reference parsers for values, files and API fetches, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import itertools
import json
import re
import unicodedata
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from feedmill.feeds import FEEDS, Feed
from tests.support import read_table_rows

SPACE = " \t\r\n"


def matches(pattern: str, text: str) -> bool:
    return re.fullmatch(pattern, text, re.ASCII) is not None


def scrub(text: str | None) -> str | None:
    trimmed = (text or "").strip(SPACE)
    return None if trimmed.lower() in ("", "null", "n/a", "none", "nil") else trimmed


def amount(text: str | None) -> Decimal | None:
    cleaned = re.sub("[$€£¥,]", "", (text or "").strip(SPACE))
    if not matches(r"-?\d+(\.\d+)?|\(\d+(\.\d+)?\)", cleaned):
        return None
    value = Decimal(cleaned.replace("(", "-").replace(")", ""))
    if abs(value) >= Decimal("9999999999999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def measure(text: str | None) -> float | None:
    return None if amount(text) is None else float(amount(text))


def whole_number(text: str | None) -> int | None:
    value = amount(text)
    return (
        int(value)
        if value is not None and "." not in text and -(2**31) <= value < 2**31
        else None
    )


def boolean(text: str | None) -> bool | None:
    return {"true": True, "false": False}.get((text or "").lower())


def _parse_date_with_format(text: str, pattern: str, date_format: str) -> date | None:
    try:
        return (
            datetime.strptime(text, date_format).date()
            if matches(pattern, text)
            else None
        )
    except ValueError:
        return None


def parse_us_date(text: str | None) -> date | None:
    return _parse_date_with_format(text or "", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")


def day(text: str | None) -> date | None:
    trimmed = (text or "").strip(SPACE)
    return (
        _parse_date_with_format(trimmed, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
        or _parse_date_with_format(trimmed, r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y")
        or parse_us_date(trimmed)
        or _parse_date_with_format(trimmed, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")
        or _parse_date_with_format(trimmed, r"\d{8}", "%Y%m%d")
        or _parse_date_with_format(trimmed, r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y")
    )


def instant(text: str | None) -> datetime | None:
    if not matches(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", text or ""):
        return None
    try:
        return (
            datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
        )
    except ValueError:
        return None


def phone(text: str | None) -> str | None:
    is_national = matches(r"\(?\d{3}(\) ?|[-. ])?\d{3}[-. ]?\d{4}", text or "")
    return "+1" + re.sub(r"\D", "", text) if is_national else text


def ascii_text(text: str | None) -> str | None:
    replacements = dict(zip("ßæÆœŒøØłŁ‘’–—", "ss ae AE oe OE o O l L ' ' - -".split()))

    def transliterate(char: str) -> str:
        base = unicodedata.normalize("NFD", char)[0]
        if char.isascii() or ("\u00c0" <= char <= "\u017f" and base.isascii()):
            return base
        return "" if "\u0300" <= char <= "\u036f" else replacements.get(char, "?")

    return text and "".join(map(transliterate, text))


def standardize_cell(cell: str) -> str:
    if parse_us_date(cell):
        return parse_us_date(cell).isoformat()
    return (cell if ") " in cell else phone(cell)) if scrub(cell) else ""


def repair_cell(cell: str, column: str | None) -> str:
    numeric_columns = (
        "quantity unit_price total_amount amount cost lifetime_value weight_lbs rate"
    )
    if column in numeric_columns.split():
        cell = re.sub("[$€£¥,]", "", cell)
        cell = f"-{cell[1:-1]}" if matches(r"\([\d.]+\)", cell) else cell
    if ("-" in cell or "/" in cell) and day(cell):
        cell = day(cell).isoformat()
    return ascii_text(cell)


def drop_extra_cells(cells: list[str], header: list[str]) -> list[str]:
    while len(cells) > len(header) and cells[-1] == "":
        cells = cells[:-1]
    return cells


def format_csv_line(cells: list[str]) -> str:
    return ",".join(
        '"' + c.replace('"', '""') + '"' if "," in c or '"' in c else c for c in cells
    )


@dataclass(frozen=True)
class JsonNumber:
    text: str


def decode_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject_constant,
    )


def to_json_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    serialized = json.dumps(
        value, separators=",:", ensure_ascii=False, default=lambda n: f"<<{n.text}>>"
    )
    return re.sub('"<<(.*?)>>"', r"\1", serialized)


@dataclass(frozen=True)
class Record:
    """A record with string `fields` keyed by name, plus its source line (CSV) or `values` (JSON)."""

    fields: dict[str, str | None]
    values: dict | None = None
    line_no: int | None = None
    line: str | None = None
    cells: list[str] | None = None


def make_json_record(values) -> Record:
    values = values if isinstance(values, dict) else {}
    return Record({name: to_json_text(value) for name, value in values.items()}, values)


def resolve_feed(name: str) -> Feed | None:
    return next((feed for feed in FEEDS if name.startswith(feed.file_prefix)), None)


@dataclass
class File:
    id: int
    name: str
    modified_at: datetime
    verdict: str = "valid"
    header: list[str] | None = None
    records: list[Record] = field(default_factory=list)

    @property
    def day(self) -> date:
        return self.modified_at.date()

    @property
    def is_csv(self) -> bool:
        return self.name.endswith(".csv")

    @property
    def feed(self) -> Feed | None:
        return resolve_feed(self.name)

    @property
    def table(self) -> str | None:
        return self.feed and self.feed.table

    @property
    def loads(self) -> bool:
        return self.verdict == "valid" and self.feed is not None

    def is_filler(self, record: Record) -> bool:
        return self.is_csv and (record.cells == self.header or not any(record.cells))

    def fits(self, record: Record) -> bool:
        return not self.is_csv or len(record.cells) == len(self.header)


def numbered_lines(content: str) -> list[tuple[int, str]]:
    lines = (
        line.removeprefix("\ufeff").removesuffix("\r") for line in content.split("\n")
    )
    return [
        (line_no, line) for line_no, line in enumerate(lines, 1) if line.strip(SPACE)
    ]


def cells(line: str, delimiter: str) -> list[str]:
    return [cell.strip(SPACE) for cell in next(csv.reader([line], delimiter=delimiter))]


def _read_csv(file: File, lines: list[tuple[int, str]], repair: bool) -> None:
    delimiter = next(
        candidate for candidate in "\t|," if candidate in lines[0][1] + ","
    )
    file.header = cells(lines[0][1], delimiter)
    for line_no, line in lines[1:]:
        row = cells(line, delimiter)
        file.records.append(
            Record(dict(zip(file.header, row)), None, line_no, line, row)
        )
    if repair:
        data_records = [record for record in file.records if not file.is_filler(record)]
        file.records = [
            replace(r, cells=drop_extra_cells(r.cells, file.header))
            for r in data_records
        ]
    if not all(map(file.fits, file.records)):
        file.verdict = "inconsistent_columns"


def _read_json(file: File, content: str) -> None:
    try:
        value = decode_json(content)
    except ValueError:
        file.verdict = "invalid_json"
    else:
        elements = value if isinstance(value, list) else [value]
        file.records = [
            make_json_record(element)
            for element in elements
            if isinstance(element, dict)
        ]


def read_feed_files(data_dir: str, repair: bool = False) -> list[File]:
    """Parse the landed CSV and JSON files in a data directory and return them oldest first."""
    files = []
    for row in read_table_rows(data_dir, "landed_files"):
        file, content = (
            File(row["file_id"], row["file_name"], row["modified_at"]),
            row["content"],
        )
        if not file.name.endswith((".csv", ".json")):
            continue
        if not numbered_lines(content):
            file.verdict = "empty"
        elif file.is_csv:
            _read_csv(file, numbered_lines(content), repair)
        else:
            _read_json(file, content.removeprefix("\ufeff") if repair else content)
        files.append(file)
    return sorted(files, key=lambda file: (file.modified_at, file.id))


@dataclass
class Fetch:
    """A paginated API fetch. `pages` holds each accepted page's records, or None if it failed."""

    run_id: int
    name: str
    day: date
    pages: list[list[Record]] | None


def parse_page_records(body: str | None) -> list[Record]:
    try:
        page = decode_json(body or "")
        payload = next(
            page[key]
            for key in ("data", "results", "records")
            if page.get(key) is not None
        )
    except (ValueError, AttributeError, StopIteration):
        return []
    return (
        [make_json_record(element) for element in payload]
        if isinstance(payload, list)
        else []
    )


def _paginate(
    responses: list[dict], page_size: int | None
) -> list[list[Record]] | None:
    pages = []
    for page_no in range(1, 101):
        ok_responses = [
            r for r in responses if r["page_no"] == page_no and r["http_status"] == 200
        ]
        if not ok_responses or not page_size:
            return None
        pages.append(
            parse_page_records(min(ok_responses, key=lambda r: r["attempt"])["body"])
        )
        if len(pages[-1]) < page_size:
            break
    return pages


def read_fetches(data_dir: str) -> list[Fetch]:
    def get_fetch_key(row: dict) -> tuple:
        return row["run_id"], row["vendor"], row["endpoint"]

    fetches = []
    rows = sorted(read_table_rows(data_dir, "api_pages"), key=get_fetch_key)
    for (run_id, vendor, endpoint), group in itertools.groupby(rows, get_fetch_key):
        responses = list(group)
        pages = _paginate(
            responses, {"vendor-a": 500, "vendor-b": 1000, "vendor-c": 200}.get(vendor)
        )
        start_date = min(response["fetched_at"] for response in responses).date()
        fetches.append(Fetch(run_id, f"{vendor}_{endpoint}", start_date, pages))
    return fetches


COLUMN_PARSERS = {
    **dict.fromkeys(
        ("unit_price", "total_amount", "amount", "lifetime_value", "cost"), amount
    ),
    **dict.fromkeys(
        ("quantity", "total_orders", "min_order_qty", "lead_time_days"), whole_number
    ),
    **dict.fromkeys(("order_date", "ship_date", "delivery_date", "created_date"), day),
    **dict(last_order_date=day, last_updated=day, timestamp=instant),
    **dict(
        quantity_on_hand=whole_number,
        quantity_reserved=whole_number,
        counted_at=instant,
    ),
    **dict(phone=phone, weight_lbs=measure, active=boolean),
}


def parse_fields(fields: dict, columns) -> list:
    return [
        COLUMN_PARSERS.get(name, scrub)(scrub(fields.get(name))) for name in columns
    ]
