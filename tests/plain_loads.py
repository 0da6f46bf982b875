"""Pure-Python reference implementations of the Spark load jobs, built on standard library parsers."""

import csv
import io
import json
import math
import re
from decimal import Decimal
from fractions import Fraction
from html.parser import HTMLParser

from tallyhouse.functions.numbers import MONEY_UNITS
from tallyhouse.schemas import AFFIDAVIT_FIELDS

MONEY_COLUMNS = ("total_assets", "total_liabilities")


def _null_on_overflow(value: int, dtype: str) -> int | None:
    limit = 2 ** (31 if dtype == "int" else 63)
    return value if -limit <= value < limit else None


def cast_value(text: str | None, dtype: str):
    if text is None or dtype == "string":
        return text
    if dtype == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return None
    number = float(text)
    if not math.isfinite(number):
        return None
    return (
        number
        if dtype == "double"
        else _null_on_overflow(int(Decimal(text.strip())) if number else 0, dtype)
    )


def money(text: str | None) -> int | None:
    normalized = re.sub(r"[,\s]", "", (text or "").lower().split("~")[0])
    match = re.fullmatch(
        r"(-?\d+(?:\.\d+)?)([a-z]*)",
        re.sub(r"^rs\.?", "", normalized).removesuffix("+"),
        re.ASCII,
    )
    multiplier = match and {"": 1, **MONEY_UNITS}.get(match[2])
    return (
        _null_on_overflow(int(Fraction(match[1]) * multiplier), "bigint")
        if multiplier
        else None
    )


def _parse_affidavit(cells: dict) -> dict:
    return {
        name: (
            money(cells.get(name))
            if name in MONEY_COLUMNS
            else cast_value(cells.get(name), dtype)
        )
        for name, dtype in AFFIDAVIT_FIELDS.items()
    }


class _PageParser(HTMLParser):
    """Extract a page's links as [href, text] pairs and its tables as rows of [tag, text] cells."""

    def __init__(self, markup: str):
        super().__init__()
        self.links = []
        self.tables = []
        self._open = {}
        self._run = ""
        self.feed(markup)

    def _end_run(self):
        for element in self._open.values():
            element[1] += self._run.strip()
        self._run = ""

    def handle_data(self, data):
        if not self.cdata_elem:
            self._run += data

    def handle_comment(self, data):
        self._end_run()

    def handle_starttag(self, tag, attrs):
        self._end_run()
        if tag == "a":
            self.links.append(
                self._open.setdefault(tag, [dict(attrs).get("href") or "", ""])
            )
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.tables[-1][-1].append(self._open.setdefault(tag, [tag, ""]))

    def handle_endtag(self, tag):
        self._end_run()
        self._open.pop(tag, None)
