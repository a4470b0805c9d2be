"""Brute-force reference implementations for Spark job logic that is hard to express in SQL."""

from __future__ import annotations

import re
from collections import defaultdict

from rosterlink.functions.text import MISSING_MARKERS

FIELD_HEADERS = {
    "first_name": "Contact: First Name",
    "last_name": "Contact: Last Name",
    "birthdate": "Contact: Birthdate",
    "school_id": "School ID",
    "grade": "Grade",
    "course_location": "Course Option Location",
    "start_date": "Enrollment Start Date",
}


def words(name: str | None) -> set[str]:
    chars = (c for c in name or "" if not 0x80 <= ord(c) <= 0xFF)
    return set("".join(c if c.isalnum() else " " for c in chars).lower().split())


def lcs_length(left: str, right: str) -> int:
    previous = [0] * (len(right) + 1)
    for a in left:
        current = [0]
        for j, b in enumerate(right):
            current.append(
                previous[j] + 1 if a == b else max(previous[j + 1], current[j])
            )
        previous = current
    return previous[-1]


def raw_score(left: str | None, right: str | None) -> float:
    left_tokens = words(left)
    right_tokens = words(right)
    if not left_tokens or not right_tokens:
        return 0.0
    shared = sorted(left_tokens & right_tokens)
    i, a, b = (
        " ".join(shared + sorted(diff))
        for diff in ([], left_tokens - right_tokens, right_tokens - left_tokens)
    )
    return max(
        200 * lcs_length(x, y) / (len(x) + len(y)) for x, y in ((i, a), (i, b), (a, b))
    )


def connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def partition(labeled_nodes) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labeled_nodes:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def match_pairs_greedily(pairs) -> list[tuple]:
    matches = []
    for left, right, score in sorted(
        pairs, key=lambda pair: (-pair[2], pair[0], pair[1])
    ):
        if all(left != a and right != b for a, b, _ in matches):
            matches.append((left, right, score))
    return matches


def decode(content: bytes) -> tuple[str, str]:
    if not content:
        return "empty", ""
    if content[:3] == b"\xef\xbb\xbf":
        return "utf-8-bom", content[3:].decode("utf-8", "replace")
    for bom, encoding in ((b"\xff\xfe", "utf-16le"), (b"\xfe\xff", "utf-16be")):
        if content[:2] == bom:
            return encoding, content[2:].decode(encoding, "replace")
    if content.decode("utf-8", "ignore").encode() == content:
        return "utf-8", content.decode()
    return "windows-1252", content.decode("windows-1252", "replace")


def split_records(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text and return its records and whether it ends inside a quoted field."""
    records, cells, state = [], [""], "line"
    for c in text:
        if state == "quoted":
            state = "cell" if c == '"' else state
            cells[-1] += "" if c == '"' else c
            quote_closed = c == '"'
            continue
        if c == '"' and state in ("line", "cell"):
            cells[-1] += '"' if state == "cell" and quote_closed else ""
            state = "quoted"
        elif c == ",":
            cells, state = [*cells, ""], "cell"
        elif c in "\r\n":
            records += [cells] if state != "line" else []
            cells, state = [""], "line"
        else:
            cells[-1], state = cells[-1] + c, "plain"
        quote_closed = False
    return records + ([cells] if state != "line" else []), state == "quoted"


class ParsedFile:
    """Reference parse of a CSV file: encoding, records, column mapping and rejection reason."""

    def __init__(self, path: str, content: bytes):
        self.path = path
        self.encoding, self.text = decode(content)
        records, has_unclosed_quote = split_records(self.text)
        self.header = records[0] if records else []
        self.records = records[1:]
        self.fields = {field: self._find(field) for field in FIELD_HEADERS}
        self.missing = [
            field for field in list(FIELD_HEADERS)[:3] if self.fields[field][1] is None
        ]
        has_extra_columns = any(
            len(record) > len(self.header) for record in self.records
        )
        rejection_checks = {
            "empty": not records,
            "missing_column": self.missing,
            "malformed": has_unclosed_quote or has_extra_columns,
        }
        self.reason = next(
            (reason for reason, applies in rejection_checks.items() if applies), None
        )

    @property
    def for_loader(self) -> bool:
        name = self.path.lower()
        return "/" not in name and "enrollment" in name and name.endswith(".csv")

    def rows(self) -> list[tuple]:
        """Return the path, 1-based row number and seven field values of each record."""
        columns = [column for _, column in self.fields.values()]
        return [
            (self.path, row_no, *(self.cell(record, column) for column in columns))
            for row_no, record in enumerate(self.records, 1)
        ]

    @staticmethod
    def cell(record: list[str], column: int | None) -> str | None:
        value = record[column - 1] if column and column <= len(record) else ""
        return None if value in MISSING_MARKERS else value

    def _find(self, field: str) -> tuple[str, int | None]:
        alias = {"school_id": "Student ID", "grade": "Grade fx"}.get(field)
        pattern = FIELD_HEADERS[field].replace(": ", r"[:\s]*").replace(" ", r"\s*")
        pattern = rf"\b{pattern}\b" if field == "grade" else pattern
        matchers = {
            "exact": lambda name: name == FIELD_HEADERS[field],
            "alias": lambda name: name == alias,
            "pattern": lambda name: re.search(pattern, name, re.IGNORECASE),
        }
        for rule, matches in matchers.items():
            for column, name in enumerate(self.header, 1):
                if matches(name):
                    return rule, column
        return "absent", None
