"""Check that the documentation matches the query catalog."""

import re
from pathlib import Path

from wattloom.plans.catalog import QUERIES

TESTS_DIR = Path(__file__).parent


def test_documented_queries_match_catalog():
    text = (TESTS_DIR.parent / "docs/queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(QUERIES)
