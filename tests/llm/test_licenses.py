import textwrap

import pytest

from tests.llm.samples import make_documents_df, generate_text, sort_rows
from wattloom.llm.license_notices import NOTICES
from wattloom.llm.licenses import NoticeScanner, scan_licenses

SCANNER = NoticeScanner()
BEFORE = generate_text(1, 300)
AFTER = generate_text(2, 300)


def scan_verdicts(text):
    return [
        (match.license, match.verdict)
        for match in SCANNER.scan(f"{BEFORE} {text} {AFTER}")
    ]


@pytest.mark.parametrize("name, wording", NOTICES, ids=[name for name, _ in NOTICES])
def test_notice_matches_only_its_own_license_in_text_and_comments(name, wording):
    comment = textwrap.indent(textwrap.fill(wording.upper(), 60), " * ")
    assert scan_verdicts(wording) == scan_verdicts(comment) == [(name, "exact")]
    assert [match.license for match in SCANNER.scan(wording)] == [name]


@pytest.mark.parametrize(
    "notice",
    [
        "All rights reserved.",
        "Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
    ],
)
def test_detects_notice_in_short_and_repetitive_texts(notice):
    # Synthetic data: filler, and partial repeats of the notice that reduce the bytes its template saves.
    texts = [
        generate_text(seed, n_words)
        for seed in range(40)
        for n_words in (1, 3, 8, 20, 60)
    ]
    texts += [f"{generate_text(seed, 1 + seed % 12)}\n" * 30 for seed in range(100)]
    words = notice.split()
    texts += [
        " ".join([*words[:-1], "x", *words[1:], ""]) * repeats for repeats in (1, 20)
    ]
    (baseline,) = SCANNER.scan(notice)
    for text in texts:
        expected = baseline._replace(
            start=len(text) + 1, end=len(text) + 1 + baseline.end
        )
        matches = SCANNER.scan(f"{text}\n{notice}")
        assert expected[:4] in [match[:4] for match in matches]


def test_saved_bytes_is_independent_of_surrounding_text():
    texts = [
        f"{generate_text(n_words, n_words)} All rights reserved."
        for n_words in range(60)
    ]
    (saved_bytes,) = {
        match.saved_bytes for text in texts for match in SCANNER.scan(text)
    }
    assert saved_bytes > 0


def test_variant_reports_added_and_missing_words():
    (match,) = SCANNER.scan("Released under the permissive MIT Licence.")
    assert (match.verdict, match.added_words) == ("variant", ["permissive"])
    (match,) = SCANNER.scan("Intro. Distributed under the MIT Licence, gladly.")
    assert (match.license, match.verdict, match.missing_words) == (
        "MIT",
        "variant",
        ["released"],
    )
    assert match.saved_bytes > 0


# Synthetic notices, deliberately altered for this test.
@pytest.mark.parametrize(
    "text",
    [
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Released under the Acme License.",
        NOTICES[1][1].replace("is hereby granted", "is hereby not granted"),
        NOTICES[1][1].replace("and/or sell ", ""),
    ],
)
def test_substantive_change_is_flagged_as_altered(text):
    assert {verdict for _, verdict in scan_verdicts(text)} == {"altered"}


def test_ignores_negation_in_previous_sentence():
    assert scan_verdicts("She said no.\nAll rights reserved.") == [
        ("All-Rights-Reserved", "exact")
    ]


def test_license_keywords_alone_do_not_match():
    assert (
        scan_verdicts(
            "She lost her driving license, and the table was reserved for all."
        )
        == []
    )


def test_repeated_notices_each_match_once():
    text = "".join(
        f"{generate_text(n, 9)} Licensed under CC BY-NC 4.0. " for n in range(120)
    )
    matches = SCANNER.scan(text)
    assert [text[match.start : match.end] for match in matches] == [
        "Licensed under CC BY-NC 4.0"
    ] * 120
    assert {(match.license, match.verdict) for match in matches} == {
        ("CC-BY-NC-4.0", "exact")
    }


def test_scanner_rejects_notice_without_cue():
    with pytest.raises(ValueError, match="no cue"):
        NoticeScanner([("Own", "Do as you please.")])


def test_scan_licenses_returns_one_row_per_input_row(spark):
    dual_license = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    negated_notice = "Not released under the MIT License"
    rows = [(1, None), (2, ""), (3, BEFORE), (None, dual_license), (5, negated_notice)]
    rows += [(6, generate_text(3, 200_000) + " All rights reserved.")] * 2
    scanned_df = scan_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "has_license", "licenses"
    )
    assert sort_rows(scanned_df.collect()) == [
        (1, False, []),
        (2, False, []),
        (3, False, []),
        (5, False, []),
        (6, True, ["All-Rights-Reserved"]),
        (6, True, ["All-Rights-Reserved"]),
        (None, True, ["Apache-2.0", "MIT"]),
    ]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
