"""Tests for licence matching, checked against brute-force comparison of passages and templates."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import documents, make_edge_case_documents, prose
from tillcast.llm import queries
from tillcast.llm.licence_texts import ALL_RIGHTS_RESERVED, standard_templates
from tillcast.llm.licences import LicenceMatcher, find_licences, tokenise_words
from tillcast.sources import warehouse

MATCHER = LicenceMatcher(standard_templates(), 0.8)


def match_licence_ids(text: str) -> list[str]:
    return [match.licence for match in MATCHER.matches(text.encode())]


def dice(first: str, second: str) -> float:
    left, right = (
        Counter(pairwise(tokenise_words(text.encode()))) for text in (first, second)
    )
    return 2 * (left & right).total() / (left + right).total()


def test_matches_every_template_embedded_as_comment_block():
    for licence, template in standard_templates():
        comment_block = "\n".join(f"# {line}" for line in template.upper().splitlines())
        text = f"{prose(1)}\n{comment_block}\n{prose(2)}".encode()
        [match] = MATCHER.matches(text)
        assert (match.licence, match.dice) == (licence, 1)
        assert text[match.start : match.start + match.length].decode() == comment_block


def test_matches_every_template_embedded_in_sentence():
    for licence, template in standard_templates():
        notice = " ".join(template.split()).rstrip("./")
        text = f"As “we” told you — see © above — {notice} and so it stays for now.".encode()
        [match] = MATCHER.matches(text)
        assert (match.licence, match.dice) == (licence, 1)
        assert text[match.start : match.start + match.length].decode() == notice


def test_length_filter_has_no_false_negatives():
    rng = random.Random(0)
    vocabulary = "a b c d e f g h".split()
    for _ in range(1500):
        template, min_dice = rng.choices(vocabulary, k=rng.randint(3, 9)), rng.choice(
            [0.5, 0.8]
        )
        mutated_words = [
            w if rng.random() < 0.85 else rng.choice(vocabulary) for w in template * 2
        ]
        text = "".join(word + rng.choice("   \n") for word in mutated_words).strip()
        tokens, template = text.split(), " ".join(template)
        passages = [
            " ".join(tokens[i:j]) for j in range(len(tokens) + 1) for i in range(j)
        ]
        matches = LicenceMatcher([("x", template)], min_dice).matches(text.encode())
        assert bool(matches) == any(
            dice(passage, template) >= min_dice for passage in passages
        )
        assert all(
            m.dice == dice(text[m.start :][: m.length], template) for m in matches
        )


def test_candidates_for_short_text_exclude_long_templates():
    candidates = MATCHER.candidates(b"Licensed under the Apache License, Version 2.0.")
    assert 0 < max(len(standard_templates()[index][1]) for index in candidates) < 80


# These notices and their copyright holders are fictional.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "© Someone. All rights reserved. Released under the “MIT” Licence!",
            [ALL_RIGHTS_RESERVED, "MIT"],
        ),
        (
            "This page is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        ("Licensed under\nCC BY-SA 4.0", ["CC-BY-SA-4.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint main();", ["GPL-2.0"]),
        ("/* SPDX-License-Identifier: MIT */", ["MIT"]),
        ("Distributed under the terms of the MIT License.", ["MIT"]),
        ("This work is licensed under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
        (
            "This project is licensed under the\nterms that our lawyers will send.",
            ["NOASSERTION"],
        ),
        ("Licensed under the GNU General Public License, version 1.", ["NOASSERTION"]),
        ("Copyright (c) 2020 Acme Inc, released under the MIT License.", ["MIT"]),
        ("2024 Acme Corp - All rights reserved", [ALL_RIGHTS_RESERVED]),
        (
            "Logo: all rights reserved, code released under the MIT License by us",
            [ALL_RIGHTS_RESERVED, "MIT"],
        ),
        ("She studied at MIT and is licensed under state law to drive.", []),
        ("Not all rights are reserved for members.", []),
    ],
)
def test_matches_notices_without_false_positives(text, expected):
    assert match_licence_ids(text) == expected


def test_matches_modified_and_repeated_licences_in_long_texts():
    modified_licence = dict(standard_templates())["BSD-3-Clause"].replace(
        "COPYRIGHT HOLDER", "REGENT"
    )
    assert match_licence_ids(f"{prose(3, 50_000)}\n{modified_licence}") == [
        "BSD-3-Clause"
    ]
    assert (
        match_licence_ids("All rights reserved.\n" * 3000)
        == [ALL_RIGHTS_RESERVED] * 3000
    )


def test_licence_scan_on_sample_documents(spark, data_dir):
    licence_by_keyword = {
        "MIT L": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    licence_by_keyword["All rights"] = ALL_RIGHTS_RESERVED
    expected = {
        row.doc_id: [
            licence_by_keyword[keyword]
            for keyword in re.findall("|".join(licence_by_keyword), row.text or "")
        ]
        for row in warehouse.read(spark, data_dir, "documents").collect()
    }
    rows = queries.licence_scan(spark, data_dir).collect()
    assert {
        row.doc_id: [match.licence for match in row.matches] for row in rows
    } == expected
    assert any(expected.values())
    assert all(row.licence in (expected[row.doc_id] or [None]) for row in rows)


def test_edge_case_rows_and_empty_input_have_no_matches(spark):
    matches_df = make_edge_case_documents(spark).select(find_licences("text"))
    assert {len(matches) for (matches,) in matches_df.collect()} == {0}
    assert (
        documents(spark, []).select(find_licences("text", templates=[])).collect() == []
    )
