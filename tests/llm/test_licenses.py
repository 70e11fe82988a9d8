import random
from fractions import Fraction

import pytest

from tests.llm import brute_force, made_up
from tests.support.compare import assert_same_rows, collect_values
from tidegauge.llm import queries
from tidegauge.llm.license_notices import PHRASES, TEMPLATES
from tidegauge.llm.licenses import scan_licenses


def reference_template_matches(text, templates, threshold: str) -> list[tuple]:
    words = brute_force.tokenize_alphanumeric(text)
    matches = []
    for label, template_text in templates:
        template = brute_force.tokenize_alphanumeric(template_text)
        spans = []
        window_size = int(len(template) / Fraction(threshold))
        terms = set(template)
        min_overlap = Fraction(threshold) * len(terms)
        starts = range(max(len(words) - window_size, 0) + 1)
        for pos in starts if len(terms & set(words)) >= min_overlap else ():
            window = words[pos : pos + window_size]
            if (overlap := len(terms.intersection(window))) >= min_overlap:
                _, start, _, best = (
                    spans.pop() if spans and pos < spans[-1][2] else (0, pos, 0, 0)
                )
                spans.append(
                    (label, start, pos + len(window), max(best, overlap / len(terms)))
                )
        matches += spans
    return sorted(matches)


@pytest.mark.parametrize("share", ["0.5", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(spark, share):
    rng = random.Random(3)
    vocabulary = made_up.words(40, 1)
    weights = [1 / rank for rank in range(1, 41)]
    templates = [
        (f"t{n}", " ".join(rng.choices(vocabulary, weights, k=n)))
        for n in (1, 4, 7, 10, 30)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=n))
        for n in (*range(0, 120, 3), 9000)
    ]
    texts += made_up.EDGE_CASE_TEXTS
    result = scan_licenses(made_up.documents(spark, texts), templates, (), float(share))
    for key, row in made_up.collect_by_key(result).items():
        notices = sorted(tuple(notice.values()) for notice in row["template_notices"])
        assert notices == reference_template_matches(texts[key], templates, share)


def test_detects_notices_despite_line_breaks_and_edits(spark):
    # Synthetic license headers, formatted as in source files.
    texts = [
        "# Permission is hereby GRANTED, free of charge, to any\n# human obtaining a copy of this "
        "software and associated\n# documentation files",
        "Licensed under CC BY-NC 4.0. All rights",
        "reserved. This licence is a general one.",
        "All rights reserved",
        "All rights reserved",
    ]
    result = scan_licenses(made_up.documents(spark, texts, [1, 2, None, 4, 4]))
    assert collect_values(result, "labels") == [
        ["mit"],
        ["cc-by", "cc-by-nc"],
        [],
        *[["reserved"]] * 2,
    ]
    assert collect_values(result, "score") == [18 / 19, 1, 0, 1, 1]
    assert set(collect_values(result, "label")) == {"label"}


def test_labels_include_version_regardless_of_notice_offset(spark):
    header = (
        "under the terms of the GNU {} Public License as published by the Free Software "
        "Foundation; either version {} of the License, or (at your option) any later version."
    )
    cases = {
        "under the terms of the GNU General Public License, version 2": [
            "gpl",
            "gpl-2.0",
        ],
        header.format("General", 2): ["gpl", "gpl-2.0"],
        header.format("General", 3): ["gpl", "gpl-3.0"],
        header.format("Lesser General", 2.1): ["gpl", "lgpl"],
        header.format("Affero General", 3): ["agpl", "gpl"],
        "Released under the MIT License. Licensed under CC BY-SA": [
            "cc-by",
            "cc-by-sa",
            "mit",
        ],
        "MIT students under the age of 21 need a license to drive.": [],
    }
    texts = [
        "word " * n + notice + " word" * (n % 3) for notice in cases for n in range(20)
    ]
    result = collect_values(scan_licenses(made_up.documents(spark, texts)), "labels")
    assert result == [labels for labels in cases.values() for _ in range(20)]


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licenses(made_up.documents(spark, [])).collect() == []
    assert collect_values(
        scan_licenses(made_up.documents(spark, ["cc by"]), (), ()), "labels"
    ) == [[]]
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(made_up.documents(spark, []), [("blank", "...")])


def test_query_matches_brute_force(spark, data_dir, corpus):
    expected = []
    for key, text in corpus.items():
        words = brute_force.tokenize_alphanumeric(text)
        phrase_hits = [
            (start, label)
            for label, phrase in ((label, phrase.split()) for label, phrase in PHRASES)
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        template_hits = reference_template_matches(text, TEMPLATES, "0.9")
        phrase_labels = {label for _, label in phrase_hits}
        expected.append(
            {
                "doc_id": key,
                "n_words": len(words),
                "n_base": len(phrase_hits),
                "first_word": min(phrase_hits, default=[None])[0],
                "last_word": max(phrase_hits, default=[None])[0],
                "base_labels": ",".join(sorted(phrase_labels)),
                "labels": ",".join(
                    sorted(phrase_labels | {hit[0] for hit in template_hits})
                ),
                "score": max(
                    [float(bool(phrase_hits)), *(hit[3] for hit in template_hits)]
                ),
            }
        )
    assert_same_rows(queries.license_labels(spark, data_dir), expected)
