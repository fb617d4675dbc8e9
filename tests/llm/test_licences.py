import random

import pytest

from planara.llm.licence_templates import NOTICES, LicenceTemplate
from planara.llm.licences import scan_licences
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, column, make_documents, random_text


def labels(spark, texts, **options):
    matches_per_doc = column(
        scan_licences(make_documents(spark, texts), **options), "licences"
    )
    return [
        {match.label for match in matches if not match.is_mention}
        for matches in matches_per_doc
    ]


def test_mentions_include_every_phrase_occurrence(spark):
    rng = random.Random(1)
    tokens = "CC by BY general Public license all rights Reserved é cc by 4".split(" ")
    separators = [" ", "-", "\n", "_", "\x00", ", ", "\x7f", ""]
    texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(2000))
        for _ in range(8)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by",
        "by cc",
        "All rights reserved",
        "GENERAL PUBLIC LICENSE.",
        "cc by " * 5000,
    ]
    for row in scan_licences(make_documents(spark, texts)).collect():
        mentions = [
            (match.word, match.label) for match in row.licences if match.is_mention
        ]
        assert (row.n_words, mentions) == plain.find_mentions(row.text)


def test_detects_every_notice_embedded_in_other_text(spark):
    labels_per_doc = labels(
        spark,
        [
            f"{random_text(1, 30)} {notice.wording.upper()} {random_text(2, 30)}"
            for notice in NOTICES
        ],
    )
    assert all(
        notice.label in doc_labels
        for notice, doc_labels in zip(NOTICES, labels_per_doc)
    )


def test_fuzzy_match_requires_key_phrases_in_position(spark):
    texts = [
        "Provided under the Apache License (version no. 2.0)",
        "Licensed under the Apache License, Version 1.1",
        f"Licensed under the Apache License {random_text(1, 30)} version 2.0",
        "Released under the license of MIT",
        "under the terms of the GNU Lesser General Public License, version 3",
    ]
    assert labels(spark, texts) == [{"apache-2.0"}, set(), set(), set(), {"lgpl"}]


def test_custom_templates(spark):
    template = LicenceTemplate(
        "house", "Shared under the House Rules", ("house rules",)
    )
    assert labels(
        spark, ["shared under our house rules", "house rules"], templates=[template]
    ) == [{"house"}, set()]
    with pytest.raises(ValueError, match="lacks its key phrase"):
        labels(spark, [], templates=[template._replace(key_phrases=("other",))])
