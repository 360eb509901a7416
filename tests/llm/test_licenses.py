import re
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PYTHON_PLAN_NODES,
    prose,
    sorted_rows,
    table,
    with_invalid_utf8,
    with_conflicting_columns,
)
from tests.results import get_query_plan, stored_plans
from trowel.llm import queries
from trowel.llm.license_notices import NOTICES, OTHER_LICENSE_NAMES
from trowel.llm.licenses import (
    NEGATION_PATTERN,
    fit_license_classifier,
    classify_license_paragraphs,
    scan_licenses,
)

# Synthetic notices with wording that is not in the classifier's training data.
UNSEEN_NOTICES = {
    "Widgets is released under the MIT licence; see the file COPYING.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use it otherwise.': "Apache",
    "// Use of this source code is governed by a BSD-style\n// license that can be found nearby.": "BSD",
    "You can redistribute this program and/or modify\nit under the terms of the GNU General Public License as published"
    " by\nthe Free Software Foundation, either version 3.": "GPL",
    "Our parser is licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Photos licensed under CC BY-SA 4.0, thanks to all": "CC-BY-SA",
    "LICENSED UNDER CC BY-NC-SA 4.0": "CC-BY-NC",
    "The data is licensed under CC BY 4.0.": "CC-BY",
    "© 2031 Example Ltd. All Rights Reserved. Privacy | Terms": "proprietary",
    "He lost his license and was released in the morning.": "unknown",
    "The general public has all rights to a reserved seat.": "unknown",
    "We moved from Apache to another server at MIT.": "unknown",
    "Licensed under the terms of the Acme commercial license.": "unknown",
    "SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "SPDX-License-Identifier: BUSL-1.1": "unknown",
    "Licensed under the Elastic License, Version 2.0.": "unknown",
    "Licensed under the Eclipse Public License, version 2.0.": "unknown",
    "This code is not released under the MIT License.": "unknown",
    "It isn't GPL licensed, whatever they say.": "unknown",
    "Formerly under the GNU GPL, it is now released under the MIT License.": "MIT",
    "Copyright 2031 Example Ltd. All Rights Reserved. Licensed under the Apache License, Version 2.0": "Apache",
    "All rights reserved. Use of this source code is governed by a BSD-style license.": "BSD",
}
# Notice templates and license names from known and unknown families, all held out from the training notices.
UNSEEN_NOTICE_TEMPLATES = [
    "Everything in this folder may be used under the {} licence, see COPYING",
    "We offer our code to all under the {} license",
    "The authors make these files available under the terms of the {} License",
    "license = {}",
    "Contributions are accepted and shipped under the {} license.",
]
KNOWN_LICENSES = {
    "MIT": "MIT",
    "Apache-2.0": "Apache",
    "BSD-3-Clause": "BSD",
    "ISC": "ISC",
    "GPLv3": "GPL",
    "AGPL": "AGPL",
}
KNOWN_LICENSES |= {
    "GNU Lesser General Public": "LGPL",
    "Mozilla Public": "MPL",
    "CC-BY-ND": "CC-BY-ND",
    "CC0": "public-domain",
}
UNKNOWN_LICENSES = [
    "Server Side Public",
    "Business Source",
    "EPL-2.0",
    "WTFPL",
    "Sleepycat",
    "Llama 3 Community",
    "NASA 1.3",
]


@pytest.fixture(scope="module")
def classifier(spark):
    plain_rows = [(doc_id, prose(doc_id)) for doc_id in range(100)]
    notice_rows = [
        (doc_id, f"{prose(doc_id, 4)} All rights reserved.")
        for doc_id in range(100, 300)
    ]
    return fit_license_classifier(
        with_conflicting_columns(
            table(spark, plain_rows + notice_rows + EDGE_CASE_ROWS)
        )
    )


def test_detects_known_and_unseen_notices_within_documents(spark, classifier):
    cases = UNSEEN_NOTICES | {
        re.sub(r"[][]", "", notice): family
        for family in NOTICES
        for notice in NOTICES[family]
    }
    rows = [
        (doc_id, f"{prose(doc_id)}\n{text}\n{prose(-doc_id)}")
        for doc_id, text in enumerate(cases)
    ]
    actual = scan_licenses(table(spark, rows), classifier).orderBy("doc_id").collect()
    assert dict(zip(cases, (row.license for row in actual))) == cases
    assert {row.position for row in actual} == {4, None}


def test_precision_and_recall_on_held_out_notices(spark, classifier):
    assert not set(UNKNOWN_LICENSES) & set(OTHER_LICENSE_NAMES)
    families = KNOWN_LICENSES | dict.fromkeys(UNKNOWN_LICENSES, "unknown")
    cases = [
        (template.format(name), family)
        for template in UNSEEN_NOTICE_TEMPLATES
        for name, family in families.items()
    ]
    docs = table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    predictions = {
        cases[row.doc_id]: row.license
        for row in scan_licenses(docs, classifier).collect()
    }
    detected = {
        case: family for case, family in predictions.items() if family != "unknown"
    }
    assert not {case: family for case, family in detected.items() if family != case[1]}
    assert len(detected) >= 0.9 * len(KNOWN_LICENSES) * len(UNSEEN_NOTICE_TEMPLATES)


def test_probabilities_match_reference_scorer(spark, classifier):
    def chained_hash(*values: bytes) -> int:
        seed = 42
        for value in values:
            seed = xxh64_intdigest(value, seed)
        return seed

    def predict(text: str) -> tuple[str, float]:
        normalized = re.sub(
            NEGATION_PATTERN, " ", text.lower().replace("licenc", "licens")
        )
        unigrams = [
            chained_hash(word.encode()) for word in re.findall(r"[^\W_]+", normalized)
        ]
        bigrams = [
            chained_hash(*(unigram.to_bytes(8, "little") for unigram in pair))
            for pair in pairwise(unigrams)
        ]
        features = (
            set(np.array(unigrams + bigrams, np.uint64).view(np.int64).tolist())
            & classifier.weights.keys()
        )
        exp_logits = np.exp(
            np.sum(
                [classifier.intercepts, *map(classifier.weights.get, features)], axis=0
            )
        )
        return (
            classifier.classes[exp_logits.argmax()],
            exp_logits.max() / exp_logits.sum(),
        )

    expected = {
        doc_id: predict(text)
        for doc_id, text in enumerate(UNSEEN_NOTICES)
        if predict(text)[0] != "unknown"
    }
    actual = classify_license_paragraphs(
        table(spark, list(enumerate(UNSEEN_NOTICES))), classifier
    ).collect()
    assert {
        row.doc_id: (row.family, pytest.approx(row.probability)) for row in actual
    } == expected


def test_prediction_without_similar_notice_is_reported_as_unconfirmed(
    spark, classifier
):
    docs = table(spark, [(1, "Affero General Public, AGPL, AGPLv3: terms")])
    [finding], [summary] = (
        classify_license_paragraphs(docs, classifier).collect(),
        scan_licenses(docs, classifier).collect(),
    )
    assert (
        finding.family,
        finding.confirmed,
        summary.license,
        summary.n_unconfirmed,
    ) == ("AGPL", False, "unknown", 1)
    assert finding.probability > 0.5 > finding.similarity


def test_returns_one_result_per_edge_case_row(spark, classifier):
    notices = "All rights reserved.\nReleased under the MIT License."
    notice_rows = [
        (None, notices),
        (1, notices),
        (1, notices),
        (9006, f"{prose('long', 100_000)}\n{notices}"),
    ]
    docs = with_conflicting_columns(
        with_invalid_utf8(table(spark, notice_rows + EDGE_CASE_ROWS), 9999)
    )
    expected = [(row[0], "MIT", ["MIT", "proprietary"]) for row in notice_rows]
    expected += [(row[0], "unknown", []) for row in [*EDGE_CASE_ROWS, (9999,)]]
    assert sorted_rows(
        scan_licenses(docs, classifier).select("doc_id", "license", "families")
    ) == sorted_rows(expected)


def test_fits_on_empty_corpus_with_custom_notices(spark):
    notice = "Shared under the Example Garden Terms."
    custom_classifier = fit_license_classifier(table(spark, []), {"garden": [notice]})
    assert scan_licenses(table(spark, []), custom_classifier).collect() == []
    assert (
        scan_licenses(table(spark, [(1, notice)]), custom_classifier).first().license
        == "garden"
    )


def test_query_finds_all_licenses_without_python_udfs(spark, sample_dir):
    phrases = {
        "MIT L": "MIT",
        "Apache L": "Apache",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
        "All rights": "proprietary",
    }
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = {
        doc.doc_id: sorted(phrases[phrase] for phrase in phrases if phrase in doc.text)
        for doc in docs
    }
    with stored_plans(spark) as plans:
        actual = queries.license_scan(spark, sample_dir)
    assert (
        any(expected.values())
        and {row.doc_id: row.families for row in actual.collect()} == expected
    )
    assert not [
        node
        for node in PYTHON_PLAN_NODES
        if node in "".join([*plans, get_query_plan(actual)])
    ]
