"""Test license detection against a brute-force comparison of all passages and templates."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from linkreel.llm import queries
from linkreel.llm.frames import read_table
from linkreel.llm.license_scan import find_licenses
from linkreel.llm.license_templates import (
    FULL_TEXTS,
    LicenseTemplate,
    build_common_templates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import get_executed_plan


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATES = [
    (template.license, bigrams(template.text)) for template in build_common_templates()
]


def reference_licenses(text: str | None, threshold: float = 0.8) -> dict[str, float]:
    text, matches = text or "", {}
    separators = (r"\n[^\w\n]*\n", r"\n", r"(?<=[.!?])\s+|\n")
    for passage in map(
        bigrams,
        {text, *(segment for sep in separators for segment in re.split(sep, text))},
    ):
        scores = [
            (2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in TEMPLATES
        ]
        best_score, name = max(scores)
        if best_score >= threshold and {
            other for dice, other in scores if dice == best_score
        } == {name}:
            matches[name] = max(best_score, matches.get(name, 0))
    return matches


def run_license_scan(spark, texts, **kwargs) -> list[dict[str, float]]:
    results = sorted(
        find_licenses(make_documents(spark, enumerate(texts)), **kwargs).collect()
    )
    return [{match.license: match.dice for match in row.licenses} for row in results]


def test_detects_full_license_texts_regardless_of_formatting(spark):
    def format_as_comment(text):
        respelled = text.upper().replace("LICENSE", "LICENCE")
        wrapped = textwrap.fill(respelled, 40, break_long_words=False)
        return textwrap.indent(f"Copyright (c) 2031 Made Up Ltd\n{wrapped}", " * ")

    results = run_license_scan(spark, map(format_as_comment, FULL_TEXTS.values()))
    assert [licenses[name] for licenses, name in zip(results, FULL_TEXTS)] == [
        1.0
    ] * len(FULL_TEXTS)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def perturb(text):
        edit_rate = rng.choice([0, 0.05, 0.1, 0.25])
        words = [
            rng.choice(["", "x", f"{word} y"]) if rng.random() < edit_rate else word
            for word in text.split(" ")
        ]
        return " ".join(words[: round(len(words) * rng.choice([1, 1, 0.7, 0.5]))])

    contexts = ["{}", "Before.\n{}\nAfter.", "One. {}. Two", "a\n\n{}\n\nb"]
    texts = [
        rng.choice(contexts).format(perturb(t.text))
        for t in build_common_templates() * 3
    ]
    expected = [reference_licenses(text, threshold) for text in texts]
    assert run_license_scan(spark, texts, threshold=threshold) == expected
    assert 50 < sum(map(bool, expected)) < len(texts) - 20


def test_tie_between_licenses_returns_no_match(spark):
    notice = "This work is licensed under the GNU General Public License, version"
    assert run_license_scan(spark, [notice, f"{notice} 2."]) == [{}, {"GPL-2.0": 1.0}]


def test_size_bound_is_inclusive(spark):
    templates = [
        LicenseTemplate("own", "permissive", "one two three four five six seven")
    ]
    texts = ["one two three four five", "one two three four"]
    assert run_license_scan(spark, texts, templates=templates) == [{"own": 0.8}, {}]


def test_edge_case_rows_are_scanned_independently(spark):
    dual_licensed = f"{random_text(0, 100_000)}\nAll rights reserved. Licensed under the MIT licence too."
    input_rows = [*EDGE_CASE_ROWS, (-5, "All rights reserved."), (None, dual_licensed)]
    result = find_licenses(make_documents(spark, input_rows))
    actual = Counter(
        (r.doc_id, *(m.license for m in r.licenses)) for r in result.collect()
    )
    assert actual == Counter((doc_id,) for doc_id, _ in EDGE_CASE_ROWS) + Counter(
        [(-5, "LicenseRef-Reserved"), (None, "LicenseRef-Reserved", "MIT")]
    )
    assert find_licenses(make_documents(spark, [])).collect() == []


def test_rejects_template_without_bigrams(spark):
    with pytest.raises(ValueError, match="two words"):
        find_licenses(
            make_documents(spark, []), [LicenseTemplate("own", "permissive", "word")]
        )


def test_scans_sample_without_shuffles_or_python_udfs(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    result = queries.document_licenses(spark, folder)
    actual = {r.doc_id: set(r.licenses.split(",")) - {""} for r in result.collect()}
    docs = read_table(spark, folder, "documents").collect()
    assert actual == {r.doc_id: set(reference_licenses(r.text)) for r in docs}
    assert any(actual.values())
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(result))
