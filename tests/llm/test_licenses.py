"""Test the licence scan against a brute-force block and template comparison on synthetic notices."""

import random
import re
from collections import Counter

import pytest

from candlemill.llm import queries
from candlemill.llm.license_templates import PHRASES, TEMPLATES, Template
from candlemill.llm.licenses import find_matching_blocks, scan_licenses
from tests.helpers import get_physical_plan
from tests.llm.helpers import documents, random_text, sample


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered)


def reference_matches(text, templates, threshold):
    tokens = words(text)
    for template_index, template in enumerate(templates):
        template_tokens = set(words(template.text))
        name_tokens = set(words(template.names))
        stride = next(
            size for size in (8, 16, 32, 64) if size >= len(words(template.text))
        )
        for start in range(0, len(tokens), stride):
            block = tokens[start : start + 2 * stride]
            if (
                containment := len(template_tokens.intersection(block))
                / len(template_tokens)
            ) >= threshold:
                last = start + len(block) - 1
                yield start, last, template_index, template.label, containment, name_tokens <= set(
                    block
                )


def reference_report(doc_id, text):
    tokens = words(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    named_matches = [
        match for match in reference_matches(text, TEMPLATES, 0.8) if match[-1]
    ]
    labels = (
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {match[3] for match in named_matches},
        )
    )
    score = max([float(bool(phrase_matches)), *(match[4] for match in named_matches)])
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(tokens), len(phrase_matches), *start_bounds, *labels, score


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(threshold)

    def make_text(size):
        return " ".join(f"w{int(rng.paretovariate(0.5)) % 40}" for _ in range(size))

    templates = [
        Template(f"t{n}", "", make_text(rng.randint(1, 40))) for n in range(25)
    ]
    texts = [
        f"{make_text(rng.randint(0, 60))} {rng.choice(templates).text}"
        for _ in range(80)
    ]
    matches_df = find_matching_blocks(
        documents(spark, enumerate(texts)), templates, threshold
    )
    matches_per_doc = (reference_matches(text, templates, threshold) for text in texts)
    expected = [
        (n, *match) for n, matches in enumerate(matches_per_doc) for match in matches
    ]
    assert len({n for n, *_ in expected}) == len(texts)
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)
    assert "Exchange hash" not in get_physical_plan(matches_df)


def test_query_matches_brute_force_on_sample_and_edge_cases(spark, data_root, tmp_path):
    rng = random.Random(0)
    fragments = (
        "CC cc by BY- _ all Rights reserved. general public license é İ K \n 4.0".split(
            " "
        )
    )
    texts = [" ".join(rng.choices(fragments, k=80)) for _ in range(100)]
    texts += [row["text"] for row in sample(f"{data_root}/sf0.001", "documents")]
    texts += [
        "cc by " * 5000,
        "x" * 300_000,
        f"{random_text(rng, 30_000)} all\nrights\treserved",
        "?!",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (1, None),
        (2, ""),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.find_licenses(spark, str(tmp_path))
    assert Counter(map(tuple, result_df.collect())) == Counter(
        reference_report(*row) for row in rows
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(result_df))


def test_reworded_notices_get_only_matching_labels(spark):
    cases = {
        "Distributed under the MIT license.": ["mit"],
        "# Licensed under the\n# Apache License,\n# Version 2.0": ["apache"],
        "Licensed under the Mozilla Public License, Version 2.0": ["mpl"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "licensed under the GNU Lesser General Public License": ["gpl", "lgpl"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl"
        ],
        f"Released under the stars {'and so on ' * 9} MIT lost its license": [],
    }
    actual = (
        scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in actual] == list(cases.values())
    assert [row.score for row in actual] == [0.8, 1, 1, 1, 1, 1, 0]


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("template", [Template("a", "", "?"), Template("a", "b", "c")])
def test_rejects_invalid_template(spark, template):
    with pytest.raises(ValueError, match="emplate"):
        find_matching_blocks(documents(spark, []), [template])
