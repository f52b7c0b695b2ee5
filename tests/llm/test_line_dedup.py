"""Test the suffix array and line deduplication against brute-force pairwise suffix comparison."""

import os
import random

from candlemill.llm import queries
from candlemill.llm.line_dedup import dedup_lines
from candlemill.llm.suffix_array import SuffixArray, with_symbol_ranks
from tests.helpers import make_df, collect_sorted
from tests.llm.helpers import documents, sample


def shared(left, right):
    return len(os.path.commonprefix([left, right]))


def test_suffix_order_lcp_and_repeats_with_skewed_buckets(spark, strained):
    rng, suffixes, rows = random.Random(0), [], []
    for text in [
        "".join(rng.choices("aaaabc", k=rng.randint(1, 7))) for _ in range(60)
    ]:
        start = len(suffixes)
        suffixes += [text[n:] for n in range(len(text))]
        rows += [
            (start, start + n, len(text) - n, symbol) for n, symbol in enumerate(text)
        ]
    symbols_df = make_df(
        spark, "sequence bigint, position bigint, remaining int, symbol string", rows
    )
    ranks_df = with_symbol_ranks(
        symbols_df.groupBy("symbol").count().toDF("symbol", "size"), "symbol"
    )
    rank_by_symbol = dict(collect_sorted(ranks_df, "symbol", "rank"))
    suffix_array = SuffixArray.sort(symbols_df.join(ranks_df, "symbol").drop("symbol"))

    sorted_suffixes = sorted(
        set(suffixes), key=lambda suffix: [rank_by_symbol[symbol] for symbol in suffix]
    )
    actual = collect_sorted(
        suffix_array.with_common_prefixes(), "rank", "position", "lcp"
    )
    assert [row[1:] for row in actual] == [
        (suffixes.index(suffix), shared(suffix, previous))
        for suffix, previous in zip(sorted_suffixes, ["", *sorted_suffixes])
    ]
    repeat_lengths = [
        max((shared(suffix, earlier) for earlier in suffixes[:n]), default=0)
        for n, suffix in enumerate(suffixes)
    ]
    expected = [
        (position, length) for position, length in enumerate(repeat_lengths) if length
    ]
    assert (
        collect_sorted(suffix_array.earlier_repeats(), "position", "length") == expected
    )


def test_removed_runs_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [letter * rng.randint(1, 6) for letter in "abcdé"]
    texts = [
        [
            rng.choice(line_pool) if rng.random() < 0.9 else str(rng.random())
            for _ in range(size)
        ]
        for size in [rng.randint(1, 25) for _ in range(40)]
    ]
    texts += [texts[3], texts[4] + texts[5], ["x"] * 30]
    expected, seen_suffixes = [], []
    for doc_id, lines in enumerate(texts, -3):
        removed_indices = set()
        for n in range(len(lines)):
            length = max(
                (shared(lines[n:], suffix) for suffix in seen_suffixes), default=0
            )
            if length >= 2 and len("".join(lines[n : n + length])) >= 12:
                removed_indices.update(range(n, n + length))
            seen_suffixes.append(lines[n:])
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for n, line in enumerate(lines) if n not in removed_indices
                ),
            )
        )
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts, -3)]
    deduped_df = dedup_lines(documents(spark, rows[::-1]), min_lines=2, min_chars=12)
    assert collect_sorted(deduped_df, "doc_id", "text") == expected


def test_edge_case_rows(spark):
    first, second = "f" * 30, "s" * 30
    long_text = "\n".join(map(str, range(100_000)))
    cases = [
        (1, f"{first}\n{second}\n}}", f"{first}\n{second}\n}}"),
        (2, f"top\n\n  {first}\r\n\n{second}\n\nend", "top\n\n\nend"),
        (3, f"{first}\nown\n}}", f"{first}\nown\n}}"),
        (4, None, None),
        (4, "", ""),
        (5, "\n \n", "\n \n"),
        (6, f"{long_text}\n{first}\n{second}", long_text),
        (None, f"{first}\n{second}\n}}", ""),
    ]
    docs_df = documents(spark, [case[:2] for case in [*cases, cases[0]]])
    deduped_df = dedup_lines(docs_df, min_chars=50)
    assert deduped_df.columns == [*docs_df.columns, "removed_runs"]
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (n, text) for n, _, text in [cases[-1], *cases[:-1]]
    ]


def test_query_keeps_only_first_occurrence_of_each_line(spark, data_root):
    def extract_lines(rows):
        stripped_lines = (
            (doc_id, line.strip(" \t\r"))
            for doc_id, text in rows
            for line in text.split("\n")
        )
        return [(doc_id, line) for doc_id, line in stripped_lines if line]

    folder = f"{data_root}/sf0.001"
    first_doc_by_line = {}
    input_rows = sorted(
        (row["doc_id"], row["text"]) for row in sample(folder, "documents")
    )
    for doc_id, line in extract_lines(input_rows):
        first_doc_by_line.setdefault(line, doc_id)
    actual = collect_sorted(
        queries.remove_repeated_lines(spark, folder), "doc_id", "text"
    )
    assert (
        extract_lines(actual)
        == [(doc_id, line) for line, doc_id in first_doc_by_line.items()]
        != extract_lines(input_rows)
    )


def test_deduplicates_hot_short_line_and_breaks_ties(spark, strained):
    rows = [*((n, f"own {n}\nok", "b") for n in range(100)), (0, "own 0\nok", "a")]
    expected = [(0, "own 0\nok", "a"), *((n, f"own {n}", "b") for n in range(1, 100))]
    assert (
        collect_sorted(dedup_lines(documents(spark, rows)), "doc_id", "text", "source")
        == expected
    )
