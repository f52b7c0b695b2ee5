"""Test token alignment against a reference that encodes full texts and maps bytes to tokens."""

import hashlib
import json
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.alignment import Alignment, parse_groups
from candlemill.llm.tokenizer_pair import TokenizerPair
from candlemill.llm.tokens import tokenizer_path
from candlemill.operators.skew import BROADCAST_ROWS_SETTING
from tests.helpers import settings, collect_sorted
from tests.llm.helpers import documents, random_text, sample

FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00'.,-é日😀ﬁ\u0301\ufffd",
    *"the 's 'll aaa aaaaa banana 2024 Привет <|endoftext|> <s> <unk> <0x41>".split(),
]


@pytest.fixture(scope="module")
def files():
    return [tokenizer_path(name) for name in queries.ALIGNED_VOCABULARIES]


class ReferenceTokenizers:
    """Unoptimized reference implementation of encoding and alignment for both tokenizers."""

    def __init__(self, definition, model_proto):
        self.a = Tokenizer.from_str(definition)
        self.b = SentencePieceProcessor(model_proto=model_proto)
        self.a.encode_special_tokens = True

    def encode(self, text):
        if not text or "▁" in text:
            return [], []
        return self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(
            text
        )

    def align(self, text):
        a, b = self.encode(text)
        a_sizes = [len(self.a.id_to_token(token_id)) for token_id in a]
        pieces = [self.b.id_to_piece(token_id).replace("▁", " ") for token_id in b]
        b_sizes = [
            1 if self.b.is_byte(token_id) else len(p.encode())
            for token_id, p in zip(b, pieces)
        ]
        byte_to_token = [
            [n for n, size in enumerate(s) for _ in range(size)]
            for s in (a_sizes, b_sizes)
        ]
        links = [(a[i], b[j]) for i, j in set(zip(*byte_to_token, strict=True))]
        groups, start = [], 0
        for end in sorted(set(accumulate(a_sizes)) & set(accumulate(b_sizes))):
            groups.append(
                [
                    ids[index[start] : index[end - 1] + 1]
                    for ids, index in zip((a, b), byte_to_token)
                ]
            )
            start = end
        return a, b, groups, links


@pytest.fixture(scope="module")
def contents(files):
    return Path(files[0]).read_text("utf-8"), Path(files[1]).read_bytes()


def make_adversarial_texts(count):
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)]


@pytest.mark.parametrize("splits_words", [True, False])
def test_per_word_encoding_matches_full_text_encoding(
    contents, monkeypatch, splits_words
):
    monkeypatch.setattr("candlemill.llm.arrays._MOST_REMEMBERED_BYTES", 200_000)
    definition = json.loads(contents[0])
    definition["pre_tokenizer"]["use_regex"] = splits_words
    tokenizer_args = json.dumps(definition), contents[1]
    pair = TokenizerPair(*tokenizer_args)
    reference = ReferenceTokenizers(*tokenizer_args)
    for count in range(1000, 1006):
        texts = [*make_adversarial_texts(count), "fine a▁b fine"]
        a, b = pair.encode(pa.array([f" {text}".encode() for text in texts]))
        assert list(zip(a.to_pylist(), b.to_pylist())) == list(
            map(reference.encode, texts)
        )


@pytest.mark.parametrize("broadcast_rows", [0, 300, 500_000])
def test_query_matches_brute_force(
    spark, contents, data_root, tmp_path, broadcast_rows
):
    texts = [row["text"] for row in sample(f"{data_root}/sf0.001", "documents")][:60]
    texts += [
        *make_adversarial_texts(300),
        random_text(random.Random(0), 40_000),
        "a" * 20_000,
        "a▁b",
        " ",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (1, None),
        (2, ""),
    ]
    reference = ReferenceTokenizers(*contents)
    alignments = [reference.align(text) for _, text in rows]
    counts = Counter(link for *_, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    def summarize_alignment(a, b, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        return (
            len(a),
            len(b),
            len(groups),
            len(links),
            n_best,
            sum(map(counts.get, links)),
            digest,
        )

    documents(spark, rows).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        actual = queries.align_tokenizers(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, *summarize_alignment(*alignment))
        for (doc_id, _), alignment in zip(rows, alignments)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_one_to_one_groups_use_fast_path(spark, files, contents):
    texts = ["the cat\nsat, the dog too", "a" * 23, "..........!", None]
    alignment = Alignment.of(documents(spark, enumerate(texts)).coalesce(1), *files)
    expected = [ReferenceTokenizers(*contents).align(text)[2] for text in texts]
    actual = (
        alignment.groups()
        .orderBy("doc_id")
        .select(parse_groups(F.col("groups")))
        .collect()
    )
    assert [list(map(list, row[0])) for row in actual] == expected
    expected_counts = Counter(
        (*a, *b) for groups in expected for a, b in groups if len(a) == len(b) == 1
    )
    actual_counts = collect_sorted(
        alignment.pair_counts.where("as_twins > 0"), "a_id", "b_id", "as_twins"
    )
    assert actual_counts == sorted(
        (*pair, count) for pair, count in expected_counts.items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, files, rows):
    alignment = Alignment.of(documents(spark, rows), *files)
    assert alignment.pair_counts.count() == 0
    assert collect_sorted(alignment.support().drop("row")) == [(0, 0, 0)] * len(rows)
    assert collect_sorted(alignment.groups().drop("row")) == [(1, 0, 0, 0, "")] * len(
        rows
    )
