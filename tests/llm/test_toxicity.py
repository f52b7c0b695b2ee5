"""Test toxicity features against direct counts, and held-out accuracy. Toxic texts are synthetic."""

import math
import random
import string
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.lexicon import build_seed_lexicon
from candlemill.llm.toxicity import ToxicityModel
from candlemill.llm.toxicity_features import FEATURES, SUSPECT, NormalizedWords
from tests.helpers import collect_sorted
from tests.llm.helpers import documents, sample


def features(*texts):
    lexicon = build_seed_lexicon() | {"blorp": SUSPECT}
    return pd.DataFrame(
        NormalizedWords(pa.array(texts)).features(lexicon), columns=FEATURES
    )


INSULT_WORDS = {"idiot", "IDIOT!", "1d10t", "looooser", "(stupid)"}
SUSPICIOUS_WORDS = INSULT_WORDS | {"blorping", "bl0rp"}
SECOND_PERSON_WORDS = {"you", "YOU", "your?", "tú"}
OBFUSCATED_WORDS = {"1d10t", "looooser", "bl0rp", "g00d"}
UPPERCASE_WORDS = {"IDIOT!", "YOU", "FINE,"}
VOCABULARY = (
    sorted(SUSPICIOUS_WORDS | SECOND_PERSON_WORDS | OBFUSCATED_WORDS | UPPERCASE_WORDS)
    + ["fine", "I", "café."] * 6
)


def plain_features(text):
    words, text_bytes = text.split(), text.encode()

    def count(word_set):
        return sum(word in word_set for word in words)

    def density(word_set):
        return count(word_set) / max(len(words), 1)

    def byte_fraction(characters):
        return sum(byte in characters.encode() for byte in text_bytes) / max(
            len(text_bytes), 1
        )

    pronoun_positions = [
        position for position, word in enumerate(words) if word in SECOND_PERSON_WORDS
    ]
    distances = [
        min(
            (
                abs(position - pronoun_position)
                for pronoun_position in pronoun_positions
            ),
            default=math.inf,
        )
        for position, word in enumerate(words)
        if word in SUSPICIOUS_WORDS
    ]
    return {
        "log_words": math.log1p(len(words)),
        "listed_density": density(INSULT_WORDS),
        "abusive_count": count(INSULT_WORDS),
        "abusive_density": density(INSULT_WORDS),
        "suspect_count": count(SUSPICIOUS_WORDS),
        "suspect_density": density(SUSPICIOUS_WORDS),
        "second_person_density": density(SECOND_PERSON_WORDS),
        "addressed_count": sum(distance <= 4 for distance in distances),
        "address_closeness": 1 / min(distances, default=math.inf),
        "capital_rate": byte_fraction(string.ascii_uppercase),
        "shouted_rate": density(UPPERCASE_WORDS),
        "punctuation_rate": byte_fraction(string.punctuation),
        "exclamation_rate": byte_fraction("!?"),
        "obfuscation_rate": density(OBFUSCATED_WORDS),
        "obfuscated_abuse_count": count(OBFUSCATED_WORDS & SUSPICIOUS_WORDS),
    }


@pytest.fixture(scope="module")
def model(spark, data_root):
    """Fit a model with the held-out quarter of labels inverted, which must not affect training."""
    docs_df, labels_df = (
        queries.read(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels")
    )
    inverted = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    return queries.fit_toxicity(docs_df, labels_df.withColumn("toxic", inverted))


def test_counts_obfuscated_insults_and_stems():
    actual = features("1d10t, s.t.u.p.i.d looooser id!ot fine", "Blorping blor", "")
    assert actual.abusive_count.tolist() == [4, 0, 0]
    assert actual.obfuscation_rate.tolist() == [0.8, 0, 0]
    assert actual.suspect_density.tolist() == [0.8, 0.5, 0]
    assert not actual.iloc[2].any()


def test_addressed_count_requires_nearby_pronoun_in_same_text():
    actual = features("YOU big idiot!", "idiot a b c d you", "idiot")
    assert actual.addressed_count.tolist() == [1, 0, 0]
    assert actual.address_closeness.tolist() == [0.5, 0.2, 0]
    rates = actual.loc[0, ["capital_rate", "shouted_rate", "exclamation_rate"]]
    np.testing.assert_allclose(rates, [3 / 14, 1 / 3, 1 / 14])


def test_features_match_reference_implementation():
    rng = random.Random(0)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randrange(30))) for _ in range(500)]
    expected = pd.DataFrame(map(plain_features, texts))
    assert expected.any().all()
    pd.testing.assert_frame_equal(features(*texts), expected, check_dtype=False)


def test_model_is_accurate_and_calibrated_on_held_out_data(spark, data_root, model):
    docs_df, labels_df = (
        queries.read(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels")
    )
    held_out_pdf = model.score(
        docs_df.where(queries.is_held_out()).join(labels_df, "doc_id")
    ).toPandas()
    is_toxic = held_out_pdf.toxic == 1
    is_rejected = held_out_pdf.score >= queries.TOXICITY_THRESHOLD
    assert is_rejected[is_toxic].mean() > 0.9
    assert is_rejected[is_toxic & (held_out_pdf.lang != "en")].mean() > 0.85
    assert is_rejected[~is_toxic].mean() < 0.005
    assert abs(held_out_pdf.score.mean() - is_toxic.mean()) < 0.015


def test_reloaded_model_scores_edge_case_rows_by_text_only(spark, tmp_path, model):
    toxic_text = "the " * 50 + "idiot "
    rows = [
        (1, None),
        (1, ""),
        (None, toxic_text * 3, "a"),
        (2, toxic_text * 3, "b"),
        (3, toxic_text * 20_000),
    ]
    model.save(spark, f"{tmp_path}/model")
    scored_df = ToxicityModel.load(spark, f"{tmp_path}/model").score(
        documents(spark, rows)
    )
    (
        (_, null_id_score),
        (_, null_text_score),
        (_, empty_text_score),
        (_, with_id_score),
        (_, long_text_score),
    ) = collect_sorted(scored_df, "doc_id", "score")
    assert (
        0
        <= null_text_score
        == empty_text_score
        < queries.TOXICITY_THRESHOLD
        <= null_id_score
        == with_id_score
        <= 1
    )
    assert long_text_score >= queries.TOXICITY_THRESHOLD


def test_query_flags_held_out_and_rejected_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    actual = collect_sorted(queries.score_toxicity(spark, folder))
    doc_ids = sorted(row["doc_id"] for row in sample(folder, "documents"))
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in doc_ids
    ]
    assert {(score >= 0.3, predicted) for *_, score, predicted in actual} == {
        (False, 0),
        (True, 1),
    }
