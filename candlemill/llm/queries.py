"""LLM corpus queries with production settings. Each takes a SparkSession and a table folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.alignment import Alignment
from candlemill.llm.chat import format_chats, link_conversations
from candlemill.llm.credentials import STRONG_PATTERNS, with_secrets
from candlemill.llm.embedding_dedup import group_embeddings
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.line_dedup import dedup_lines
from candlemill.llm.mixing import cyclic_weights, plan_mix
from candlemill.llm.packing import pack_pieces
from candlemill.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, with_personal_data
from candlemill.llm.search import quantise, top_k
from candlemill.llm.simhash import SimHashConfig, near_duplicate_groups
from candlemill.llm.spans import span_summary
from candlemill.llm.tokens import token_pieces, tokenizer_path
from candlemill.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_SIMHASH = SimHashConfig(shingle_words=3, max_distance=3)
SEQUENCE_TOKENS = 4096
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
ALIGNED_VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 25% holdout split used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, excluding held-out labels."""
    return ToxicityModel.fit(docs, labels.where(~is_held_out()))


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with 1.5x the words, cyclic source weights 3, 1, 2 and up to 2 copies per document."""
    return plan_mix(docs, cyclic_weights(3, 1, 2), volume=1.5, most_copies=2)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, and add a checksum to each."""
    pieces = token_pieces(
        docs, tokenizer_path(VOCABULARY), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def format_archive(messages: DataFrame) -> DataFrame:
    """Format messages as chats, linking them into conversations by their quotes alone."""
    return format_chats(link_conversations(messages, ["conv_id", "turn"]))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = fit_toxicity(docs, read(spark, folder, "labels")).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their positions."""
    return dedup_lines(read(spark, folder, "documents").select("doc_id", "text"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read(spark, folder, "documents"), NEAR_DUPLICATE_SIMHASH
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = build_training_pieces(read(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def group_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98; return link counts and groups."""
    return group_embeddings(read(spark, folder, "embeddings"), threshold=0.98)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 matches among all vectors for each vector whose id is divisible by 50."""
    vectors = quantise(read(spark, folder, "embeddings"), scale=256)
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence kinds."""
    scanned = with_personal_data(read(spark, folder, "documents"))
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]
    return scanned.select("doc_id", *span_summary(F.col("personal_data"), kinds))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of strong-pattern matches."""
    scanned = with_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select(
        "doc_id",
        *span_summary(F.col("secrets"), [pattern.kind for pattern in STRONG_PATTERNS]),
    )


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format stored threads as chats with quotes removed. Turns without quotes keep thread order."""
    messages = read(spark, folder, "conversations")
    return format_chats(
        link_conversations(messages, ["conv_id", "turn"], thread="conv_id")
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the word offsets of its base license phrases."""
    base_labels = F.sort_array(F.array_distinct("phrases.label"))
    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report how frequent its links are."""
    tokenizer_paths = map(tokenizer_path, ALIGNED_VOCABULARIES)
    alignment = Alignment.of(read(spark, folder, "documents"), *tokenizer_paths)
    groups_hash = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups = alignment.groups().withColumn("groups_sha256", groups_hash)
    return groups.join(alignment.support(), "row").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
