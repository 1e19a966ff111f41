"""Queries that run corpus operators on the tables in a data directory, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm.common.corpus import read_table
from shopmill.llm.common.tokens import Encoding, vocabulary_path
from shopmill.llm.decontamination import flag_contaminated
from shopmill.llm.packing import pack_documents
from shopmill.llm.quality import (
    MIN_QUALITY_SCORE,
    RuleEnsemble,
    fit_quality_model,
    score_quality,
)
from shopmill.llm.repeats import remove_repeats
from shopmill.llm.secret_scan import PATTERNS, scan_secrets
from shopmill.llm.simhash import near_duplicate_components
from shopmill.llm.token_counts import Vocabulary, count_tokens
from shopmill.llm.token_store import TokenStore
from shopmill.llm.url_filter import ALLOW, BLOCK, SPAM_WORDS, UrlRule, filter_urls
from shopmill.sources.scratch import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
SCORED_VOCABULARY_FILE = "piece_bpe_32k.model"
PACKING_END_ID = 1
STORE_END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count per pattern and all secret spans for each document.

    `spans` lists each span as `kind:start:end`; `base_sha256` hashes the same list restricted to
    pattern matches.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its component."""
    components = near_duplicate_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its path template.

    Pages are unlabelled, so template verdicts are learned from the rules and spam keywords.
    """
    return filter_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, spam_words=SPAM_WORDS
    )


def packing_encoding(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoding:
    """Load the encoding (tokenizer and end token id) used for sequence packing."""
    return Encoding.from_file(
        spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), PACKING_END_ID
    )


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of `ids` to each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in training sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return with_piece_checksums(
        pack_documents(docs, packing_encoding(spark, tokenizer_dir))
    ).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and match closeness."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = Vocabulary.from_file(
        spark, vocabulary_path(SCORED_VOCABULARY_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics and a hash of the remaining text per document.

    A duplicate is a passage of at least 50 bytes that also occurs in an earlier document.
    """
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and read back each document's location and checksum."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    encoding = Encoding.from_file(spark, tokenizer_path, STORE_END_ID)
    path = output_dir or create_scratch_dir(spark, "tokens")
    store = TokenStore.write(read_table(spark, data_dir, "documents"), path, encoding)
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def is_held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out for testing."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the labelled documents that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
