"""Corpus operators with production settings, exposed as functions of ``(spark, tables)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.corpus import read_corpus
from quadrant.llm.language import identify_languages, train_language_model
from quadrant.llm.mixing import mix_sources
from quadrant.llm.neighbours import build_index, nearest_neighbours
from quadrant.llm.packing import pack_pieces
from quadrant.llm.secret_scan import BASE_RULES, find_secrets
from quadrant.llm.simhash import near_duplicate_groups
from quadrant.llm.substrings import remove_repeated_passages
from quadrant.llm.token_counts import count_tokens
from quadrant.llm.token_pieces import token_pieces
from quadrant.llm.urls import ALLOW, BLOCK, SiteRule, classify_urls

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
PASSAGE_WORDS = 50
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
N_NEIGHBOURS = 10
QUERY_STRIDE = 100
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0, "src3": 0.5}
OTHER_SOURCE_WEIGHT = 1.0
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def document_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence and add a CRC-32 of their ids."""
    pieces = token_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return pack_pieces(
        document_pieces(read_corpus(spark, tables)).drop("ids"), SEQUENCE_TOKENS
    )


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return one shuffled epoch of documents in which each source has its target share of bytes."""
    return mix_sources(
        read_corpus(spark, tables), SOURCE_WEIGHTS, other_weight=OTHER_SOURCE_WEIGHT
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model with a 25% holdout and predict the language of every document."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus(spark, tables).withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = read_corpus(spark, tables, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(build_index(embeddings), queries, N_NEIGHBOURS)


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a checksum of retained words."""
    deduplicated = remove_repeated_passages(read_corpus(spark, tables), PASSAGE_WORDS)
    normalised_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    checksum = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", checksum)


KEPT_WORDS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = {PASSAGE_WORDS}, string_agg(word, ' ') OVER ahead, NULL) AS w
    FROM places
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {PASSAGE_WORDS - 1} FOLLOWING
    )
), judged AS (
    SELECT *, w IS NOT NULL AND min(doc_id) OVER (PARTITION BY w) < doc_id AS repeated FROM windows
), kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(repeated)
        OVER (PARTITION BY doc_id ORDER BY place ROWS {PASSAGE_WORDS - 1} PRECEDING)
), remains AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (doc_id)
"""


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_corpus(spark, tables)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = classify_urls(read_corpus(spark, tables, "pages"), SITE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(read_corpus(spark, tables)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus(spark, tables), SIMHASH_RADIUS, SHINGLE_WORDS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
