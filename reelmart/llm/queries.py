"""Predefined queries for the corpus operators. Each takes a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr

from reelmart.errors import MissingInputError
from reelmart.llm import url_rules
from reelmart.llm.context_mixing import fit_mixing_model
from reelmart.llm.decontamination import flag_contaminated
from reelmart.llm.frames import in_fold, create_literal_df, select_texts
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.mentions import CANDIDATE_KIND, SEED_KINDS
from reelmart.llm.packing import pack
from reelmart.llm.pii import find_personal_data
from reelmart.llm.quality import DEFAULT_THRESHOLD, fit_quality_model
from reelmart.llm.sharding import assign_shards
from reelmart.llm.simhash import find_near_duplicates
from reelmart.llm.tables import read_table
from reelmart.llm.tokens import tokenize_into_pieces
from reelmart.llm.unigrams import fit_unigrams, score_unigrams

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_HELD_OUT_FOLD = 0
LANGUAGE_MODEL_HELD_OUT_FOLD = 1
# Each rule is (verdict, host, path).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels outside the held-out fold, as ``doc_id, label``."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return labels.filter(~in_fold(QUALITY_HELD_OUT_FOLD))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_path = os.path.join(resolved_dir, TOKENIZER_FILE)
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, end_id=0, word_by_word=True
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's training sequence and offset, with a checksum instead of token ids."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, without using held-out labels."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    held_out = in_fold(QUALITY_HELD_OUT_FOLD).alias("held_out")
    scored_df = docs.select("doc_id", held_out, model.score("text").alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a checksum of its seed spans, and all spans as text."""

    def build_serialize_expr(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    seed_spans = f"filter(spans, s -> s.kind != '{CANDIDATE_KIND.name}')"
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(build_count_expr(kind.name) for kind in SEED_KINDS),
        f"sha2({build_serialize_expr(seed_spans)}, 256) AS base_sha256",
        f"{build_serialize_expr('spans')} AS spans",
        build_count_expr(CANDIDATE_KIND.name),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict, with the site ``rule`` or ``pattern`` that determined it."""
    sites = create_literal_df(spark, url_rules.SITE_RULE_SCHEMA, SITE_RULES)
    patterns = create_literal_df(
        spark, url_rules.PATTERN_RULE_SCHEMA, url_rules.UNWANTED_PATTERNS
    )
    rules = url_rules.site_rules(sites).unionByName(url_rules.pattern_rules(patterns))
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "IF(kind = 'pattern', rule, NULL) AS pattern",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards of nearly equal byte size."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    return assign_shards(
        docs.withColumn("text_crc32", crc32("text")), shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, as comma-separated labels."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumns(
        {name: _join_with_commas(name) for name in ("base_labels", "labels")}
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).withColumn(
        "item_ids", _join_with_commas("item_ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    held_out = in_fold(LANGUAGE_MODEL_HELD_OUT_FOLD)
    unigram_model = fit_unigrams(docs.filter(~held_out))
    mixing_model = fit_mixing_model(docs.filter(~held_out))
    extra_columns = (
        "doc_id",
        held_out.alias("held_out"),
        mixing_model.score("text").alias("mixed"),
    )
    return score_unigrams(docs, unigram_model, *extra_columns).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{unigram_model.total}L AS train_tokens",
        "log10_probability AS base_score",
        "mixed.log10_probability AS score",
        "mixed.bits_per_byte",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def _join_with_commas(column_name: str) -> Column:
    return array_join(col(column_name).cast("array<string>"), ",")
