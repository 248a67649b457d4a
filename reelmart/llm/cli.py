"""Run one corpus operator from Parquet to a new output: ``python -m reelmart.llm COMMAND``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import ReelmartError
from reelmart.llm import digests, model_files, quality, url_rules
from reelmart.llm.benchmark_index import Matching
from reelmart.llm.context_mixing import fit_mixing_model
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.packing import assemble_sequences, pack
from reelmart.llm.pii import mask_personal_data
from reelmart.llm.sharding import assign_shards, write_shards
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.tokens import tokenize_into_pieces
from reelmart.session import build_session
from reelmart.sources.filesystem import require_path
from reelmart.sources.scratch import checkpoint_scope


def fit_quality(rows: DataFrame, output: str, labels: str) -> None:
    """Fit the quality classifier on a label table (doc_id, quality) and save the model."""
    labels_df = _read(rows.sparkSession, labels).selectExpr(
        "doc_id", "quality AS label"
    )
    model = quality.fit_quality_model(rows, labels_df)
    model_files.save_quality_model(rows.sparkSession, model, output)


def filter_quality(
    rows: DataFrame,
    output: str,
    model: str,
    threshold: float = quality.DEFAULT_THRESHOLD,
) -> None:
    """Filter documents by quality using a model from fit_quality."""
    classifier = model_files.load_quality_model(rows.sparkSession, model)
    quality.filter_by_quality(rows, classifier, threshold).write.parquet(output)


def fit_language(rows: DataFrame, output: str) -> None:
    """Fit the context-mixing model on the documents and save it."""
    model_files.save_mixing_model(rows.sparkSession, fit_mixing_model(rows), output)


def score_language(rows: DataFrame, output: str, model: str) -> None:
    """Score each document in bits per byte using a model from fit_language."""
    score = model_files.load_mixing_model(rows.sparkSession, model).score("text")
    rows.select("doc_id", score.alias("score")).select(
        "doc_id", "score.*"
    ).write.parquet(output)


def fit_fingerprints(rows: DataFrame, output: str) -> None:
    """Compute the entropy ranks that identify rare byte windows and save them as a model."""
    model_files.save_entropy_ranks(
        rows.sparkSession, digests.compute_entropy_ranks(rows), output
    )


def fingerprint(rows: DataFrame, output: str, model: str) -> None:
    """Compute each document's digest using a model from fit_fingerprints."""
    ranks = model_files.load_entropy_ranks(rows.sparkSession, model)
    rows.select(
        "doc_id", digests.compute_digest("text", ranks).alias("digest")
    ).write.parquet(output)


def deduplicate(
    rows: DataFrame, output: str, shingle_words: int = 3, max_distance: int = 2
) -> None:
    """Deduplicate with SimHash, keeping one document per group of near duplicates."""
    drop_near_duplicates(rows, shingle_words, max_distance).write.parquet(output)


def decontaminate(
    rows: DataFrame,
    output: str,
    benchmark: str,
    max_edit_share: float = Matching.max_edit_share,
) -> None:
    """Drop documents that contain a match for any item in a benchmark table (item_id, text)."""
    benchmark_df = _read(rows.sparkSession, benchmark)
    drop_contaminated(rows, benchmark_df, Matching(max_edit_share)).write.parquet(
        output
    )


def mask(rows: DataFrame, output: str) -> None:
    """Replace PII in the documents with placeholders."""
    mask_personal_data(rows).write.parquet(output)


def label_licenses(rows: DataFrame, output: str, threshold: float = 0.8) -> None:
    """Detect the licenses declared in each document."""
    scan_licenses(rows, threshold=threshold).write.parquet(output)


def judge_urls(rows: DataFrame, output: str, rules: str) -> None:
    """Apply URL rules (verdict plus either pattern, or host and path) to (page_id, url) rows."""
    rules_df = _read(rows.sparkSession, rules)
    compile_rules = (
        url_rules.pattern_rules
        if "pattern" in rules_df.columns
        else url_rules.site_rules
    )
    url_rules.judge_urls(rows, compile_rules(rules_df)).write.parquet(output)


def shard(rows: DataFrame, output: str, shards: int = 16) -> None:
    """Partition the documents into shard directories of roughly equal byte size."""
    write_shards(assign_shards(rows, shards), output)


def pack_sequences(
    rows: DataFrame, output: str, tokenizer: str, length: int = 2048, end_id: int = 0
) -> None:
    """Tokenize the documents using a tokenizer JSON file and pack them into training sequences."""
    pieces_df = tokenize_into_pieces(rows, tokenizer, length, end_id)
    assemble_sequences(pack(pieces_df, length)).write.parquet(output)


COMMANDS = (
    fit_quality,
    filter_quality,
    fit_language,
    score_language,
    fit_fingerprints,
    fingerprint,
    deduplicate,
    decontaminate,
    mask,
    label_licenses,
    judge_urls,
    shard,
    pack_sequences,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a subparser per command; parameters after ``rows`` and ``output`` become options."""
    parser = argparse.ArgumentParser(
        prog="reelmart.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("rows", help="Parquet file or folder")
        subparser.add_argument("output", help="a path that does not exist yet")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=param.annotation,
                required=required,
                default=param.default,
                help="a path" if required else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        model_files.require_path_absent(spark, options["output"])
        with checkpoint_scope(spark):
            job(_read(spark, options.pop("rows")), **options)
    except (ReelmartError, ValueError, FileNotFoundError) as exc:
        print(f"reelmart.llm: {exc}", file=sys.stderr)
        return 1
    return 0


def _read(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path, "table")
    return spark.read.parquet(path)
