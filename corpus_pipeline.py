"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

Each stage takes a Spark session, the documents output by the previous stage, and the directory of
the corpus tables. All stages except the last preserve the input columns. Null text is treated as
empty, and empty input produces empty output. See ``reelmart.llm`` for the remaining rules.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.packing import assemble_sequences, pack
from reelmart.llm.pii import mask_personal_data
from reelmart.llm.quality import fit_quality_model, filter_by_quality
from reelmart.llm.queries import (
    SEQUENCE_LENGTH,
    read_training_labels,
    tokenize_documents,
)
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.tables import read_table
from reelmart.session import build_session
from reelmart.sources.scratch import checkpoint_result

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Spark defaults to 64 MB, and each batch is held off-heap in both the executor and Python worker.
    """
    if _BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    _configure_arrow_batch_size(spark)
    return filter_by_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each near-duplicate group."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    _configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    _configure_arrow_batch_size(spark)
    return pack(
        tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_identifiers),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, checkpointing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline, and write one row for each training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("reelmart-corpus")
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
