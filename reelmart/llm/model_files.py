"""Save and load fitted models so that all batches of a corpus are scored consistently.

A model consists of a few arrays whose size is bounded by its settings. It is stored as a NumPy
archive on any file system Spark can access. Archives contain no executable code, and existing files
are never overwritten.
"""

from io import BytesIO
from zipfile import is_zipfile

import numpy as np
from pyspark.sql import SparkSession

from reelmart.errors import MissingInputError, OutputExistsError
from reelmart.llm.context_mixing import MixingModel
from reelmart.llm.quality import QualityModel
from reelmart.sources.filesystem import exists, resolve_hadoop_path, require_path


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a quality classifier to a new file."""
    _save_arrays(
        spark,
        path,
        ratios=model.ratios,
        weights=model.weights,
        bias=np.array(model.bias),
    )


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a quality classifier saved by :func:`save_quality_model`."""
    ratios, weights, bias = _load_arrays(
        spark, path, "quality model", "ratios", "weights", "bias"
    )
    return QualityModel(ratios, weights, float(bias))


def save_mixing_model(spark: SparkSession, model: MixingModel, path: str) -> None:
    """Write a context-mixing model to a new file."""
    counts = model.counts.value
    _save_arrays(
        spark, path, counts=counts, weights=model.weights, corrections=model.corrections
    )


def load_mixing_model(spark: SparkSession, path: str) -> MixingModel:
    """Load a context-mixing model saved by :func:`save_mixing_model`."""
    counts, *mixer_params = _load_arrays(
        spark, path, "language model", "counts", "weights", "corrections"
    )
    return MixingModel(spark.sparkContext.broadcast(counts), *mixer_params)


def save_entropy_ranks(spark: SparkSession, ranks: np.ndarray, path: str) -> None:
    """Write entropy ranks to a new file. Digests must use the same ranks to be comparable."""
    _save_arrays(spark, path, ranks=ranks)


def load_entropy_ranks(spark: SparkSession, path: str) -> np.ndarray:
    """Load entropy ranks saved by :func:`save_entropy_ranks`."""
    return _load_arrays(spark, path, "table of entropy ranks", "ranks")[0]


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise :class:`OutputExistsError` if a file or directory exists at the path."""
    if exists(spark, path):
        raise OutputExistsError(f"{path} already exists")


def _save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    require_path_absent(spark, path)
    archive = BytesIO()
    np.savez_compressed(archive, **arrays)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()


def _load_arrays(
    spark: SparkSession, path: str, description: str, *names: str
) -> list[np.ndarray]:
    require_path(spark, path, description)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        stream = fs.open(hadoop_path)
        try:
            archive = BytesIO(stream.readAllBytes())
        finally:
            stream.close()
        # A ZIP file ends with its central directory, so a partial write fails this check.
        if is_zipfile(archive):
            archive.seek(0)
            with np.load(archive) as arrays:
                if set(arrays) == set(names):
                    return [arrays[name] for name in names]
    raise MissingInputError(f"{path} is not a complete {description}")
