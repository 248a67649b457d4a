"""Turn documents into token ids, cut into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelmart.llm import batches
from reelmart.llm.frames import select_texts
from reelmart.llm.word_encoder import ID_TYPE, WordEncoder, encode_texts

# Distinct words are looked for within this much text, and ids are laid out for this much at a time.
_ENCODE_BATCH_BYTES = 8 * batches.MEGABYTE
_OUTPUT_BATCH_BYTES = batches.MEGABYTE


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids`` for the pieces of every document.

    A document is its text's ids, without special tokens, followed by ``end_id``; a null or empty
    text is that id alone. Only a document longer than ``max_length`` is cut, into full pieces and a
    rest. ``start`` counts its ids before the piece, and ``ids`` holds little-endian 32-bit numbers.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library. It is read once, where the
    application starts, and broadcast. Say ``word_by_word`` if it is of the kind that
    :mod:`reelmart.llm.word_encoder` speeds up.
    """
    if max_length < 1:
        raise ValueError("a piece must hold at least one id")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    encoder = WordEncoder(Tokenizer.from_file(tokenizer_file)) if word_by_word else None

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task owns one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches.sliced(stream, "text", _ENCODE_BATCH_BYTES):
            yield from cut_batch(tokenizer, batch)

    def cut_batch(
        tokenizer: Tokenizer, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        if encoder:
            units, borders = encoder.words_of(tokenizer, batch["text"])
        else:
            units = encode_texts(tokenizer, batch["text"])
            borders = np.arange(len(batch) + 1)
        for rows in batches.iter_text_slices(batch["text"], _OUTPUT_BATCH_BYTES):
            edges = borders[rows.start : rows.stop + 1]
            ids, offsets = batches.get_text_buffers(units[edges[0] : edges[-1]])
            ends = offsets[edges - edges[0]] // ID_TYPE.itemsize
            ended = np.insert(ids.view(ID_TYPE), ends[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"][rows], ended, np.diff(ends) + 1, max_length
            )

    texts = select_texts(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-sizes // max_length)
    owners = np.repeat(np.arange(len(sizes)), counts)
    pieces = batches.concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(sizes[owners] - pieces * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owners),
            "piece": pieces.astype(np.int32),
            "start": pieces * max_length,
            "length": lengths,
            "ids": batches.build_binary_array(
                ids, batches.lengths_to_offsets(lengths) * ID_TYPE.itemsize
            ),
        }
    )
