"""Encode text to byte-pair encoding (BPE) token ids and decode it back.

Spark computes word frequencies over the corpus. The most frequent words and their ids are compiled into a transducer
that every executor memory-maps. Other words fall back to exact BPE merging, so the lexicon never affects the output.
"""

import uuid
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm.arrays import list_array, sizes_to_offsets, struct_array
from parcelwatch.llm.lexicon import Lexicon, compile_lexicon
from parcelwatch.llm.merging import BpeMerger
from parcelwatch.llm.pretokenizer import unspell
from parcelwatch.llm.runtime import (
    map_texts,
    sliced_udf,
    store,
    sanitize_text,
    with_struct_fields,
)
from parcelwatch.llm.vocabulary import Vocabulary
from parcelwatch.sources import storage

MAX_LEXICON_WORD_LENGTH = 48

# Each distinct word is encoded once per slice, so larger slices than usual are more efficient.
ENCODING_SLICE_BYTES = 4 << 20


def build_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_words: int = 100_000,
    output_dir: str | None = None,
) -> str:
    """Compile up to ``max_words`` of the corpus's most frequent words into a new lexicon file and return its path.

    Words tied across the cutoff are all excluded. An empty DataFrame produces an empty lexicon. The file can be
    reused for any corpus, but only with the same vocabulary.
    """
    spark = docs.sparkSession
    pretokenizer = spark.sparkContext.broadcast(vocabulary.pretokenizer)

    def count_words(batch: pa.RecordBatch) -> dict:
        words = pretokenizer.value.split(batch["text"])
        return {"word": words.distinct, "uses": np.bincount(words.choices)}

    word_counts = (
        map_texts(
            docs.select("text"),
            count_words,
            "word binary, uses long",
            ENCODING_SLICE_BYTES,
        )
        .filter(F.length("word") <= MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    with storage.scratch_dir(spark, "words") as scratch:
        words = _collect_top_words(store(word_counts, scratch), max_words)
    ids = BpeMerger(vocabulary).merge(pa.array(words, pa.large_binary())).to_pylist()
    path = f"{output_dir or storage.new_work_dir(spark, 'lexicon')}/{uuid.uuid4().hex}.lexicon"
    storage.write_bytes(spark, path, compile_lexicon(dict(zip(words, ids))))
    return path


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, without shuffling the texts.

    Null or empty text produces no ids. Special token strings in the text are encoded as those tokens, and no tokens
    are prepended or appended. Duplicate rows are preserved, and no other column is read.

    Args:
        lexicon_path: A path returned by ``build_lexicon``. By default, a lexicon is built from ``docs``.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(
        spark, vocabulary, lexicon_path or build_lexicon(docs, vocabulary)
    )
    encode_udf = sliced_udf(
        spark,
        lambda texts: encoder.value.encode(texts),
        "array<int>",
        ENCODING_SLICE_BYTES,
    )
    return docs.withColumn("ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the tokenizer's decoding of ``ids``, including special tokens.

    Null and unknown ids are skipped. A null or empty list decodes to an empty string.
    """
    decoder = df.sparkSession.sparkContext.broadcast(Decoder(vocabulary))
    decode_udf = sliced_udf(
        df.sparkSession, lambda ids: decoder.value.decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Encode and then decode in a single UDF, so each task uses one Python worker instead of two."""
    spark = docs.sparkSession
    encoder = broadcast_encoder(
        spark, vocabulary, lexicon_path or build_lexicon(docs, vocabulary)
    )
    decoder = spark.sparkContext.broadcast(Decoder(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.value.encode(texts)
        return struct_array(ids=ids, decoded=decoder.value.decode(ids))

    round_trip_udf = sliced_udf(
        spark,
        encode_and_decode,
        "struct<ids array<int>, decoded string>",
        ENCODING_SLICE_BYTES,
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text()))


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary, lexicon_path: str | None
):
    """Broadcast an ``Encoder``. Spark distributes the lexicon file to all executors, including any added later."""
    if lexicon_path:
        spark.sparkContext.addFile(lexicon_path)
    return spark.sparkContext.broadcast(
        Encoder(vocabulary, lexicon_path and lexicon_path.rpartition("/")[2])
    )


def _collect_top_words(word_counts: DataFrame, max_words: int) -> list[bytes]:
    """Collect the most frequent words. A count histogram sets the cutoff, so only those words reach the driver."""
    total_words, cutoff = 0, 0
    for frequency, n_words in (
        word_counts.groupBy("uses").count().orderBy(F.desc("uses")).take(max_words + 1)
    ):
        total_words += n_words
        if total_words > max_words:
            cutoff = frequency
            break
    return [
        bytes(row.word) for row in word_counts.filter(F.col("uses") > cutoff).collect()
    ]


class Encoder:
    """Encodes text to token ids. Without a lexicon, it applies BPE merges to every distinct word in a batch."""

    def __init__(self, vocabulary: Vocabulary, lexicon_name: str | None = None):
        self._pretokenizer = vocabulary.pretokenizer
        self._merger = BpeMerger(vocabulary)
        self._lexicon_name = lexicon_name

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_idx, offsets = self._pretokenizer.split(texts)
        if self._lexicon_name:
            is_known, known_ids = self._lexicon.look_up(words)
            ids = pa.concat_arrays(
                [known_ids, self._merger.merge(words.filter(~is_known))]
            )
            word_idx = (
                np.where(
                    is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known)
                )
                - 1
            )[word_idx]
        else:
            ids = self._merger.merge(words)
        ordered_ids = ids.take(word_idx)
        return list_array(ordered_ids.values, ordered_ids.offsets.to_numpy()[offsets])

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(SparkFiles.get(self._lexicon_name))


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._restores_bytes = vocabulary.decodes_bytes
        added_ids = set(vocabulary.added.values())
        tokens = enumerate(vocabulary.tokens)
        self._tokens = pa.array(
            [
                (
                    unspell(token)
                    if self._restores_bytes and i not in added_ids
                    else token.encode()
                )
                for i, token in tokens
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        if not is_known.all():
            flat_ids = flat_ids[is_known]
            offsets = sizes_to_offsets(is_known)[offsets]
        tokens = list_array(self._tokens.take(flat_ids), offsets)
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").to_pylist()
            ]
        )
