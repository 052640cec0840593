"""Score text quality by comparing compression under dictionaries of good and bad examples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from cartlake.llm.execution import MEGABYTE, make_text_udf
from cartlake.llm.ragged import Ragged
from cartlake.llm.training import Calibration, labelled_sample

THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 20_000
EXAMPLE_BYTES = 4 * MEGABYTE
DICTIONARY_BYTES = 1 << 15
# Long frames would compress against their own content, masking the difference between dictionaries.
FRAME_BYTES = 256
COMPRESSION_LEVEL = 3
# Smoothing: treat every text as having this many extra bytes that both dictionaries compress by
# half, so that a difference of a few bytes cannot dominate the score of a very short text.
NEUTRAL_BYTES = 100

_FRAME_HEADER_BYTES = 9


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for high-quality and low-quality text."""

    good: bytes
    bad: bytes

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return the good dictionary's ``advantage`` and the mean compressed ``size``, per input byte.

        Highly repetitive text compresses well with both dictionaries, so a small advantage means
        something different than it does for prose. The size lets the calibration account for that.
        """
        content = Ragged.from_binary(texts)
        good_size = _compressed_sizes(content, self.good)
        bad_size = _compressed_sizes(content, self.bad)
        length = content.lengths + NEUTRAL_BYTES
        features = [
            (bad_size - good_size) / length,
            (bad_size + good_size + NEUTRAL_BYTES) / 2 / length,
        ]
        return pa.StructArray.from_arrays(features, ["advantage", "size"])

    def measured(self, documents: DataFrame, column: str) -> DataFrame:
        """Select ``column`` along with each document's compression features."""
        features = make_text_udf(self.measure, "advantage double, size double")("text")
        return documents.select(column, features.alias("measures")).select(
            column, "measures.*"
        )


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_class_bytes: int = EXAMPLE_BYTES,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_documents`` are sampled. Up to half of them, capped at ``max_class_bytes`` per
    class, train the dictionaries. The rest are held out to calibrate the score. Without labels,
    every text scores 0.5.
    """
    sample_df = labelled_sample(documents, labels, "quality", max_documents)
    example_ids_df = broadcast(_sample_example_ids(sample_df, max_class_bytes))
    examples = (
        sample_df.join(example_ids_df, "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    texts = examples["text"].combine_chunks()
    is_good = examples["label"].to_numpy() == 1
    dictionaries = _build_dictionaries(texts.filter(is_good), texts.filter(~is_good))
    calibration_df = sample_df.join(example_ids_df, "doc_id", "left_anti")
    features = dictionaries.measured(calibration_df, "label").toArrow()
    return QualityModel(
        dictionaries, Calibration.fit(*map(np.asarray, features.columns))
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` (probability of high quality) and ``predicted`` (1 or 0).

    Null or empty text favors neither dictionary and is scored as a tie.
    """
    score = model.calibration.probability(col("advantage"), col("size"))
    scored_df = model.dictionaries.measured(documents, "doc_id").select(
        "doc_id", score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_example_ids(sample: DataFrame, max_class_bytes: int) -> DataFrame:
    """Return IDs for a random half of each class in the bounded sample, up to the byte limit."""
    sizes_df = sample.select("doc_id", "label", octet_length("text").alias("size"))
    sizes_df = sizes_df.where(col("size") <= max_class_bytes).withColumn(
        "draw", xxhash64("doc_id")
    )
    shuffled = sizes_df.toArrow().sort_by("draw")
    selected = []
    for label in (0, 1):
        class_rows = shuffled.filter(pc.field("label") == label)
        candidates = class_rows[: (len(class_rows) + 1) // 2]
        selected.append(
            candidates.filter(candidates["size"].to_numpy().cumsum() <= max_class_bytes)
        )
    ids = pa.concat_tables(selected).select(["doc_id"]).combine_chunks()
    return sample.sparkSession.createDataFrame(ids)


def _split_into_frames(text: np.ndarray) -> list[bytes]:
    """Split the text into evenly sized frames of at most ``FRAME_BYTES``."""
    content = text.tobytes()
    count = -(-len(text) // FRAME_BYTES)
    return [
        content[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _build_dictionaries(
    good_texts: pa.Array, bad_texts: pa.Array
) -> CompressionDictionaries:
    """Build dictionaries of the same size, since a larger one would compress every text better."""
    classes = [Ragged.from_binary(texts) for texts in (good_texts, bad_texts)]
    size = min(DICTIONARY_BYTES, *(len(texts.values) for texts in classes))

    def build_dictionary(texts: Ragged) -> bytes:
        if len(texts.values) < 2 * DICTIONARY_BYTES or size < 2 * FRAME_BYTES:
            # Not enough data to train on, so use the raw text as the dictionary.
            return texts.values[:size].tobytes()
        frames = [frame for text in texts for frame in _split_into_frames(text)]
        return zstandard.train_dictionary(
            size, frames, k=64, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()

    return CompressionDictionaries(*map(build_dictionary, classes))


def _compressed_sizes(texts: Ragged, dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    sizes = (
        sum(
            len(compress(frame)) - _FRAME_HEADER_BYTES
            for frame in _split_into_frames(text)
        )
        for text in texts
    )
    return np.fromiter(sizes, np.int64, len(texts))
