"""Compression-based language identification.

Each language has a zstandard raw-content dictionary, which is simply text in that language. A text
is assigned the language whose dictionary compresses it best, and is rejected if the margin over
the second best is too small. Classification takes a single pass with no shuffle.
"""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from vitalstream.frames import collect_bounded
from vitalstream.llm.columns import PassthroughColumns, text_bytes, text_or_empty
from vitalstream.operators.barriers import flatten
from vitalstream.session import register_pickle_by_value

UNDETERMINED = "und"

# Documents sampled per dictionary, and the length of the excerpt taken from each.
SAMPLE_DOCS = 256
EXCERPT_CHARS = 400

# Together with the sample limits, this caps how much data is collected and broadcast.
MAX_LANGUAGES = 500

# Minimum fraction of bytes that the best language must save over the second best.
MIN_MARGIN = 0.01

# Compress in blocks, or a long text's own history would outweigh the dictionary.
BLOCK_BYTES = 1_024

# Without padding, short texts would be stored uncompressed, at the same size for every dictionary.
_PADDING = bytes(64)

_COMPRESSION_LEVEL = 5


def train_dictionaries(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from a deterministic sample of up to ``sample_docs`` texts.

    Rows with a null ``lang``, or whose ``text`` is null or has no letters, are ignored. Excerpts
    are deduplicated. Empty input produces no dictionaries.
    """
    text = text_or_empty()
    excerpt_start = greatest((length(text) - excerpt_chars) / 2, lit(0)).cast("int") + 1
    excerpts_df = labelled_df.filter(
        col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        xxhash64("doc_id", text).alias("draw"),
        substring(text, excerpt_start, lit(excerpt_chars)).alias("excerpt"),
    )
    # Sample one excerpt per hash bucket to avoid shuffling a whole language to a single task.
    buckets = excerpts_df.groupBy("lang", pmod("draw", lit(sample_docs)))
    sample_df = buckets.agg(F.min(struct("draw", "excerpt")).alias("won")).select(
        "lang", "won.*"
    )
    rows = collect_bounded(
        sample_df, MAX_LANGUAGES * sample_docs, "excerpts of all languages"
    )

    by_language: dict[str, list[str]] = {}
    for row in sorted(rows):
        by_language.setdefault(row.lang, []).append(row.excerpt.lower())
    return {
        lang: " ".join(dict.fromkeys(texts)).encode()
        for lang, texts in by_language.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

    ``score`` is the margin: the fraction of bytes (0 to 1) that the best language saves over the
    second best, or over no dictionary if there is only one language. Texts below ``min_margin`` are
    rejected but keep their prediction. Ties go to the language that sorts first, with score 0.

    Texts that are null or have no letters are labelled ``und`` and rejected with score 0, as are
    all texts if there are no dictionaries. Duplicate rows get identical results, and empty input
    produces empty output.
    """
    register_pickle_by_value()
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _make_compressor(content)
            for lang, content in broadcast_dicts.value.items()
        }
        for texts in batches:
            predictions = [
                _predict_language(text.as_py(), compressors) for text in texts
            ]
            yield pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

    passthrough = PassthroughColumns(docs, "text")
    predictions_df = flatten(passthrough.rows, classify(text_bytes()))
    is_rejected = (col("lang_pred") == UNDETERMINED) | (col("score") < min_margin)
    predictions_df = predictions_df.withColumn("rejected", is_rejected)
    return passthrough.restore(predictions_df, "lang_pred", "score", "rejected")


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    ).compress


def _predict_language(
    data: bytes, compressors: Mapping[str, Callable]
) -> tuple[str, float]:
    text = data.decode(errors="replace")
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    lowered = text.lower().encode()
    blocks = [lowered[i : i + BLOCK_BYTES] for i in range(0, len(lowered), BLOCK_BYTES)]

    def compressed_size(compress: Callable[[bytes], bytes]) -> int:
        return sum(len(compress(block + _PADDING)) for block in blocks)

    (best_size, language), *others = sorted(
        (compressed_size(c), lang) for lang, c in compressors.items()
    )
    second_best_size = others[0][0] if others else compressed_size(zstandard.compress)
    return language, max(0.0, 1 - best_size / second_best_size)
