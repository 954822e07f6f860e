"""Encode a text column as BPE token ids and decode them back to text, without a shuffle."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.llm.arrays import slice_by_size
from tabrisk.llm.bpe import ByteBpe
from tabrisk.llm.frames import make_text_udf, sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 2 * 2**20
_BATCH_TOKENS = 2**20


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_bpe(path: str) -> ByteBpe:
    """Load a tokenizers ``.json`` file. The file only needs to exist on the driver."""
    return ByteBpe.from_json(Path(path).read_bytes())


def encode_texts(
    documents: DataFrame, bpe: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, replacing any existing column of that name.

    Texts are never truncated. A null or empty text yields no ids. A special token's string within a text
    is encoded as that token. All rows are preserved, including duplicates.
    """
    encode_udf = make_text_udf(bpe.encode, "array<int>", BATCH_BYTES)
    return documents.withColumn("token_ids", encode_udf(sanitize_text(text_column)))


def decode_tokens(
    df: DataFrame, bpe: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    Special tokens are included in the output. A null list is treated as empty, null and unknown ids are
    skipped, and incomplete UTF-8 sequences decode to U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), _BATCH_TOKENS
            ):
                yield bpe.decode(batch[row_slice])

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(column(ids_column)))


def encode_and_decode(
    documents: DataFrame, bpe: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` followed by ``decode_tokens`` in a single Python UDF."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = bpe.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, bpe.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        round_trip, "token_ids array<int>, decoded string", BATCH_BYTES
    )
    result = round_trip_udf(sanitize_text(text_column))
    return documents.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
