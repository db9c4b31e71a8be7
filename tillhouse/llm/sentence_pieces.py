"""SentencePiece encoding and decoding.

Token ids are produced by the BPE encoder in ``merges``. The sentencepiece library handles model loading,
normalisation and decoding, and each batch of ids is validated against its encoder.
"""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import from_lists, to_list_array
from tillhouse.llm.batches import Fields, make_batch_udf, clean_text, with_struct_fields
from tillhouse.llm.merges import BpeEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger slices have more duplicate words, which are encoded only once, but memory usage is 40x the slice size.
_SLICE_BYTES = 3 * 2**19


class SentencePieceCodec:
    """A SentencePiece model, loaded once on the driver and serialised to the executors with their tasks.

    ``model_file`` defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``. One in every ``check_every`` texts is also
    encoded with the sentencepiece library, and any mismatch fails the job.
    """

    def __init__(
        self, model_file: str | os.PathLike | None = None, check_every: int = 1
    ):
        self._model = Path(
            model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._check_every = check_every
        self._library = SentencePieceProcessor(model_proto=self._model)
        self._encoder = BpeEncoder(self._library)

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each text as token ids, adding the BOS and EOS ids."""
        texts = strings.to_pylist()
        ids, offsets = self._encoder.encode(
            [self._library.normalize(text) for text in texts]
        )
        for row in range(0, len(texts), self._check_every):
            if not np.array_equal(
                ids[offsets[row] : offsets[row + 1]],
                self._library.encode_as_numpy(texts[row]),
            ):
                raise ValueError(
                    f"The library encodes {texts[row][:80]!r} differently. Is the model of the BPE type?"
                )
        special_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        return to_list_array(
            np.insert(ids, np.repeat(offsets, 2)[1:-1], special_ids),
            offsets + 2 * np.arange(len(offsets)),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and out-of-vocabulary ids map to the UNK token."""
        ids, offsets = from_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < self._library.get_piece_size())
        ids = np.where(in_vocab, ids, self._library.unk_id()).astype(np.int32)
        return pa.array(
            [self._library.decode(ids[start:end]) for start, end in pairwise(offsets)]
        )

    def round_trip(self, strings: pa.Array) -> Fields:
        ids = self.encode(strings)
        return {"ids": ids, "decoded": self.decode(ids)}


def encode_text(text: Column | str, codec: SentencePieceCodec) -> Column:
    """Encode a text column as token ids, without truncation. Null or empty text yields only the BOS and EOS ids."""
    return make_batch_udf(codec.encode, "array<int>", _SLICE_BYTES)(clean_text(text))


def decode_ids(ids: Column | str, codec: SentencePieceCodec) -> Column:
    """Decode a column of token ids to text. A null or empty array yields an empty string."""
    return make_batch_udf(codec.decode, "string")(ids)


def round_trip(text: Column | str, codec: SentencePieceCodec) -> Column:
    """Encode and decode a text column in one pass, returning a struct of ``ids`` and ``decoded``."""
    return make_batch_udf(
        codec.round_trip, "ids array<int>, decoded string", _SLICE_BYTES
    )(clean_text(text))


def encode_documents(documents: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Encode the full ``text`` and append ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to it).

    Null text is treated as empty. BPE merges with equal scores are applied left to right. Rows are encoded
    independently, so duplicates get the same ids. Existing columns with these three names are overwritten; other
    columns pass through.
    """
    result = round_trip("text", codec)
    fields = F.struct(
        result["ids"].alias("ids"),
        F.size(result["ids"]).cast("long").alias("n_tokens"),
        (result["decoded"] == clean_text("text")).alias("lossless"),
    )
    return with_struct_fields(documents, fields)
