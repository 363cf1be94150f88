"""Tokenize and detokenize a corpus with a SentencePiece model."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size

from layerwise.llm.piece_model import SentencePieceModel
from layerwise.llm.runtime import apply_sliced, to_python_strings

MAX_MODEL_BYTES = 64 * 2**20


class Tokenizer:
    """A broadcast SentencePiece model. Encoding and decoding never shuffle or drop rows."""

    def __init__(self, spark: SparkSession, model: bytes):
        if len(model) > MAX_MODEL_BYTES:
            raise ValueError(
                f"A model of {len(model)} bytes is too large to broadcast."
            )
        self._model = spark.sparkContext.broadcast(SentencePieceModel(model))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids without BOS or EOS; empty text gives an empty array.

        Nulls are preserved, and special token names are treated as plain text. Out-of-vocabulary
        characters use byte fallback if the model supports it, otherwise the unknown token id.
        """
        model = self._model
        return apply_sliced(
            lambda texts: _propagate_nulls(
                texts, model.value.encode(to_python_strings(texts))
            ),
            text,
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, preserving nulls. Invalid ids decode as the unknown token.

        The round trip is lossless if the model has byte fallback and does not normalise.
        """
        model = self._model
        return apply_sliced(
            lambda id_lists: _propagate_nulls(
                id_lists, pa.array(model.value.decode(id_lists))
            ),
            ids,
            "string",
        )

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return the token `ids` and an `exact` round-trip flag, computed in one Python worker."""
        model = self._model

        def check_round_trip(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(to_python_strings(texts))
            is_exact = pc.equal(pa.array(model.value.decode(ids)), texts).fill_null(
                True
            )
            return pa.StructArray.from_arrays(
                [_propagate_nulls(texts, ids), is_exact], ["ids", "exact"]
            )

        return apply_sliced(
            check_round_trip, text, "struct<ids: array<int>, exact: boolean>"
        )


def add_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text`, adding `token_ids`, `n_tokens` and `round_trip` (true if lossless).

    Null text gets null ids and counts as lossless.
    """
    encoded = tokenizer.encode_and_verify("text")
    ids, is_exact = encoded["ids"], encoded["exact"]
    return docs.withColumns(
        {"token_ids": ids, "n_tokens": array_size(ids), "round_trip": is_exact}
    )


def _propagate_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    return (
        pc.if_else(inputs.is_valid(), results, None) if inputs.null_count else results
    )
