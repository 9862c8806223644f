"""SentencePiece encoding and decoding of whole texts, as column functions over a compiled transducer."""

import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.errors import EdgewiseError
from edgewise.llm.piece_model import read_piece_model
from edgewise.llm.rewriting import Rewriter
from edgewise.llm.text import list_array, map_texts, lengths_to_offsets, struct_array
from edgewise.llm.transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"
# Equal words are encoded once per chunk, so large chunks save work.
CHUNK_BYTES = 2**20

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class _Decoder:
    """Runs the transducer backwards, which takes no search."""

    def __init__(self, transducer: PieceTransducer):
        model = transducer.model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._unknown_id = model.unknown_id
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])
        self._has_prefix = np.array(model.begins_word) & (
            model.adds_prefix or model.squeezes_spaces
        )
        self._rewrite = Rewriter(model.output_rules)

    def __call__(self, lists: pa.ListArray) -> Sequence[str]:
        offsets = lengths_to_offsets(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        ids = lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        joined = pc.binary_join(
            list_array(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        texts = []
        for raw, (start, end) in zip(joined, pairwise(offsets)):
            own = ids[start:end]
            skipped = (
                int(self._has_prefix[own[self._is_visible[own].argmax()]]) if raw else 0
            )
            texts.append(_decode_utf8(raw[skipped:]))
        return self._rewrite(texts)


def _decode_utf8(raw: bytes) -> str:
    """UTF-8, with one replacement character for each byte that is not part of a character."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class PieceTokenizer:
    """A SentencePiece model file, by default ``DEFAULT_MODEL`` in the folder ``TOKENIZER_DIR``.

    The file is read and compiled once, and travels with the tasks, so executors do not need it.
    """

    def __init__(self, model_path: str | None = None):
        if not model_path and "TOKENIZER_DIR" not in os.environ:
            raise EdgewiseError(
                "name a SentencePiece model file, or set TOKENIZER_DIR to a folder of tokenizers"
            )
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._transducer = PieceTransducer(read_piece_model(path))

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text, without begin or end marks. A null or empty text has none."""
        return map_texts(text, self._transducer.encode, "array<int>", CHUNK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """The text of an array of ids. A null array is empty, and a null or unknown id is the unknown piece."""
        decoder = _Decoder(self._transducer)

        def compute(lists: pa.Array) -> pa.Array:
            return pa.array(decoder(lists), pa.string())

        return F.arrow_udf(compute, "string")(ids)

    def encode_and_verify(self, text: Column | str) -> Column:
        """A struct of ``token_ids`` and ``round_trip``, which says whether decoding them gives the text again."""
        encoder = self._transducer.encode
        decoder = _Decoder(self._transducer)

        def compute(texts: list[str]) -> pa.Array:
            ids = encoder(texts)
            intact = pa.array(
                [text == decoded for text, decoded in zip(texts, decoder(ids))],
                pa.bool_(),
            )
            return struct_array(token_ids=ids, round_trip=intact)

        return map_texts(
            text, compute, "token_ids array<int>, round_trip boolean", CHUNK_BYTES
        )


def tokenize(
    docs: DataFrame, tokenizer: PieceTokenizer, text_column: str = "text"
) -> DataFrame:
    """Each row with ``token_ids``, ``n_tokens`` and ``round_trip``, in place of any columns with those names.

    A null text is empty: it has no ids and makes the round trip. Texts of any length are encoded whole. A text that
    holds the word mark U+2581 comes back with a space there, and so does not; nor does one that the model's normaliser
    changes. Other columns, nulls in them and repeated rows are passed on. An empty table gives an empty result.
    """
    encoded = docs.withColumn("token_ids", tokenizer.encode_and_verify(text_column))
    both = F.col("token_ids")
    return encoded.withColumns(
        {
            "token_ids": both["token_ids"],
            "n_tokens": F.size(both["token_ids"]),
            "round_trip": both["round_trip"],
        }
    )
