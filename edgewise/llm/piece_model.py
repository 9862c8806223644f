"""Parse a SentencePiece model file into plain Python values."""

from dataclasses import dataclass
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto

from edgewise.errors import EdgewiseError

WORD_BOUNDARY_MARKER = "▁"

_Piece = ModelProto.SentencePiece
_ENCODABLE_PIECE_TYPES = (_Piece.NORMAL, _Piece.USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and normalisation settings of a SentencePiece model.

    ``surfaces`` and ``begins_word`` are indexed by piece id. ``byte_ids`` is indexed by byte value, and is empty
    without byte fallback. ``ids`` covers both the learned pieces, which have ``scores``, and the ``user_pieces``.
    ``input_rules`` and ``output_rules`` are precompiled character maps applied before encoding and after decoding,
    and are empty if the model defines none.
    """

    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    input_rules: bytes
    output_rules: bytes
    user_pieces: list[str]
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    begins_word: list[bool]


def _get_surface_form(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {_Piece.CONTROL: "", _Piece.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(WORD_BOUNDARY_MARKER, " "))
        .encode()
    )


def _validate_model_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_types = {piece.type for piece in model.pieces}
    unsupported_features = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "does not mark the starts of words": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "merges through unused pieces": trainer.model_type == trainer.BPE
        and _Piece.UNUSED in piece_types,
        "has a piece with a plain space": any(
            " " in piece.piece
            for piece in model.pieces
            if piece.type in _ENCODABLE_PIECE_TYPES
        ),
    }
    for feature, is_present in unsupported_features.items():
        if is_present:
            raise EdgewiseError(f"cannot compile a SentencePiece model that {feature}")


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model, raising ``EdgewiseError`` if its encoding cannot be reproduced exactly."""
    model = ModelProto.FromString(Path(path).read_bytes())
    _validate_model_supported(model)
    trainer = model.trainer_spec
    pieces = list(model.pieces)
    surfaces = [_get_surface_form(piece, trainer.unk_surface) for piece in pieces]
    return PieceModel(
        is_bpe=trainer.model_type == trainer.BPE,
        adds_prefix=model.normalizer_spec.add_dummy_prefix,
        squeezes_spaces=model.normalizer_spec.remove_extra_whitespaces,
        input_rules=model.normalizer_spec.precompiled_charsmap,
        output_rules=model.denormalizer_spec.precompiled_charsmap,
        user_pieces=[
            piece.piece for piece in pieces if piece.type == _Piece.USER_DEFINED
        ],
        ids={
            piece.piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.type in _ENCODABLE_PIECE_TYPES
        },
        scores={
            piece.piece: piece.score for piece in pieces if piece.type == _Piece.NORMAL
        },
        byte_ids=sorted(
            (k for k, piece in enumerate(pieces) if piece.type == _Piece.BYTE),
            key=surfaces.__getitem__,
        ),
        unknown_id=trainer.unk_id,
        surfaces=surfaces,
        begins_word=[
            piece.type != _Piece.UNKNOWN
            and piece.piece.startswith(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ],
    )
