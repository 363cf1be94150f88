"""SentencePiece encoding and decoding, using the model as a scored vocabulary for `Segmenter`.

Unigram segmentation selects the path with the highest total score. BPE scores are merge ranks and
are not additive, so two pieces may be adjacent only if BPE merging would keep them separate. The
only valid path is then the model's own tokenization; see Berglund and van der Merwe, "Formalizing
BPE tokenization", NCMA 2023.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from layerwise.llm.viterbi import Segmenter

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX = 1, 3, 3, 24
_CHARACTER_MAP, _ADD_LEADING_SPACE, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2

# The unknown token's penalty relative to the lowest piece score, and its decoded text.
_UNKNOWN_PENALTY = 10
_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# The first code points that need one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


class SentencePieceModel:
    """A unigram or BPE model. Token ids match SentencePiece, except that U+2581 is not a space.

    A user-defined piece is always a single token; overlaps resolve to the leftmost-longest match.
    Raises `ValueError` for other model types and for models with unused pieces.
    """

    def __init__(self, proto: bytes):
        self._proto = proto
        self._library = SentencePieceProcessor(model_proto=proto)
        pieces = [
            dict(_iter_protobuf_fields(piece))
            for field_number, piece in _iter_protobuf_fields(proto)
            if field_number == _PIECES
        ]
        sections = dict(_iter_protobuf_fields(proto))
        trainer, normaliser = (
            dict(_iter_protobuf_fields(sections.get(n, b"")))
            for n in (_TRAINER, _NORMALISER)
        )
        piece_types = [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces]
        self._index([piece[_PIECE_TEXT].decode() for piece in pieces], piece_types)
        if (
            trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not set(piece_types)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE}
            or not set("".join(self._scores)) <= self._scores.keys()
        ):
            raise ValueError(
                "Only unigram and BPE models of ordinary pieces are supported."
            )
        self._is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self._unknown = piece_types.index(_UNKNOWN)
        self._leading_space = " " * normaliser.get(_ADD_LEADING_SPACE, 1)
        self._rewrites = normaliser.get(_CHARACTER_MAP) or normaliser.get(
            _SQUEEZE_SPACES, 1
        )

    def __reduce__(self):
        return SentencePieceModel, (self._proto,)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = list(map(self._normalise, texts))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *map(len, texts)])
        split_points = np.array([*bounds, *self._user_piece_edges(texts, bounds)])
        ids, positions = self._segmenter.segment(code_points, split_points)

        is_unknown = ids == self._unknown
        counts = np.ones(len(ids), int)
        unk_pos = positions[is_unknown]
        if self._byte_ids:
            counts[is_unknown] = np.searchsorted(
                _UTF8_LENGTH_BOUNDARIES, code_points[unk_pos], side="right"
            )
            fallback_bytes = code_points[unk_pos].tobytes().decode("utf-32-le").encode()
            ids = np.repeat(ids, counts)
            ids[ids == self._unknown] = [
                self._byte_ids[byte] for byte in fallback_bytes
            ]
        else:
            counts[is_unknown] = (np.diff(unk_pos, prepend=-2) > 1) | np.isin(
                unk_pos, bounds
            )
            ids = np.repeat(ids, counts)
        offsets = np.cumsum(np.append(0, counts))[np.searchsorted(positions, bounds)]
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Null and out-of-range ids decode as the unknown token."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = (text.decode(errors="replace") for text in joined.to_pylist())
        return [text.removeprefix(self._leading_space) for text in texts]

    def _index(self, pieces: list[str], piece_types: list[int]) -> None:
        self._texts, self._scores, self._byte_ids, self._user_ids, surfaces = (
            {},
            {},
            {},
            {},
            [],
        )
        for piece_id, (piece, piece_type) in enumerate(zip(pieces, piece_types)):
            if piece_type == _NORMAL:
                self._texts[piece_id] = text = piece.replace(SPACE_MARK, " ")
                self._scores[text] = self._library.get_score(piece_id)
                surfaces.append(text.encode())
            elif piece_type == _USER_DEFINED:
                self._user_ids[text := piece.replace(SPACE_MARK, " ")] = piece_id
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if piece_type == _UNKNOWN else b""
                )
        self._surfaces = pa.array(surfaces, pa.binary())

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = np.full(
            len(self._surfaces), min(self._scores.values()) - _UNKNOWN_PENALTY, "f4"
        )
        scores[list(self._texts)] = [
            self._scores[text] for text in self._texts.values()
        ]
        scores[list(self._user_ids.values())] = 0
        vocab = {
            text: piece_id for piece_id, text in self._texts.items()
        } | self._user_ids
        return Segmenter(
            vocab, scores, self._unknown, self._stay_apart if self._is_bpe else None
        )

    def _user_piece_edges(self, texts: list[str], starts: np.ndarray) -> Iterator[int]:
        """Yield split points around each user-defined piece so it encodes as a single token."""
        if self._user_ids:
            longest_first = sorted(self._user_ids, key=len, reverse=True)
            pattern = re.compile("|".join(map(re.escape, longest_first)))
            for text, start in zip(texts, starts):
                yield from (
                    start + pos
                    for match in pattern.finditer(text)
                    for pos in match.span()
                )

    def _normalise(self, text: str) -> str:
        if self._rewrites:
            return self._library.normalize(text).replace(SPACE_MARK, " ")
        return text and self._leading_space + text

    def _stay_apart(self, *ids: int) -> bool:
        """Check whether applying BPE merges to the pieces' characters gives the same pieces."""
        pieces = [self._texts[piece_id] for piece_id in ids if piece_id in self._texts]
        symbols = list("".join(pieces))
        get_score = self._scores.get
        scores = [get_score(left + right, -inf) for left, right in pairwise(symbols)]
        while scores and (best_score := max(scores)) > -inf:
            pos = scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del scores[pos]
            if pos:
                scores[pos - 1] = get_score(symbols[pos - 1] + symbols[pos], -inf)
            if pos < len(scores):
                scores[pos] = get_score(symbols[pos] + symbols[pos + 1], -inf)
        return symbols == pieces


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs; SentencePiece does not expose model settings."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] > 127:
            position += 1
        position += 1
        return sum(
            (byte & 127) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[position : position + length]
            position += length
