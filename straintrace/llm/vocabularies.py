"""Readers for the vocabulary files of published tokenizers."""

import base64
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from straintrace.errors import InputError, SizeLimitError

MAX_FILE_BYTES = 32 << 20
SPACE_MARK = "▁"

# Field numbers and enum values of SentencePiece's model file format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BPE_MODEL_TYPE = 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceVocabulary:
    """Merge ranks by piece, with space markers replaced by spaces. Equal scores share a rank."""

    ranks: dict[str, int]
    leading_space: bool


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_byte_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Ranks are also the token ids."""
    lines = (line.split() for line in _read_bounded(path).splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(
            f"{path} lacks a token for some byte, so it cannot encode every text"
        )
    return ranks


def read_sentencepiece_model(path: str | Path) -> PieceVocabulary:
    """Read a SentencePiece BPE model with byte fallback and no text normalisation.

    Any other kind of model raises an `InputError`, since its token counts would be incorrect.
    """
    fields = list(_iter_protobuf_fields(_read_bounded(path)))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    scores = {
        piece[_PIECE_TEXT]
        .decode()
        .replace(SPACE_MARK, " "): piece.get(_PIECE_SCORE, 0.0)
        for piece in pieces
        if piece.get(_PIECE_TYPE, _NORMAL) == _NORMAL
    }
    requirements = {
        "BPE merges": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "leading space marks": not trainer.get(_SPACE_AS_SUFFIX)
        and normalizer.get(_ESCAPE_SPACES, True),
        "no normalisation": not normalizer.get(_CHARACTER_MAP)
        and not normalizer.get(_SQUEEZE_SPACES, True),
        "no hand-made pieces": all(
            piece.get(_PIECE_TYPE) not in (_USER_DEFINED, _UNUSED) for piece in pieces
        ),
        "a piece for each character it merges": set("".join(scores)) <= scores.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise InputError(f"{path} must be a model with {', '.join(unmet)}")
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return PieceVocabulary(
        {piece: rank_by_score[score] for piece, score in scores.items()},
        bool(normalizer.get(_DUMMY_PREFIX, True)),
    )


def _read_bounded(path: str | Path) -> bytes:
    """Read the file, enforcing a size limit because its contents are shipped to every task."""
    if not Path(path).is_file():
        raise InputError(f"vocabulary file does not exist: {path}")
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise SizeLimitError(f"{path} is larger than {MAX_FILE_BYTES:,} bytes")
    return Path(path).read_bytes()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield `(field_number, value)` pairs from a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        [byte] = stream.read(1)
        return byte if byte < 0x80 else (byte & 0x7F) | read_varint() << 7

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise InputError("not a SentencePiece model file")
        yield field_number, readers[wire_type]()
