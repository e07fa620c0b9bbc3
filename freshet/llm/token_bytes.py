"""Tokenizers that map each token to exact bytes, so that two tokenizations can be aligned."""

import json
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from freshet.llm.tokenization import Encoder
from freshet.llm.words import (
    decode_words,
    concat_segments,
    lengths_to_offsets,
    get_bytes_and_offsets,
)


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Drop the tokens of texts where `mask` is false, leaving those texts as empty entries."""
        counts = np.diff(self.offsets)
        return Tokens(
            self.ids[np.repeat(mask, counts)], lengths_to_offsets(counts * mask)
        )


class ByteTokenizer:
    """Encodes texts with a leading space and no special tokens, and maps each id to its bytes."""

    def __init__(self, pieces: list[bytes], encode: Callable[[pa.Array], Tokens]):
        self.pieces = pa.array(pieces, pa.large_binary())
        self.encode = encode
        self.lengths = np.array([len(piece) for piece in pieces])
        self._stored_as = np.dtype("<u2" if len(pieces) <= 2**16 else "<u4")

    @classmethod
    def loader(cls, path: str) -> Callable[[], "ByteTokenizer"]:
        """Read a byte-level ``.json`` or SentencePiece model and return a tokenizer factory."""
        factory = cls.byte_level if path.endswith(".json") else cls.sentence_piece
        return partial(factory, Path(path).read_bytes())

    @classmethod
    def byte_level(cls, tokenizer_json: bytes) -> "ByteTokenizer":
        """Build from a ``tokenizers`` model that represents each byte as a printable character."""
        printable = [code for code in range(33, 256) if chr(code).isprintable()]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        config = json.loads(tokenizer_json)
        encoder = Encoder(tokenizer_json.decode(), True)
        vocab = config["model"]["vocab"].items()
        pieces = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }

        def encode(texts: pa.Array) -> Tokens:
            ids = encoder.encode(_prepend_space(texts))
            return Tokens(ids.values.to_numpy(), ids.offsets.to_numpy())

        return cls(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)], encode
        )

    @classmethod
    def sentence_piece(cls, model_proto: bytes) -> "ByteTokenizer":
        """Build from a SentencePiece model, which uses U+2581 for spaces and prepends one itself."""
        processor = SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace("▁", " ").encode()

        def encode(texts: pa.Array) -> Tokens:
            ids = [processor.encode(text) for text in decode_words(texts)]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            return Tokens(
                flat_ids, lengths_to_offsets([len(text_ids) for text_ids in ids])
            )

        return cls(
            [id_to_bytes(token_id) for token_id in range(len(processor))], encode
        )

    def spells(self, tokens: Tokens, texts: pa.Array) -> np.ndarray:
        """Return a mask of the binary texts whose tokens decode to exactly a space plus the text."""
        decoded = concat_segments(self.pieces.take(tokens.ids), tokens.offsets)
        return pc.equal(decoded, _prepend_space(texts)).to_numpy(zero_copy_only=False)

    def packed(self, tokens: Tokens) -> pa.Array:
        """Serialize each text's ids as little-endian uint16, or uint32 for larger vocabularies."""
        offsets = (tokens.offsets * self._stored_as.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(tokens.ids.astype(self._stored_as)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def unpacked(self, packed_ids: pa.Array) -> Tokens:
        """Deserialize token ids written by `packed`."""
        data, offsets = get_bytes_and_offsets(packed_ids)
        ids = np.frombuffer(data, self._stored_as).astype(np.int64)
        return Tokens(ids, offsets // self._stored_as.itemsize)


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
