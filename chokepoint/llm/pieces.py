"""SentencePiece encoding and decoding: an Aho-Corasick automaton over the pieces drives a one-pass Viterbi search.

The ids match those of the `sentencepiece` library, which is used here only to read the model and to normalise text.
"""

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from chokepoint.llm.frames import add_arrow_columns, cache_per_worker, read_file
from chokepoint.llm.piece_model import is_bpe_model, read_user_defined_symbols
from chokepoint.llm.piece_search import BOUNDARY, NO_PIECE, PieceSearch

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece conventions: the space marker, the decoded text of an unknown piece, and the score a user-defined symbol
# gets for each byte after its first.
_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_SYMBOL_BONUS = 0.1


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenise each full text, adding `piece_ids`, their count `n_pieces`, and a `round_trip` flag for lossless decoding.

    The model file defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory. An empty text has no pieces. A null
    text has null ids, which decode to null, and a count of 0. Rows are encoded independently, including duplicates.

    The round trip fails only where the model itself is lossy: normalised text, out-of-vocabulary characters when there
    is no byte fallback, and the space marker U+2581, which decodes to a space. Control pieces such as `<s>` in the
    input are treated as plain text, whereas user-defined symbols get their own ids. Supports unigram and BPE models.
    """
    get_codec = _get_codec_factory(docs, model_path)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        ids = get_codec().encode(texts)
        return (
            ids,
            pc.list_value_length(ids).fill_null(0),
            pc.equal(get_codec().decode(ids), texts).fill_null(True),
        )

    return add_arrow_columns(
        docs,
        encode_batch,
        ["text"],
        "piece_ids array<int>, n_pieces bigint, round_trip boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `piece_ids` into `text`. A null array decodes to a null text.

    Control pieces decode to an empty string. A null or out-of-vocabulary id is treated as the unknown piece, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = _get_codec_factory(encoded_df, model_path)
    return add_arrow_columns(
        encoded_df, lambda ids: (get_codec().decode(ids),), ["piece_ids"], "text string"
    )


def _get_codec_factory(df: DataFrame, model_path: str | None):
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = read_file(df.sparkSession, path)
    return cache_per_worker(df.sparkSession, PieceCodec, model, is_bpe_model(model))


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialised model. `by_merges` selects BPE and is inferred if omitted."""

    def __init__(self, model: bytes, by_merges: bool | None = None):
        processor = SentencePieceProcessor(model_proto=model)
        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()
        vocab, self.byte_ids, decoded_pieces = (
            {},
            np.full(256, self.unknown_id, np.int32),
            [],
        )
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                decoded_pieces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                decoded_pieces.append(
                    _UNKNOWN_TEXT.encode() if piece_id == self.unknown_id else b""
                )
            else:
                decoded_pieces.append(piece.replace(_SPACE, " ").encode())
                if not processor.is_unused(piece_id):
                    vocab[decoded_pieces[-1].decode()] = piece_id
        by_merges = is_bpe_model(model) if by_merges is None else by_merges
        symbols = {
            symbol.replace(_SPACE, " ") for symbol in read_user_defined_symbols(model)
        }
        if by_merges:
            vocab = {
                piece: piece_id
                for piece, piece_id in vocab.items()
                if piece in symbols or vocab.keys() >= set(piece)
            }
        self.ids = np.array(list(vocab.values()), np.int32)
        self.spellings = pa.array(decoded_pieces, pa.binary())
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE)
        self.openers = {
            piece_id
            for piece, piece_id in vocab.items()
            if adds_dummy_prefix and piece.startswith(" ")
        }
        self.spans_words = any(" " in piece.lstrip(" ") for piece in vocab)

        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        scores |= {
            symbol: _SYMBOL_BONUS * (len(symbol.encode()) - 1) for symbol in symbols
        }
        self.search = PieceSearch(scores, by_merges, symbols)
        # Unigram models select user-defined symbols by score. BPE models split them out first, by leftmost-longest match.
        bpe_symbols = sorted(
            (symbol.encode() for symbol in symbols if by_merges), key=len, reverse=True
        )
        self.set_apart = (
            re.compile(b"|".join(map(re.escape, bpe_symbols))) if bpe_symbols else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        rows = [
            self.normalize(text or "").replace(_SPACE, " ").encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(rows), np.uint8)
        row_offsets = np.cumsum([0, *map(len, rows)])
        # Unless a piece can cross a word boundary, each distinct word only needs to be encoded once.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & (not self.spans_words)
        )
        is_boundary[row_offsets] = True
        for row_bounds in pairwise(row_offsets) if self.set_apart else ():
            for start, end in map(
                re.Match.span, self.set_apart.finditer(data, *row_bounds)
            ):
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(word_offsets.searchsorted(row_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = pc.list_flatten(ids).fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.unknown_id,
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        rows = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(flat_ids)), b""
        ).to_pylist()
        texts = [
            (row[1:] if self._opens_with_space(flat_ids[start:end]) else row).decode(
                errors="replace"
            )
            for row, (start, end) in zip(rows, pairwise(offsets))
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _opens_with_space(self, ids: np.ndarray) -> bool:
        """Check whether the first non-empty piece starts with the dummy prefix space added by the normaliser."""
        return next(
            (
                piece_id in self.openers
                for piece_id in ids
                if self.spellings[piece_id].as_py()
            ),
            False,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data = np.frombuffer(
            bytes([BOUNDARY]).join([b"", *words.to_numpy(zero_copy_only=False), b""]),
            np.uint8,
        )
        pieces = self.search.best_paths(data)
        # Unknown characters fall back to byte pieces. Without byte fallback, consecutive ones become one unknown piece.
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        is_unknown = np.isin(
            char_indices, char_indices[pieces >= len(self.ids)], kind="table"
        )
        ids = np.where(
            is_unknown, self.byte_ids[data], self.ids.take(pieces, mode="clip")
        )
        is_repeated_unknown = (ids == self.unknown_id) & np.roll(is_unknown, 1)
        positions = np.flatnonzero(
            (is_unknown | (pieces != NO_PIECE)) & ~is_repeated_unknown
        )
        return pa.ListArray.from_arrays(
            positions.searchsorted(np.flatnonzero(data == BOUNDARY)), ids[positions]
        )
