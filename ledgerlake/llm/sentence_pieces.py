"""SentencePiece encoding (by streaming Viterbi) and decoding, without a shuffle.

The model is a unigram or BPE ``.model`` file on the driver; it is broadcast to the executors.
The ``sentencepiece`` package parses the file and normalizes text. This module implements segmentation and decoding.
"""

import re
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, coalesce, col, explode, lit
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerlake.llm.arrays import (
    SLICE_LENGTH,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
)
from ledgerlake.llm.columns import unpack_row, pack_row
from ledgerlake.llm.viterbi import MAX_PIECE_LENGTH, Segmenter

MAX_MODEL_BYTES = 64 * 2**20

_SPACE = "▁"
_PAIR_BITS = 20
# Surrogates never occur in valid text, so they serve as placeholders that stop user-defined pieces from being split.
_SURROGATES = range(0xD800, 0xE000)
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode(
    docs: DataFrame, model_path: str, add_bos: bool = False, add_eos: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

    Null text yields null ids and 0 tokens, and empty text yields only the requested BOS/EOS tokens.
    Out-of-vocabulary characters become byte pieces, or the unknown id if the model has no byte fallback.
    Control piece names are treated as ordinary text. User-defined pieces, such as chat template tokens,
    always encode to one id, with overlaps resolved by leftmost-longest match. Rows are independent, so duplicates
    get identical ids, nulls in other columns have no effect, and empty input returns an empty DataFrame.
    """
    encode_udf = _codec_udf(
        docs.sparkSession, model_path, _Codec.encode, "array<int>", add_bos, add_eos
    )
    # The explode generator stops Spark from re-encoding the text for each downstream expression that reads the ids.
    encoded = docs.select(
        pack_row(), explode(array(encode_udf(col("text").cast("string")))).alias("ids")
    )
    return unpack_row(
        encoded,
        token_ids=col("ids"),
        n_tokens=coalesce(array_size("ids"), lit(0)).cast("long"),
    )


def decode(df: DataFrame, model_path: str, output_col: str = "text") -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing the column named by ``output_col``.

    This inverts :func:`encode` up to the model's normalization, which treats U+2581 as a space. A null array
    yields null text. Control ids are dropped, null or out-of-range ids decode as the unknown piece, and
    invalid UTF-8 bytes become U+FFFD.
    """
    decode_udf = _codec_udf(df.sparkSession, model_path, _Codec.decode, "string")
    return df.withColumn(output_col, decode_udf(col("token_ids").cast("array<int>")))


def _codec_udf(
    spark: SparkSession,
    model_path: str,
    method: Callable[..., pa.Array],
    return_type: str,
    *options: bool,
) -> Callable[[Column], Column]:
    if Path(model_path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large for a SentencePiece model")
    serialized = Path(model_path).read_bytes()
    _parse_model(serialized)
    # Spark's default batch of 10,000 rows would produce hundreds of megabytes of ids for long documents.
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_LENGTH)
    model_broadcast = spark.sparkContext.broadcast({"model": serialized})

    def apply_codec(values: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so cache the codec and its lookup tables there.
        state = model_broadcast.value
        if "codec" not in state:
            state["codec"] = _Codec(state["model"])
        return method(state["codec"], values, *options)

    return sliced_udf(apply_codec, return_type)


def _parse_model(serialized: bytes):
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    spec = model.trainer_spec
    piece_types = model.SentencePiece
    if (
        spec.model_type not in (spec.UNIGRAM, spec.BPE)
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only unigram and BPE models that mark the start of words are supported"
        )
    if any(piece.type == piece_types.UNUSED for piece in model.pieces):
        raise ValueError("models with unused pieces aren't supported")
    if sum(piece.type == piece_types.USER_DEFINED for piece in model.pieces) > len(
        _SURROGATES
    ):
        raise ValueError(
            f"models with over {len(_SURROGATES)} user-defined pieces aren't supported"
        )
    if any(
        len(piece.piece) > MAX_PIECE_LENGTH
        for piece in model.pieces
        if piece.type == piece_types.NORMAL
    ):
        raise ValueError(
            f"pieces of over {MAX_PIECE_LENGTH} characters aren't supported"
        )
    return model


class _Codec:
    """A worker-side encoder and decoder for a SentencePiece model."""

    def __init__(self, serialized: bytes):
        model = _parse_model(serialized)
        piece_types = model.SentencePiece
        vocab = list(enumerate(model.pieces))
        self._spec = model.trainer_spec
        self._normalization = model.normalizer_spec
        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._ids = {
            entry.piece: token_id
            for token_id, entry in vocab
            if entry.type == piece_types.NORMAL
        }
        self._byte_ids = {
            int(entry.piece[1:-1], 16): token_id
            for token_id, entry in vocab
            if entry.type == piece_types.BYTE
        }
        self._scores = [model.pieces[token_id].score for token_id in self._ids.values()]
        user_defined = {
            entry.piece: token_id
            for token_id, entry in vocab
            if entry.type == piece_types.USER_DEFINED
        }
        self._stand_ins = dict(zip(user_defined, map(chr, _SURROGATES)))
        self._stand_in_ids = dict(zip(_SURROGATES, user_defined.values()))
        self._any_defined = re.compile(
            "|".join(map(re.escape, sorted(user_defined, key=len, reverse=True)))
        )

        text_pieces = self._ids | user_defined
        surfaces = {
            token_id: piece.replace(_SPACE, " ").encode()
            for piece, token_id in text_pieces.items()
        }
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in self._byte_ids.items()
        }
        surfaces[self._spec.unk_id] = self._spec.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id, _ in vocab], pa.binary()
        )
        self._word_starts = {
            token_id
            for piece, token_id in text_pieces.items()
            if piece.startswith(_SPACE)
        }
        self._visible = surfaces.keys()

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.Array:
        """Split texts into units (mostly words) at boundaries no piece can span, and segment each distinct unit once."""
        characters, text_starts = _code_points(
            [self._prepared(text or "") for text in texts.to_pylist()]
        )
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[_pair_slots(characters)]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(boundaries * characters.itemsize),
            pa.py_buffer(characters),
        ]
        inverse = (
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )
        distinct = np.zeros(inverse.max(initial=-1) + 1, np.int64)
        distinct[inverse] = np.arange(len(inverse))
        lengths = np.diff(boundaries)[distinct]

        ids, starts = self._unit_ids(
            characters[concat_ranges(boundaries[distinct], lengths)], lengths
        )
        counts = np.diff(starts)[inverse]
        ids = ids[concat_ranges(starts[inverse], counts)]
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, text_starts)]
        if not self._byte_ids:
            # Without byte fallback, collapse consecutive unknown characters into a single id.
            repeats = (
                np.flatnonzero(
                    (ids[1:] == self._spec.unk_id) & (ids[:-1] == self._spec.unk_id)
                )
                + 1
            )
            repeats = np.setdiff1d(repeats, offsets)
            ids = np.delete(ids, repeats)
            offsets = offsets - np.searchsorted(repeats, offsets)
        for enabled, token_id, side in (
            (add_bos, self._spec.bos_id, np.s_[:-1]),
            (add_eos, self._spec.eos_id, np.s_[1:]),
        ):
            if enabled and token_id >= 0:
                ids = np.insert(ids, offsets[side], token_id)
                offsets = offsets + np.arange(len(offsets))
        return to_list_array(np.diff(offsets), ids, texts.is_null())

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._spec.unk_id)
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(lengths, self._surfaces.take(ids), sequences.is_null()), b""
        ).to_pylist()
        texts = [
            (
                None
                if data is None
                else data[self._has_added_space(token_ids) :].decode(errors="replace")
            )
            for data, token_ids in zip(joined, np.split(ids, np.cumsum(lengths)))
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(
            list(self._ids),
            self._scores,
            merges=self._spec.model_type == self._spec.BPE,
        )

    @cached_property
    def _inside_a_piece(self) -> np.ndarray:
        """A mask, by hash slot, of character pairs that may occur within a piece. A collision only skips a split."""
        characters, starts = _code_points(list(self._ids))
        mask = np.zeros(2**_PAIR_BITS, bool)
        mask[np.delete(_pair_slots(characters), starts[1:-1] - 1)] = True
        return mask

    def _unit_ids(
        self, characters: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the units and each unit's start offset."""
        piece_by_end = np.full(len(characters) + 1, -1)
        for pieces, ends in self._segmenter.split(characters, lengths):
            piece_by_end[ends] = pieces
        ends = np.flatnonzero(piece_by_end >= 0)
        pieces = piece_by_end[ends]
        n_known = len(self._ids)

        unknown, inverse = np.unique(
            pieces[pieces >= n_known] - n_known, return_inverse=True
        )
        fallback_ids = [self._spelled(code_point) for code_point in unknown.tolist()]
        pieces[pieces >= n_known] = n_known + inverse
        table = np.array(
            [
                *self._ids.values(),
                *(token_id for ids in fallback_ids for token_id in ids),
            ],
            np.int32,
        )
        sizes = np.array([1] * n_known + [len(ids) for ids in fallback_ids])
        starts = lengths_to_offsets(sizes[pieces])[
            np.searchsorted(ends, lengths_to_offsets(lengths), "right")
        ]
        return (
            table[concat_ranges(lengths_to_offsets(sizes)[pieces], sizes[pieces])],
            starts,
        )

    def _prepared(self, text: str) -> str:
        """Normalize the text and replace each user-defined piece with a single placeholder character."""
        text = self._normalize(text)
        return (
            self._any_defined.sub(lambda match: self._stand_ins[match[0]], text)
            if self._stand_ins
            else text
        )

    def _spelled(self, code_point: int) -> list[int]:
        """Return the token ids for a character that no normal piece covers."""
        if code_point in self._stand_in_ids:
            return [self._stand_in_ids[code_point]]
        return [
            self._byte_ids.get(byte, self._spec.unk_id)
            for byte in chr(code_point).encode()
        ]

    def _has_added_space(self, ids: np.ndarray) -> bool:
        first_visible = next(
            (token_id for token_id in ids if token_id in self._visible), None
        )
        return (
            self._normalization.add_dummy_prefix and first_visible in self._word_starts
        )


def _code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and each text's start offset."""
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def _pair_slots(characters: np.ndarray) -> np.ndarray:
    return (characters[:-1] * 40_503 + characters[1:]) & (2**_PAIR_BITS - 1)
