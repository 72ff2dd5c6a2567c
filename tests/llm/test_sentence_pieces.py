import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerlake.llm import jobs
from ledgerlake.llm.sentence_pieces import decode, encode
from ledgerlake.llm.viterbi import Segmenter
from ledgerlake.operators.staging import checkpoint_rows
from ledgerlake.plans.inputs import read
from tests.comparison import get_query_plan, rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        " " * 17,
        "\n",
        ";\r\n",
        "\t",
        "a",
        "aaa",
        "the",
        "ing",
        "Hello",
    ]
    fragments += ["=", "----", "<s>", "é", "𐍈𐍈", "梦", "12"]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)
    ]
    long_words = [
        "".join(rng.choices("aeinrst", k=length)) for length in (63, 64, 65, 129, 1500)
    ]
    return (
        mixed_texts
        + long_words
        + [
            f"x{pattern * n}y"
            for pattern in ("a", "ab", " ", "=", "the")
            for n in (64, 65, 333)
        ]
    )


def make_unigram_model(output_dir: Path, byte_fallback: bool) -> str:
    """Write a unigram model with the public vocabulary and synthetic scores, and return its path."""
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(jobs.default_tokenizer()).read_bytes()
    )
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    rng = random.Random(0)
    for piece in model.pieces:
        piece.score = (
            -rng.randrange(2**11, 2**13) / 2**9 if piece.type == piece.NORMAL else 0
        )
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    (output_dir / "unigram.model").write_bytes(model.SerializeToString())
    return str(output_dir / "unigram.model")


def get_committed_pieces_by_step(text: str, merges: bool) -> list[list[str]]:
    pieces = ["a", "b", "c", "ab", "bc"]
    segmenter = Segmenter(pieces, [-3.0, -3.0, -9.0, -1.0, -2.0], merges)
    steps = segmenter.split(np.array([*map(ord, text)]), np.array([len(text)]))
    return [
        [pieces[piece_id] for piece_id in piece_ids[np.argsort(end_offsets)]]
        for piece_ids, end_offsets in steps
    ]


def test_viterbi_prefers_best_path_to_longest_match_and_bpe_follows_merge_priority():
    assert get_committed_pieces_by_step("abc", merges=False) == [[], [], ["a", "bc"]]
    assert get_committed_pieces_by_step("abc", merges=True) == [[], [], ["ab", "c"]]


def test_pieces_are_committed_as_soon_as_paths_converge():
    assert (
        get_committed_pieces_by_step("abc" * 500, merges=False)
        == [[], [], ["a", "bc"]] * 500
    )
    assert get_committed_pieces_by_step("ababa", merges=False) == [
        [],
        [],
        ["ab"],
        [],
        ["ab", "a"],
    ]


def test_non_converging_paths_are_resolved_at_end_of_text():
    segmenter = Segmenter(["a", "aaa"], [-2.0, -1.0], merges=False)
    length = 300_001
    [(piece_ids, end_offsets)] = [
        step
        for step in segmenter.split(np.full(length, ord("a")), np.array([length]))
        if len(step[0])
    ]
    assert piece_ids[np.argsort(end_offsets)].tolist() == [0] + [1] * 100_000


def test_long_character_runs_are_encoded_exactly(spark):
    model_path = jobs.default_tokenizer()
    texts = ["a" * 1_000_001, " " * 200_003]
    encoded = rows_of(
        encode(documents(spark, enumerate(texts)), model_path), "doc_id", "token_ids"
    )
    assert encoded == list(
        enumerate(SentencePieceProcessor(model_file=model_path).encode(texts))
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram", "unigram without bytes"])
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, kind):
    model_path = (
        jobs.default_tokenizer()
        if kind == "bpe"
        else make_unigram_model(tmp_path, byte_fallback=kind == "unigram")
    )
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    docs_df = documents(spark, enumerate(make_edge_case_texts()))
    for row in decode(
        encode(docs_df, model_path, add_bos=True, add_eos=True), model_path, "decoded"
    ).collect():
        assert row.token_ids == reference_tokenizer.encode(
            row.text, add_bos=True, add_eos=True
        )
        assert row.decoded == reference_tokenizer.decode(row.token_ids)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_user_defined_pieces_are_not_split(spark, tmp_path, kind):
    base_model_path = (
        jobs.default_tokenizer()
        if kind == "bpe"
        else make_unigram_model(tmp_path, byte_fallback=True)
    )
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(base_model_path).read_bytes()
    )
    special_tokens = ["<|im_start|>", "<|im_end|>", "<|im_end|>\n", "▁[note]"]
    for token in special_tokens:
        model.pieces.add(piece=token, type=model.SentencePiece.USER_DEFINED)
    model_path = tmp_path / "marked.model"
    model_path.write_bytes(model.SerializeToString())

    rng = random.Random(0)
    fragments = [
        *special_tokens[:3],
        "[note]",
        "<|im_",
        "<",
        ">",
        " ",
        "\n",
        "user",
        "the",
        "梦",
    ]
    docs_df = documents(
        spark, [(n, "".join(rng.choices(fragments, k=n % 20))) for n in range(300)]
    )
    reference_tokenizer = SentencePieceProcessor(model_file=str(model_path))
    for row in decode(
        encode(docs_df, str(model_path)), str(model_path), "decoded"
    ).collect():
        assert row.token_ids == reference_tokenizer.encode(row.text)
        assert row.decoded == row.text


def test_edge_case_rows_round_trip(spark):
    model_path = jobs.default_tokenizer()
    round_trip_df = checkpoint_rows(
        decode(
            encode(make_edge_case_documents(spark), model_path), model_path, "decoded"
        )
    )
    rows = round_trip_df.collect()
    assert len(rows) == 9 and all(row.decoded == row.text for row in rows)
    assert [(row.token_ids, row.n_tokens) for row in rows if row.doc_id in (2, 3)] == [
        (None, 0),
        ([], 0),
    ]
    assert_columns_preserved(round_trip_df)
    assert decode(encode(documents(spark, []), model_path), model_path).collect() == []


def test_invalid_token_ids_decode_to_placeholders(spark):
    # Synthetic token IDs: out of range, null, and the byte 0xFF.
    tokens_df = spark.createDataFrame([([99_999, None, 258],)], "token_ids array<long>")
    assert rows_of(decode(tokens_df, jobs.default_tokenizer()), "text") == [
        (" ⁇  ⁇ �",)
    ]


def test_job_encodes_every_document_without_shuffle(spark, small_tables):
    reference_tokenizer = SentencePieceProcessor(model_file=jobs.default_tokenizer())
    result_df = jobs.token_ids(spark, small_tables)
    texts = rows_of(read(spark, small_tables, "documents"), "doc_id", "text")
    expected = [
        (doc_id, reference_tokenizer.encode(text), True) for doc_id, text in texts
    ]
    assert rows_of(result_df, "doc_id", "token_ids", "round_trip") == expected
    assert "Exchange" not in get_query_plan(result_df)
