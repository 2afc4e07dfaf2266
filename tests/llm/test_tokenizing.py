"""Test token counts and SentencePiece tokenization against the reference libraries. All texts are synthetic."""

import json
import random
import string
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import count_rows, index_by_key, frame
from wingledger.llm import pieces
from wingledger.llm.corpus import get_tokenizer_path
from wingledger.llm.piece_model import PieceModel
from wingledger.llm.queries import BYTE_VOCABULARY, PIECE_MODEL
from wingledger.llm.token_counts import Vocabulary, count_tokens
from wingledger.llm.viterbi import Segmenter


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def texts(library):
    rng = random.Random(0)
    vocab_pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.get_piece_size())
    ]
    alphabets = (
        vocab_pieces,
        "ab ",
        "=-* \n\r\t",
        "it's 'll 12½ \xa0\x1c\x85\u3000",
        " " * 30 + "x",
    )
    fuzzed_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60)))
        for alphabet in alphabets * 200
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        generate_text(0, 200_000),
        "a" * 5_000,
        " " * 700,
        "<|endoftext|><|endoftext|> <|endoftext|",
    ]


def test_token_counts_match_reference_on_edge_cases_and_unicode_ranges(
    spark, vocabulary, texts
):
    code_point_blocks = (
        range(start, start + 0x100)
        for start in range(0, 0x34000, 0x100)
        if not 0xD800 <= start < 0xE000
    )
    texts = [
        *texts,
        *("".join(f"{chr(code)}'s" for code in block) for block in code_point_blocks),
        "x" * 300_000,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (len((text or "").encode()), len(tokens))
        for text, tokens in zip(texts, encodings)
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)), vocabulary
    )
    assert index_by_key(counts_df, "doc_id", "n_bytes", "n_tokens") == dict(
        enumerate(expected)
    )


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text())
    tokens = {
        token: index for index, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    config["model"] |= {
        "vocab": tokens,
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    (tmp_path / "tiny.json").write_text(json.dumps(config | {"added_tokens": []}))
    tiny_vocab = Vocabulary.load(str(tmp_path / "tiny.json"))
    assert tiny_vocab.whole_tokens == tokens.keys() - {"abc"}
    assert count_rows(
        count_tokens(documents(spark, ["abc"]), tiny_vocab), "n_tokens"
    ) == {2: 1}


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(get_tokenizer_path("word_bpe_49k.json"))


def test_pieces_match_reference_and_round_trip(spark, model, library, texts):
    expected = [
        (ids := library.encode(text or ""), len(ids), "▁" not in (text or ""))
        for text in texts
    ]
    encoded_df = pieces.tokenize(
        with_conflicting_columns(documents(spark, texts)), model
    )
    assert index_by_key(
        encoded_df, "doc_id", "token_ids", "n_tokens", "round_trip"
    ) == dict(enumerate(expected))


def test_long_words_are_chunked_without_changing_tokenization(model, library):
    rng = random.Random(3)
    segmenter = Segmenter(model)
    stems = [
        library.id_to_piece(piece_id).lstrip("▁")
        for piece_id in range(259, library.get_piece_size())
    ]
    for alphabet in (
        stems,
        string.ascii_letters + string.digits,
        "山田明日本語の文章、。🛫",
    ):
        text = "".join(rng.choices(alphabet, k=100_000))
        assert max(map(len, segmenter._parts(text))) < 500
        ((_, ids),) = segmenter.encode([library.normalize(text)])
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text)


def test_decode_matches_reference_for_arbitrary_ids(spark, model, library):
    rng = random.Random(1)
    candidate_ids = [
        *range(3),
        *range(3, 259, 5),
        3 + 0xC3,
        3 + 0xA9,
        259,
        28705,
        *range(261, 32_000, 700),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(2_000)]
    edge_cases = {None: "", (None, -1, 32_000): library.decode([0, 0, 0])}
    ids_df = frame(
        spark, "n int, ids array<int>", list(enumerate([*sequences, *edge_cases]))
    )
    decoded = index_by_key(
        ids_df.withColumn("text", pieces.decode("ids", model)), "n", "text"
    )
    assert decoded == dict(
        enumerate([*map(library.decode, sequences), *edge_cases.values()])
    )


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    def encode_field(field_number: int, body: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(body)]) + body

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(2)
    stems = ("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(90))
    vocab_pieces = {rng.choice(["", "▁"]) + stem for stem in stems}
    # Multiples of 1/8 sum exactly in floating point, so rounding cannot affect ties.
    scored_pieces = (
        encode_piece(text, -rng.randint(8, 40) / 8)
        for text in sorted(vocab_pieces | set("▁abc"))
    )
    (tmp_path / "tiny.model").write_bytes(
        encode_piece("<unk>", 0, 2) + b"".join(scored_pieces)
    )
    library = SentencePieceProcessor(model_file=str(tmp_path / "tiny.model"))
    words = {
        "".join(rng.choices("aaabbbccc?", k=rng.randint(1, 40))) for _ in range(500)
    }
    words |= {"".join(rng.choices("aabbcc???", k=300)) for _ in range(50)}
    actual = Segmenter(PieceModel.load(str(tmp_path / "tiny.model"))).encode(
        f"▁{word}" for word in words
    )
    expected = {f"▁{word}": library.encode(word) for word in words}
    assert {
        word: np.frombuffer(ids, np.int32).tolist() for word, ids in actual
    } == expected


def test_tokenizers_preserve_all_rows_and_handle_empty_input(spark, vocabulary, model):
    for tokenize in (
        lambda df: count_tokens(df, vocabulary),
        lambda df: pieces.tokenize(df, model),
    ):
        counts_df = tokenize(documents(spark, ["a", "a", None], [1, 1, None]))
        assert count_rows(counts_df, "doc_id", "n_tokens") == {(1, 1): 2, (None, 0): 1}
        assert tokenize(documents(spark, [None])).first().n_tokens == 0
        assert tokenize(documents(spark, [])).collect() == []
