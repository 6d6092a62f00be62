"""Tokenizing, the range coder, token files and packing, each against the plain way of doing it."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    read_documents,
    sort_rows,
    generate_text,
    create_docs_df,
    with_edge_case_rows,
)
from tests.support import create_df, rows
from threadscope.llm import plans
from threadscope.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from threadscope.llm.range_coder import (
    IDS_PER_BLOCK,
    IDS_PER_STRIPE,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from threadscope.llm.token_files import read_token_files, write_token_files
from threadscope.llm.tokenizing import Encoder, resolve_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 .,'!-/<|7aJ\u030céÉßÿ×÷İΣж\u0301漢🙂\0",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("name", "prefix_space"), [(WORD_BPE, False), (BYTE_BPE, False), (BYTE_BPE, True)]
)
def test_ids_equal_those_of_the_library_on_whole_texts(name, prefix_space):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str(), 2)

    @settings(max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


@pytest.mark.parametrize(
    "limit", ["tokenizing._REMEMBERED_BYTES", "batches.Vocabulary._FIRST_PLACES"]
)
def test_forgetting_words_or_moving_them_to_a_larger_cache_changes_no_id(
    monkeypatch, limit
):
    monkeypatch.setattr(f"threadscope.llm.{limit}", 32)
    encoder = Encoder(Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE)).to_str(), 2)
    texts = [generate_text(50, 1), generate_text(60, 1)]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(BYTE_BPE, texts)


def test_blocks_of_any_content_round_trip_alone_and_together():
    chance = np.random.default_rng(1)
    blocks = [
        np.array([7]),
        np.zeros(IDS_PER_BLOCK, int),
        chance.permutation(IDS_PER_BLOCK) * 3,
        np.tile(chance.integers(0, 99_000, 500), 60),
        *(
            chance.zipf(1.3, size) % 50_000
            for size in (
                IDS_PER_STRIPE - 1,
                IDS_PER_STRIPE,
                IDS_PER_STRIPE + 1,
                IDS_PER_BLOCK,
            )
        ),
    ]
    coded = encode_blocks(blocks)
    assert [ids.tolist() for ids in decode_blocks(coded)] == [
        ids.tolist() for ids in blocks
    ]
    assert (
        encode_blocks(blocks[3:4]) == coded[3:4]
        and decode_blocks(coded[3:4])[0].tolist() == blocks[3].tolist()
    )


def test_each_order_of_context_saves_bits():
    def bits_per_id(ids) -> float:
        return (
            8 * len(encode_blocks([np.resize(ids, IDS_PER_BLOCK)])[0]) / IDS_PER_BLOCK
        )

    chance = np.random.default_rng(2)
    assert bits_per_id(chance.integers(0, 64, IDS_PER_BLOCK)) == pytest.approx(
        6, abs=0.2
    )
    assert bits_per_id(chance.geometric(0.5, IDS_PER_BLOCK)) < 2.4
    assert bits_per_id(chance.permutation(20_001)) < 3.5
    # Every pair of 31 symbols occurs once per period, so only the last two symbols together tell the next.
    pairs = [
        symbol
        for one in range(31)
        for other in range(one, 31)
        for symbol in sorted({one, other})
    ]
    assert bits_per_id(pairs) < 0.7


def test_a_damaged_block_is_refused():
    [block] = encode_blocks([np.arange(3_000) % 70])
    for damaged in (
        b"",
        block[:-4],
        *(block[:at] + bytes([block[at] ^ 1]) + block[at + 1 :] for at in (0, 9, 70)),
    ):
        with pytest.raises(CorruptBlockError):
            decode_blocks([damaged])


def test_token_files_hold_every_row_in_order_of_id(spark, tmp_path):
    docs = with_edge_case_rows(
        [generate_text(200, 1), generate_text(250_000, 2), "b"]
    ) + [(2, "a"), (-(2**63), "low"), (2**63 - 1, "high")]
    write_token_files(
        create_docs_df(spark, docs),
        str(tmp_path / "ids"),
        resolve_tokenizer_path(WORD_BPE),
        2,
        n_shards=4,
    )
    keys, texts = zip(*sort_rows(docs))
    ids = reference_token_ids(WORD_BPE, texts)
    expected = zip(
        keys, accumulate(map(len, ids), initial=0), map(len, ids), map(as_bytes, ids)
    )
    assert rows(read_token_files(spark, str(tmp_path / "ids"))) == list(expected)
    files = [
        pyarrow.parquet.read_table(path) for path in sorted(tmp_path.glob("ids/part-*"))
    ]
    assert (
        tuple(
            key
            for file in files
            for frame_keys in file["doc_ids"].to_pylist()
            for key in frame_keys
        )
        == keys
    )


@pytest.mark.parametrize("hot_id", [None, 300, 999])
def test_an_id_of_half_the_rows_is_written_by_several_tasks(spark, tmp_path, hot_id):
    docs = [(hot_id if n % 2 else n, generate_text(3, n)) for n in range(600)]
    write_token_files(
        create_docs_df(spark, docs),
        str(tmp_path / "ids"),
        resolve_tokenizer_path(WORD_BPE),
        2,
        n_shards=12,
    )
    keys, starts, sizes, ids = zip(
        *read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    )
    given_keys, texts = zip(*sort_rows(docs))
    assert keys == given_keys and list(starts) == list(
        accumulate(sizes[:-1], initial=0)
    )
    assert sort_rows(zip(keys, ids)) == sort_rows(
        zip(given_keys, map(as_bytes, reference_token_ids(WORD_BPE, texts)))
    )
    files = [pyarrow.parquet.read_table(path) for path in tmp_path.glob("ids/part-*")]
    assert max(sum(map(len, file["doc_ids"].to_pylist())) for file in files) < 125


def test_the_index_of_the_corpus_equals_tokenizing_it(spark, data_dir):
    keys, texts, *_ = zip(*sort_rows(read_documents(data_dir)))
    ids = reference_token_ids(WORD_BPE, texts)
    expected = zip(
        keys,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(as_bytes, ids)),
    )
    assert rows(plans.token_file_index(spark, data_dir)) == list(expected)


def test_a_piece_takes_the_tightest_sequence_that_breaks_no_limit():
    def sequences(lengths, **limits):
        return pack_best_fit(np.array(lengths), SequenceCapacity(tokens=10, **limits))[
            0
        ].tolist()

    assert sequences([6, 7, 3, 4]) == [0, 1, 1, 0]
    assert sequences([6, 6, 4]) == [0, 1, 0]
    assert sequences([1] * 5, documents=2) == [0, 0, 1, 1, 2]
    assert sequences([9, 6, 4, 3, 1], attention=0.5) == [0, 1, 2, 1, 1]
    assert sequences([7, 4, 1, 1], weights=(1, 0, 0)) == [0, 1, 0, 0]
    assert sequences([7, 4, 4, 1, 1], weights=(0, 0, 1)) == [0, 1, 1, 0, 0]


def test_sequences_hold_every_id_of_every_row_once(spark):
    docs = with_edge_case_rows(
        [
            *(generate_text(n, n) for n in range(1, 60)),
            *(" a" * n for n in (63, 64, 127, 128)),
        ]
    )
    pieces = tokenize_and_split(
        create_docs_df(spark, docs), resolve_tokenizer_path(BYTE_BPE), 2, max_tokens=64
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'theirs' as offset"),
        SequenceCapacity(tokens=64, documents=3),
        pool_size=100,
    )
    expected = []
    for (key, _), ids in zip(
        docs, reference_token_ids(BYTE_BPE, [text for _, text in docs])
    ):
        expected += [
            (key, as_bytes(ids[max(end - 64, 0) : end]))
            for end in range(len(ids), 0, -64)
        ]
    found = []
    for _, ids, keys, lengths in assemble_sequences(packed).collect():
        assert len(ids) == 4 * sum(lengths) <= 4 * 64 and len(keys) <= 3
        found += [
            (key, ids[4 * (end - n) : 4 * end])
            for key, n, end in zip(keys, lengths, accumulate(lengths))
        ]
    assert sort_rows(found) == sort_rows(expected)


def test_packing_does_not_depend_on_partitions_and_takes_null_lengths(spark):
    pieces = create_df(
        spark,
        [(0, None), *((n, n * 37 % 1024 + 1) for n in range(1, 500))],
        "n long, length long",
    )
    packed = rows(pack_pieces(pieces, pool_size=100))
    assert (
        len(packed) == 500
        and rows(pack_pieces(pieces.repartition(3), pool_size=100)) == packed
    )


def test_a_crowd_of_equal_pieces_is_dealt_over_all_pools(spark, join_strategy):
    given = (
        [(None, 7)] * 2_050
        + [(n, n * 37 % 1024 + 1) for n in range(3_900)]
        + [(1, 38)] * 3
    )
    pieces = create_df(spark, given, "draw long, length long")
    packed = pack_pieces(pieces, pool_size=200)
    assert rows(packed, "draw", "length") == sort_rows(given)
    pools = (
        packed.selectExpr("shiftright(sequence_id, 32) as pool").groupBy("pool").count()
    )
    assert max(size for _, size in rows(pools)) < 300
    assert rows(pack_pieces(pieces.repartition(3), pool_size=200)) == rows(packed)


def test_the_corpus_is_packed_without_gaps_and_close_to_the_fewest_sequences(
    spark, data_dir
):
    keys, texts, *_ = zip(*read_documents(data_dir))
    ids = dict(zip(keys, reference_token_ids(BYTE_BPE, texts)))
    filled = defaultdict(int)
    for piece in plans.sequence_packing(spark, data_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(ids[piece.doc_id][piece.start : piece.start + piece.length])
        )
        assert piece.offset == filled[piece.sequence_id] and (
            piece.piece == 0 or piece.length == 1024
        )
        filled[piece.sequence_id] += piece.length
    assert (
        sum(filled.values()) == sum(map(len, ids.values()))
        and max(filled.values()) == 1024
    )
    assert len(filled) < 1.02 * sum(filled.values()) / 1024
