"""Test token counting, storage and packing against the tokenizers library."""

import cProfile
import json
import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from trendmart.llm import queries
from trendmart.llm.tokens.bins import pack_best_fit, sort_batches_descending
from trendmart.llm.tokens.cache import MergeCache
from trendmart.llm.tokens.counts import count_tokens
from trendmart.llm.tokens.encoder import Encoder
from trendmart.llm.tokens.packing import pack_sequences, explode_pieces
from trendmart.llm.tokens.rans import (
    PRECISION_BITS,
    RansCoder,
    CorruptBlockError,
    normalize_frequencies,
)
from trendmart.llm.tokens.store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from trendmart.llm.tokens.vocabulary import DEFAULT_FILE, load_vocabulary

REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
)
ENCODER = Encoder(load_vocabulary())
ROWS = [(i * 7 % 60, generate_prose(i, 5 + i * 9)) for i in range(60)] + EDGE_CASE_ROWS

FRAGMENTS = [
    *"'' \n\t\u00a0\x85\x1c.!1²astdm",
    "re",
    "ve",
    "ll",
    "l",
    "É",
    "語",
    "😀",
    "<|endoftext|>",
    "<|",
    "the",
]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def packed(text):
    return np.array([*reference_token_ids(text), 0], "<u4").tobytes()


@pytest.fixture(scope="module")
def sample_ids(sample_dir):
    table = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(table["doc_id"], map(packed, table["text"])))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(texts):
    encoded = ENCODER.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded.ids_per_text()] == [
        reference_token_ids(text) for text in texts
    ]


def test_encodes_rare_words_without_per_word_function_calls():
    words = ["zq" + "".join(letters) for letters in product("aeöknrßtxz", repeat=4)]
    text = " ".join(words)
    encoder = Encoder(load_vocabulary())
    for _ in range(2):
        with cProfile.Profile() as profile:
            (ids,) = encoder.encode([text.encode()]).ids_per_text()
        assert ids.tolist() == reference_token_ids(text)
        assert sum(entry.callcount for entry in profile.getstats()) < len(words)


@pytest.mark.parametrize("capacity", [1, 7, 1000])
def test_merge_cache_returns_correct_ids_at_any_capacity(capacity):
    similar_pretokens = [
        b"a" * length + suffix
        for length in range(1, 40)
        for suffix in (b"", b"\0", b"\0\0", b"b")
    ]
    cache = MergeCache(capacity)
    rng = random.Random(capacity)
    hits = 0
    for _ in range(200):
        batch = rng.sample(similar_pretokens, rng.randrange(20))
        pretokens = pa.array(batch, pa.large_binary())
        hit_mask, ids, sizes = cache.find(pretokens)
        cached = pretokens.filter(hit_mask).to_pylist()
        assert (ids.tolist(), sizes.tolist()) == (
            list(b"".join(cached)),
            list(map(len, cached)),
        )
        cache.add(
            pretokens,
            np.frombuffer(b"".join(batch), np.uint8),
            np.fromiter(map(len, batch), np.int64),
        )
        hits += len(cached)
    assert hits


def test_whole_token_lookup_excludes_entries_that_merge_differently(tmp_path):
    ids = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "small.json"))
    vocabulary = load_vocabulary(str(tmp_path / "small.json"))
    assert set(vocabulary["whole"]) == {b"a", b"b", b"c", b"bc", b"ab"}
    assert Encoder(vocabulary).encode([b"abc"]).ids_per_text()[0].tolist() == [0, 3]


def test_rejects_tokenizer_with_normalizer(tmp_path):
    (tmp_path / "lower.json").write_text(
        json.dumps(
            json.loads(REFERENCE_TOKENIZER.to_str()) | {"normalizer": {"type": "NFC"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        load_vocabulary(str(tmp_path / "lower.json"))


def test_counts_tokens_in_every_row_without_truncation(spark):
    counts_df = count_tokens(documents(spark, [*ROWS, (-1, "the cat qzxqzx")]))
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in ROWS
    ]
    assert_rows_equal(
        counts_df.filter("NOT doc_id <=> -1").select("doc_id", "n_bytes", "n_tokens"),
        expected,
    )
    assert_rows_equal(
        counts_df.filter("doc_id = -1").select("n_pretokens", "n_whole"), [(3, 2)]
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    counts_df = count_tokens(spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"))
    assert_rows_equal(
        counts_df.select("n_bytes", "n_tokens"),
        [(5, len(reference_token_ids("a\ufffdb")))],
    )


@pytest.mark.parametrize("size", [1, 255, 256, 5000, 70_001])
@pytest.mark.parametrize("symbols", [1, 2, 60_000])
def test_rans_checkpoints_decode_independently(size, symbols):
    ids = np.random.default_rng(size).zipf(1.3, size) % symbols
    frequencies = normalize_frequencies(
        dict(zip(*(array.tolist() for array in np.unique(ids, return_counts=True))))
    )
    assert sum(frequencies.values()) == 2**PRECISION_BITS
    coder = RansCoder(frequencies)
    stream, checkpoints = coder.encode(ids, checkpoint_ids=3000)
    reversed_chunks = [
        coder.decode(stream, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.concatenate(reversed_chunks[::-1]).tolist() == ids.tolist()
    assert len(checkpoints) >= size / 3000


def test_rans_compresses_near_entropy_and_detects_corruption():
    ids = np.random.default_rng(1).zipf(1.3, 100_000) % 5000
    counts = np.bincount(ids)
    coder = RansCoder(
        normalize_frequencies(
            {token_id: int(count) for token_id, count in enumerate(counts) if count}
        )
    )
    stream, (checkpoint,) = coder.encode(ids, checkpoint_ids=2**20)
    assert 8 * len(stream) <= 1.001 * -np.log2(counts[ids] / len(ids)).sum()
    for corrupt_stream in (
        stream[:-400],
        stream[:9] + bytes([stream[9] ^ 1]) + stream[10:],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_stream, checkpoint)


@pytest.mark.usefixtures("as_if_large")
def test_token_store_round_trips_in_order_and_supports_range_reads(spark, tmp_path):
    write_token_store(
        documents(spark, ROWS), str(tmp_path), block_ids=5000, checkpoint_ids=2000
    )
    stored_rows = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert sorted(
        map(repr, ((row.doc_id, bytes(row.ids)) for row in stored_rows))
    ) == sorted(repr((doc_id, packed(text))) for doc_id, text in ROWS)
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert pq.read_table(tmp_path / "shards").num_rows > 1
    range_rows = collect_sorted_rows(
        read_token_range(spark, str(tmp_path), 4321, 60_000)
    )
    assert range_rows[0][0] == 4321
    assert (
        b"".join(ids for _, ids in range_rows)
        == b"".join(row.ids for row in stored_rows)[4 * 4321 : 4 * 60_000]
    )


def test_token_store_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs_df = documents(spark, ROWS[:5], partitions=1)
    write_token_store(docs_df, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, str(tmp_path))
    blocks = pq.read_table(tmp_path / "blocks")
    corrupt_blocks = [
        block | {"stream": block["stream"][::-1]} for block in blocks.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(corrupt_blocks, blocks.schema),
        tmp_path / "blocks" / "altered.parquet",
    )
    with pytest.raises(PythonException, match="fails its checksum"):
        read_token_store(spark, str(tmp_path)).collect()


def reference_best_fit(sizes, capacity, max_open):
    open_loads, closed_loads = [], []
    for size in sizes:
        best_load = max(
            (load for load in open_loads if load + size <= capacity), default=0
        )
        if best_load:
            open_loads.remove(best_load)
        elif size < capacity and len(open_loads) == max_open:
            closed_loads.append(max(open_loads))
            open_loads.remove(max(open_loads))
        (closed_loads if best_load + size == capacity else open_loads).append(
            best_load + size
        )
    return closed_loads + sorted(open_loads, reverse=True)


@pytest.mark.parametrize("max_open", [1, 2, 7, 1000])
def test_best_fit_matches_reference_implementation(max_open):
    sizes = random.Random(max_open).choices(range(1, 101), k=800)
    bins = pack_best_fit(((size, size) for size in sizes), 100, max_open)
    assert [sum(items) for items in bins] == reference_best_fit(sizes, 100, max_open)


def test_batch_sort_is_stable_with_bounded_lookahead():
    stream = zip([1, 3, 3, 2, 9], "abcde")
    ordered = sort_batches_descending(stream, 3)
    assert next(ordered) == (3, "b") and next(stream) == (2, "d")
    assert list(ordered) == [(3, "c"), (1, "a"), (9, "e")]


@pytest.mark.parametrize(("lookahead", "bins"), [(1, 6), (8, 4)])
def test_lookahead_reduces_bin_count(lookahead, bins):
    items = sort_batches_descending(
        ((size, size) for size in [4] * 4 + [6] * 4), lookahead
    )
    assert len(list(pack_best_fit(items, 10, 4))) == bins


def expected_pieces(doc_id, ids, max_tokens):
    n_tokens = len(ids) // 4
    lengths = [(n_tokens - 1) % max_tokens + 1] + [max_tokens] * (
        (n_tokens - 1) // max_tokens
    )
    for piece_index, (start, length) in enumerate(
        zip(accumulate(lengths, initial=0), lengths)
    ):
        yield doc_id, piece_index, start, length, zlib.crc32(
            ids[4 * start : 4 * (start + length)]
        )


def sequence_lengths(pieces_df):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df.select("sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_every_row_and_splits_only_long_documents(spark):
    pieces_df = explode_pieces(
        pack_sequences(documents(spark, ROWS), max_tokens=500, open_sequences=4)
    )
    expected = [
        piece
        for doc_id, text in ROWS
        for piece in expected_pieces(doc_id, packed(text), 500)
    ]
    assert_rows_equal(pieces_df.select(pieces_df.columns[:5]), expected)
    assert max(sequence_lengths(pieces_df)) == 500


def test_packing_is_independent_of_row_order_within_partition(spark):
    forward_df, reversed_df = (
        pack_sequences(documents(spark, rows, partitions=1))
        for rows in (ROWS[:60], ROWS[59::-1])
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    write_token_store(empty_df, str(tmp_path))
    for result_df in (
        count_tokens(empty_df),
        pack_sequences(empty_df),
        read_token_store(spark, str(tmp_path)),
    ):
        assert result_df.count() == 0


def test_counts_and_stores_tokens_for_sample_data(spark, sample_dir, sample_ids):
    lengths = [len(ids) // 4 for ids in sample_ids.values()]
    expected_counts = [
        (doc_id, length - 1, length - 1 > 1024)
        for doc_id, length in zip(sample_ids, lengths)
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir).select(
            "doc_id", "n_tokens", "over_limit"
        ),
        expected_counts,
    )
    expected_stored = zip(
        sample_ids,
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, sample_ids.values()),
    )
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected_stored)


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir, sample_ids):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    expected = [
        piece
        for doc_id, ids in sample_ids.items()
        for piece in expected_pieces(doc_id, ids, 2048)
    ]
    assert_rows_equal(pieces_df.select(pieces_df.columns[:5]), expected)
    lengths = sequence_lengths(pieces_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.003 * math.ceil(
        sum(lengths) / 2048
    )
