"""Test tokenization, packing and token files against the tokenizers library and via round trips."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lokerlens.llm import packing, queries, token_files, tokenization
from lokerlens.llm.tokenization import ID_TYPE, TextEncoder, resolve_tokenizer_path
from tests.llm import corpus

VOCABULARY = resolve_tokenizer_path(queries.TOKENIZER)


def crc(token_ids):
    return zlib.crc32(np.array(token_ids, ID_TYPE).tobytes())


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered_bytes", [1_000, 1 << 24])
def test_word_cache_does_not_change_token_ids(
    spark, monkeypatch, name, remembered_bytes
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", remembered_bytes)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\ufeff",
        "  ",
        "\n\n",
        "a",
        "Word",
        "7",
        "é",
        "漢",
    ]
    fragments += ["🙂", "'", "'s", "'ll", ".", "!?", "<|endoftext|>", "<|", "\x00", "“"]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    encoder = TextEncoder(spark, resolve_tokenizer_path(name), end_id=1)

    for batch in ([""], texts[:9], texts[5:900], texts, texts[::-1], [""]):
        actual = encoder.encode(pa.array(batch)).to_pylist()
        expected = [corpus.reference_token_ids(text, 1, name) for text in batch]
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected


def test_long_text_with_special_tokens_is_encoded_word_by_word(spark, monkeypatch):
    word_lengths = []
    original_ids_of = tokenization._WordEncoder.ids_of

    def ids_of_spy(encoder, words):
        word_lengths.extend(map(len, words.to_pylist()))
        return original_ids_of(encoder, words)

    monkeypatch.setattr(tokenization._WordEncoder, "ids_of", ids_of_spy)
    long_text = "  <|endoftext|>\n\n".join(
        corpus.generate_text(seed, 5_000) for seed in range(3)
    )
    texts = [long_text, "split  <|endof", "text|>  over two texts"]

    actual = (
        TextEncoder(spark, VOCABULARY, end_id=1).encode(pa.array(texts)).to_pylist()
    )

    expected = [corpus.reference_token_ids(text, 1) for text in texts]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected
    assert max(word_lengths) < 40


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_window(capacity):
    rng = Random(capacity)
    windows = packing.OpenWindows(capacity)
    fill_levels = []
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit_level = max(
            (level for level in fill_levels if level + length <= capacity), default=None
        )
        window, offset = windows.place(length)
        if best_fit_level is None:
            assert (window, offset) == (len(fill_levels), 0)
            fill_levels.append(0)
        else:
            assert offset == fill_levels[window] == best_fit_level
        fill_levels[window] += length


def test_each_token_is_in_one_chunk_and_sequences_are_nearly_full(spark, tmp_path):
    rows = corpus.read_sample_rows()[:400] + corpus.make_edge_case_rows()
    chunks = queries.packed_chunks(spark, corpus.write_corpus(tmp_path, rows)).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = corpus.reference_token_ids(text, 1)
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected[doc_id, start, len(chunk), crc(chunk), len(ids)] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_assignment_is_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = [2, 5, 4, 7, 1, 3, 8, 5]
    chunks_df = spark.createDataFrame(
        [(doc_id, 0, length, "stale") for doc_id, length in enumerate(lengths)],
        "doc_id long, start long, length long, offset string",
    )
    assignments = [(0, 8), (2, 0), (3, 0), (1, 0), (3, 4), (1, 7), (0, 0), (2, 5)]
    expected = [
        (doc_id, 0, lengths[doc_id], *assignment)
        for doc_id, assignment in enumerate(assignments)
    ]
    corpus.assert_rows_match_tuples(
        packing.assign_chunks(chunks_df.repartition(5), 10, pools=1), expected
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    rows = [(i, corpus.generate_text(i, i)) for i in range(60)] + [(60, None)]
    chunks_df = packing.chunk_documents(
        corpus.make_documents_df(spark, rows), VOCABULARY, 32, end_id=1
    )
    sequences_df = packing.assemble_sequences(
        packing.assign_chunks(chunks_df, 32, pools=4), 32, pad_id=9
    )

    chunks_by_doc = defaultdict(dict)
    for sequence in sequences_df.collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert ids[sequence.n_tokens :] == [9] * (32 - sequence.n_tokens)
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.start] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    for doc_id, text in rows:
        restored_ids = [
            token_id
            for _, ids in sorted(chunks_by_doc[doc_id].items())
            for token_id in ids
        ]
        assert restored_ids == corpus.reference_token_ids(text, 1)


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("id_bits", [1, 16, 17, 32])
def test_plane_layout_reads_arbitrary_token_ranges(planes, id_bits):
    ids = (
        np.random.default_rng(id_bits)
        .integers(1 << id_bits, size=1_000)
        .astype(ID_TYPE)
    )
    layout = token_files.PlaneLayout(planes, 100 + id_bits, id_bits)
    frames = layout.encode(ids, level=1)
    reader = pa.BufferReader(b"".join(frames))
    frame_ends = np.cumsum([len(frame) for frame in frames])

    for start, stop in [(0, 1_000), (0, 1), (999, 1_000), (116, 117), (95, 640)]:
        assert (
            layout.read(reader, frame_ends, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_token_files_contain_all_documents_in_order(spark, tmp_path, many_tasks):
    rows = corpus.read_sample_rows()[:300][::-1] + corpus.make_edge_case_rows()
    actual = queries.token_file_round_trip(
        spark, corpus.write_corpus(tmp_path, rows)
    ).collect()

    encoded = [(doc_id, corpus.reference_token_ids(text, 0)) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter((doc_id, len(ids), crc(ids)) for doc_id, ids in encoded)
    actual.sort(key=lambda row: row.start)
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]
    assert actual[0].start == 0
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]


def test_read_ignores_failed_attempt_files_and_detects_corruption(spark, tmp_path):
    rows = [(doc_id, corpus.generate_text(doc_id, 200)) for doc_id in range(20)]
    output_dir = f"{tmp_path}/token folder"
    docs_df = corpus.make_documents_df(spark, rows)
    token_files.write_token_files(
        docs_df, output_dir, VOCABULARY, 70_000, "bit", block_ids=1_000
    )
    (data_file,) = Path(output_dir, "data").iterdir()
    data_file.with_name("000000-0000-lost.planes").write_bytes(b"half a file")

    result_df = token_files.read_token_files(spark, output_dir).select("doc_id", "ids")
    encoded = [
        (doc_id, np.array(corpus.reference_token_ids(text, 70_000), ID_TYPE))
        for doc_id, text in rows
    ]
    corpus.assert_rows_match_tuples(
        result_df, [(doc_id, ids.tobytes()) for doc_id, ids in encoded]
    )
    assert data_file.stat().st_size < 0.6 * sum(ids.nbytes for _, ids in encoded)

    content = bytearray(data_file.read_bytes())
    content[40] ^= 1
    data_file.write_bytes(content)
    with pytest.raises(Exception, match="ZstdError"):
        token_files.read_token_files(spark, output_dir).collect()


def test_empty_corpus_returns_no_sequences_or_tokens(spark, tmp_path):
    corpus_dir = corpus.write_corpus(tmp_path, [])
    assert (
        packing.pack_documents(
            queries.read(spark, corpus_dir), VOCABULARY, 8, 1, 0
        ).collect()
        == []
    )
    assert queries.token_file_round_trip(spark, corpus_dir).collect() == []
