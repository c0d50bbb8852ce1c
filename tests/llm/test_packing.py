"""Test that token IDs match the tokenizer and each is in exactly one densely packed sequence."""

import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingloom.llm.packing import (
    TournamentTree,
    assemble_sequences,
    pack_documents,
    bin_pack_pieces,
)
from ratingloom.llm.queries import TOKENIZER_FILE, packed_pieces
from ratingloom.llm.tokenizing import Encoder, Vocabulary
from ratingloom.session import configured
from ratingloom.sources.tables import literal_table
from tests.helpers import to_sorted_rows
from tests.llm.helpers import read_column_by_id, table
from tests.llm.odd_corpus import make_edge_case_texts


def encoded(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(vocabulary):
    return partial(encoded, Encoder(vocabulary))


@pytest.fixture(scope="module")
def true_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text("a  s'1.é\n\u00a0\u3000😀") | st.text(), min_size=1))
def test_rank_based_bpe_matches_reference_tokenizer(
    vocabulary, encode, true_ids, texts
):
    assert vocabulary.ranks
    assert encode(texts) == list(map(true_ids, texts))


def test_tokenizer_backends_agree_on_unicode_character_classes(encode, true_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encode([text]) == [true_ids(text)]


def test_encodes_long_texts_long_words_and_added_tokens(encode, true_ids):
    texts = [
        *filter(None, make_edge_case_texts()),
        "a\n\n ",
        "b",
        "a" + " " * 1_100_000 + "b c",
    ]
    assert encode(texts) == list(map(true_ids, texts))


def test_falls_back_to_original_tokenizer_without_merge_ranks():
    word_vocabulary = Vocabulary.load("word_bpe_49k.json")
    text = "Some Words, unbelievably"
    expected = (
        Tokenizer.from_str(word_vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert word_vocabulary.ranks is None and encoded(
        Encoder(word_vocabulary), [text, ""]
    ) == [expected, []]


@given(st.lists(st.integers(1, 10), min_size=1))
def test_tournament_tree_selects_first_fit_bin(lengths):
    tree = TournamentTree(len(lengths), 10)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        first_fit = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        assert tree.put(length) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += length


@given(st.lists(st.integers(1, 10), min_size=1))
def test_growing_tree_matches_preallocated_tree(lengths):
    growing = TournamentTree(1, 10)
    preallocated = TournamentTree(len(lengths), 10)
    for length in lengths:
        growing.make_room(length)
        assert growing.put(length) == preallocated.put(length)


def test_bin_packing_placements_across_arrow_batches(spark):
    rows = [
        (1, 0, 10),
        (1, 10, 10),
        (1, 20, 3),
        (2, 0, 7),
        (3, 0, 6),
        (4, 0, 5),
        (5, 0, 3),
    ]
    pieces = literal_table(spark, rows, "doc_id bigint, start bigint, length bigint")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        placements = [
            row[3:]
            for row in to_sorted_rows(bin_pack_pieces(pieces, capacity=10, n_groups=1))
        ]
    assert placements == [(0, 0), (1, 0), (2, 7), (2, 0), (3, 0), (4, 0), (3, 6)]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, medium_dir, true_ids
):
    texts = read_column_by_id(medium_dir, "documents", "text")
    ids = {
        doc_id: np.array([*true_ids(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = packed_pieces(spark, medium_dir).toPandas()
    for piece in pieces.itertuples():
        token_ids = ids[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values(offset_col)
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids[doc_id]) for doc_id in ids
    }
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 1024 and sequence_lengths.mean() > 0.99 * 1024


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, true_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c"),
        (4, "a b c d e f g"),
        (5, "x y " * 9),
        (6, "a b c"),
    ]
    documents = table(spark, "documents", [*rows, rows[2], (None, "no id")])
    pieces, repartitioned_pieces = (
        pack_documents(df, vocabulary, end_id=7, capacity=8, group_documents=3)
        for df in (documents, documents.repartition(5))
    )
    assert to_sorted_rows(pieces) == to_sorted_rows(repartitioned_pieces)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 8, 9).collect()
    }
    restored = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (8 - sequence.n_tokens)
        assert piece.offset in sequence.offsets
        restored[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert restored == {
        doc_id: [*true_ids(text), 7] * (2 if doc_id == 3 else 1)
        for doc_id, text in rows
    }
