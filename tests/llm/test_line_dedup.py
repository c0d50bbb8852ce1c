"""Test that line deduplication drops common lines from every document and preserves the rest."""

from collections import Counter
from hashlib import sha256

import pytest

from ratingloom.llm.line_dedup import drop_common_lines
from ratingloom.llm.queries import deduplicated_lines
from tests.helpers import assert_same_rows
from tests.llm.helpers import read_column_by_id, table


def test_drops_common_lines_and_preserves_others(spark):
    long_text = "\n".join(f"menu\n{i}" for i in range(30_000))
    rows = [
        (1, "Menu\nfirst\n\n  MENU\t\r\nlast\n"),
        (2, "menu"),
        (3, long_text),
        # The threshold counts distinct documents, so repeated lines and duplicate rows count once.
        (4, "twice\ntwice\n\nÉ"),
        (5, "twice\n\né"),
        (5, "twice\n\né"),
        (6, "É\nmenu"),
        (6, "menu\nother text under the same id"),
        (7, None),
        (8, ""),
        (None, "twice"),
    ]
    assert_same_rows(
        drop_common_lines(table(spark, "documents", rows), min_documents=3),
        [
            (1, "first\n\nlast\n", 6, 2),
            (2, "", 1, 1),
            (3, "\n".join(map(str, range(30_000))), 60_000, 30_000),
            (4, "twice\ntwice\n\nÉ", 4, 0),
            *[(5, "twice\n\né", 3, 0)] * 2,
            (6, "É", 2, 1),
            (6, "other text under the same id", 2, 1),
            (7, "", 1, 0),
            (8, "", 1, 0),
        ],
    )


def test_keeps_lines_with_keys_shorter_than_min_chars(spark):
    documents = table(spark, "documents", [(1, " éé \nabc"), (2, "éé\nABC")])
    cleaned = drop_common_lines(documents, min_documents=2, min_chars=3)
    assert_same_rows(cleaned.select("text"), [(" éé ",), ("éé",)])


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus_dir"])
def test_deduplicated_lines_match_python_reference(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    texts = read_column_by_id(data_dir, "documents", "text")
    lines_by_doc = {
        doc_id: (text or "").encode().split(b"\n") for doc_id, text in texts.items()
    }
    key_sets = [
        {line.strip().lower() for line in lines} for lines in lines_by_doc.values()
    ]
    doc_frequency = Counter(key for keys in key_sets for key in keys if key)
    expected = []
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line for line in lines if doc_frequency[line.strip().lower()] < 10
        ]
        digest = sha256(b"\n".join(retained_lines)).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_same_rows(deduplicated_lines(spark, data_dir), expected)
