"""Test PII patterns against reference regexes, and the CRF against brute-force enumeration.

All names, addresses, numbers and keys here are synthetic test data.
"""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingloom.llm import crf
from ratingloom.llm.crf import PackedSequences, ShapeTagger
from ratingloom.llm.pii import SPANS_TYPE, detect_pii, fit_tagger, pattern_spans
from ratingloom.llm.pii_examples import generate_examples
from ratingloom.llm.queries import personal_data_spans
from ratingloom.sources.tables import literal_table
from tests.llm.helpers import read_column_by_id, table

VALID_CARD = "4111 1111 1111 1111"
# Sentences written independently of the training data generator, with ground-truth spans.
HAND_LABELLED_TEXT = """
Please forward the contract to Mrs. «name:Odalys Verbeck» before Friday.
We thank Dr. «name:Tannhof» and Prof. «name:Ilse Marrow» for their comments.
Hello, my name is «name:Corwin Plath» and I would like to cancel my plan.
Patient name: «name:Bea Lindqvist», admitted on 2021-03-04.
The keys were left with Mr «name:Quill» next door.
The office moved to «address:221 Fenwick Road» last spring.
Deliveries go to «address:4500 North Tarragon Avenue», second floor.
They have lived at «address:7 Plover Lane» since 1998.
export SERVICE_TOKEN=«secret:zq81Lm0Pv72Xc55Tb9Rr41Ka»
client = Client(api_key="«secret:00ff11ee22dd33cc44bb55aa66997788»")
Authorization: Bearer «secret:Qm4x9Zt7Lp2Wv8Hs3Kd6Yn1Bc5Gf0Jr»
The staging password is «secret:t9Vx2Lq7Mz4Rb8Nc1Hs6», do not share it.
{"user": "build", "secret": "«secret:a1B2c3D4e5F6g7H8i9J0k1L2»"}
login: admin, password: «secret:walnut77»
Their passport number is «identity:X40918273» and it expires in June.
SSN: «identity:000-12-3456», filed jointly.
Enter your social security number «identity:000987654» in the first box.
You can reach the front desk on «phone:(202) 555-0143» until six.
If it breaks, call «phone:2025550188» and ask for the night shift.
Fax: «phone:555-0117» (weekdays only)
I paid with my Visa «card:4000000000000001» but got no receipt.
It was charged to «card:5100 0000 0000 0009» twice.
Write to «email:helpdesk [at] example [dot] com» for a new badge.
The scan came from «ip:203[.]0[.]113[.]9» at about 03:15.
Your tracking number 1234567890123456 will be active tomorrow.
Invoice no. 2025550188 is still open, as is order #000987654.
The bug came in with commit 9fceb02d0ae598e95dc970b74767f19372d61af8 last week.
checksum = "00ff11ee22dd33cc44bb55aa66997788"
The key point is that the name of the road has not changed.
New York and Los Angeles had 12 Grand Prix races between them.
In 2019 Acme Widgets sold 4,500 units at $19.99 each.
Serial number X40918273 is printed under the lid.
Upgrade to version 3.12.1 before 2024-10-01, 12:00.
A secret garden lies behind the main street, and the card table stands there.
""".strip().splitlines()


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text: str) -> bool:
    doubled = (
        str(digit * (1 + i % 2)) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(extract_digits("".join(doubled))) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 16 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark) -> ShapeTagger:
    return fit_tagger(generate_examples(spark))


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"@.-_+ (é😀0", "a.b", "@a.b", "1.2", "256.", "+123", VALID_CARD]
        )
    )
)
def test_linear_time_patterns_match_reference(parts):
    assert pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_patterns_handle_very_long_inputs():
    for text in ("a" * 2_000_000, "7" * 2_000_000, " @a.b" * 300_000):
        assert pattern_spans(text) == []
    assert pattern_spans("0" * 9000 + ".1.2.3") == [("ip", 0, 9006)]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(5, 5)) + crf._transition_constraints(5)
    model = ShapeTagger(
        ("a", "b"), 0.4 * rng.normal(size=(crf.N_FEATURES, 5)), transitions
    )
    sequences = PackedSequences(pa.array(["ab 12", "", "X-1 é\n\n7", "a.b c9 D"]))
    scores = model.scores(sequences).T.astype(float)
    marginals, transition_counts = crf._forward_backward(sequences, scores, transitions)
    in_text_order = np.argsort(sequences.tokens)
    best_labels = []
    expected_counts = np.zeros((5, 5))
    for line in np.split(in_text_order, [2, 6, 7]):
        paths = np.array(list(product(range(5), repeat=len(line))))
        prev_labels = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        path_weights = np.exp(
            (scores[line, paths] + transitions[prev_labels, paths]).sum(axis=1)
        )
        probs = path_weights / path_weights.sum()
        best_labels += paths[path_weights.argmax()].tolist()
        np.add.at(expected_counts, (prev_labels, paths), probs[:, None])
        assert marginals[line] == pytest.approx(
            np.einsum("p,ptl->tl", probs, np.eye(5)[paths])
        )
    assert model.decode(sequences).tolist() == best_labels
    assert transition_counts == pytest.approx(expected_counts)


@pytest.mark.parametrize("piece_tokens", [1, 2, 7, 50])
def test_chunked_decoding_matches_unchunked(spark, tagger, piece_tokens):
    lines = [row.text for row in generate_examples(spark, 300, seed=2).collect()]
    texts = pa.array(
        [" ".join(lines), "", "\n".join(lines[:50]), "1." * 900, "12 " * 700]
    )
    assert tagger.tag(texts, piece_tokens) == tagger.tag(texts, 10**6)


def test_chunking_bounds_decoding_steps_for_long_line(spark, tagger):
    line = " ".join(
        row.text for row in generate_examples(spark, 3000, seed=3).collect()
    )
    sequences = PackedSequences(pa.array([line]), crf.CHUNK_TOKENS)
    assert len(sequences.tokens) > 50 * len(sequences.moves())
    assert tagger.decode(sequences) is not None


def test_accuracy_on_hand_labelled_text(tagger):
    texts, expected = [], set()
    for line in HAND_LABELLED_TEXT:
        while match := re.search(r"«(\w+):(.*?)»", line):
            expected.add(
                (len(texts), match[1], match.start(), match.start() + len(match[2]))
            )
            line = line.replace(match[0], match[2], 1)
        texts.append(line)
    actual = {
        (i, *span)
        for i, spans in enumerate(tagger.tag(pa.array(texts)))
        for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_held_out_accuracy(spark, tagger):
    examples = generate_examples(spark, 1000, seed=1).collect()
    tagged = tagger.tag(pa.array([row.text for row in examples]))
    actual = {(i, *span) for i, spans in enumerate(tagged) for span in spans}
    expected = {(i, *span) for i, row in enumerate(examples) for span in row.spans}
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_crf_adds_spans_and_ignores_non_pii_numbers(spark, tagger):
    non_pii_text = (
        "In 1999, version 3. of CC BY-NC 4.0. cost 12.50 on 2020-01-31 at 10:30."
    )
    long_text = "wörd " * 40_000
    cases = [
        (f"😀 pay {VALID_CARD} or 4111111111111112 now", "😀 pay [CARD] or [CARD] now"),
        (
            "é\ncall (202) 555-0100, or ann [at] example [dot] org",
            "é\ncall [PHONE], or [EMAIL]",
        ),
        ("root@192.0.2.1 it is", "[EMAIL] it is"),
        (f"{long_text}202-555-0100", f"{long_text}[PHONE]"),
        *[(non_pii_text, non_pii_text), ("", ""), (None, "")],
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    documents = table(spark, "documents", [rows[0], *rows, (None, VALID_CARD)])
    actual = detect_pii(documents, tagger, redact=True).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        cases[0][1],
        *(redacted for _, redacted in cases),
    ]
    assert actual[0].pattern_spans == [("card", 6, 25)]
    assert actual[0].spans == [("card", 6, 25), ("card", 29, 45)]
    assert actual[3].spans == [("email", 0, 14), ("ip", 5, 14)]


def test_tagger_trains_on_custom_labelled_table(spark):
    rows = [
        ("badge AB-123 here", [("badge", 6, 12)]),
        ("no 12 badge", None),
        (None, [None]),
    ] * 5
    examples = literal_table(spark, rows, f"text string, spans {SPANS_TYPE}")
    texts = pa.array(["and XY-987 too", ""])
    assert fit_tagger(examples).tag(texts) == [[("badge", 4, 10)], []]
    assert fit_tagger(examples.limit(0)).tag(texts) == [[], []]


def test_crf_adds_only_secrets_and_mistyped_cards_on_corpus(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    n_cards = 0
    n_keys = 0
    for row in personal_data_spans(spark, medium_dir).collect():
        text = texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        cards = {
            "card:{}:{}".format(*card.span())
            for card in re.finditer(r"\b\d{16}\b", text)
        }
        keys = {
            "secret:{}:{}".format(*key.span(1))
            for key in re.finditer(r'= "(\w{40})"', text)
        }
        assert set(filter(None, row.spans.split(","))) == cards.union(base_spans, keys)
        assert row.n_spans == len(cards.union(base_spans, keys))
        n_cards = n_cards + len(cards.difference(base_spans))
        n_keys = n_keys + len(keys)
    assert min(n_cards, n_keys) > 10
