"""Detection of personally identifiable information (PII) and secrets.

Strict regexes match well-formed email addresses, IP addresses, card numbers and phone numbers. A
conditional random field (CRF) adds near matches, such as a mistyped card number, and entities that
can only be identified from context: keys and passwords, ID numbers, names and street addresses.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.batches import arrow_schema, rebatch_by_text_bytes
from ratingloom.llm.corpus import null_to_empty, select_texts
from ratingloom.llm.crf import ShapeTagger, Span

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
DETECTION_SCHEMA = f"doc_id bigint, pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"

# These regexes match the same text as their naive forms, but in linear time even on very long runs.
REVERSED_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]*")
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def fit_tagger(examples: DataFrame, max_examples: int = 5000) -> ShapeTagger:
    """Fit the CRF tagger on at most `max_examples` short rows of `text` and labelled `spans`.

    A span is a struct of `kind`, `start` and an exclusive `end`, with offsets in code points. Null
    `spans` are treated as empty, and spans with a null field are ignored. With no examples, the
    tagger predicts no spans.
    """
    examples_df = examples.select(
        null_to_empty("text"), F.col("spans").cast(SPANS_TYPE)
    )
    sampled_rows = (
        examples_df.orderBy(F.xxhash64("text"), "spans").limit(max_examples).collect()
    )
    spans = [
        [Span(*span) for span in row.spans or [] if span and None not in span]
        for row in sampled_rows
    ]
    return ShapeTagger.fit(
        pa.array([row.text for row in sampled_rows], pa.string()), spans
    )


def detect_pii(
    documents: DataFrame, tagger: ShapeTagger, redact: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, `pattern_spans` and all `spans`, sorted by kind and then start.

    Pattern spans are always kept, and those of different kinds may overlap. A tagger span is added
    only if it overlaps no pattern span. If `redact` is set, the output also has a `text` column
    with each span replaced by its kind in brackets.

    Each text is scanned independently and in full, regardless of length; a null or empty text has
    no spans. Duplicate rows are preserved. Rows with a null id are dropped. Empty input gives empty
    output. Other columns are ignored.
    """
    schema_ddl = f"{DETECTION_SCHEMA}, text string" if redact else DETECTION_SCHEMA
    schema = arrow_schema(schema_ddl)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            texts = batch["text"].to_pylist()
            regex_spans = [pattern_spans(text) for text in texts]
            spans = list(map(_merge_spans, regex_spans, tagger.tag(batch["text"])))
            redacted = [list(map(_redact_spans, texts, spans))] if redact else []
            yield pa.record_batch(
                [batch["doc_id"], regex_spans, spans, *redacted], schema
            )

    return select_texts(documents).mapInArrow(scan_partition, schema_ddl)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each PII kind that pass validation."""
    rules = (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    )
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    """Match each email domain, then scan backwards for its local part, up to the previous match."""
    scan_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        local_part_length = REVERSED_LOCAL_PART_PATTERN.match(
            text[scan_start : domain.start()][::-1]
        ).end()
        if local_part_length:
            yield Span("email", domain.start() - local_part_length, domain.end())
        scan_start = domain.end() if local_part_length else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(char.isdigit() for char in match) <= 15


def _merge_spans(strict: list[Span], tagged: list[Span]) -> list[Span]:
    sorted_spans = sorted(strict, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    running_max_end = [0, *accumulate((span.end for span in sorted_spans), max)]
    non_overlapping = [
        span
        for span in tagged
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(
        strict + non_overlapping,
        key=lambda span: ((*PII_KINDS, span.kind).index(span.kind), span),
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
