"""Default synthetic training data for the PII tagger.

Sentences are generated from templates for common PII formats and for similar-looking numbers and
codes. Many token shapes occur in both classes, so only the preceding words distinguish a key from a
checksum, a card number from a tracking number, or a name from other capitalized words. All values
are randomly generated; no real personal data is used.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from ratingloom.llm.crf import CUE_WORDS, Span
from ratingloom.llm.pii import SPANS_TYPE
from ratingloom.sources.tables import literal_table

# Template placeholders:
#   D: digit; N: short number; O: number below 256; L: uppercase letter
#   W: lowercase word; C: capitalized word; U: uppercase word; M: word ending in a digit
#   H: long hex string; T: long alphanumeric string; K: short uppercase alphanumeric string
#   <group>: cue word from that group; ~: separator between a cue word and its value
# Braces enclose the part of a phrase that is labelled as PII.
PII_FORMATS = {
    "email": (
        "W@W.W",
        "W.W@W.W",
        "W.DD@M.W.W",
        "C.C@W-W.W",
        "M@W.W.W",
        "U.DD@K.U.U",
        "W_W@W.W",
        "W [at] W [dot] W",
        "W.W [at] W.W",
        "W(at)W(dot)W",
        "W (at) W (dot) W",
        "W[at]W.W",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "O[.]O[.]O[.]O", "<ip>~{O.O.O.O}"),
    "card": (
        "DDDDDDDDDDDDDDDD",
        "DDDD DDDD DDDD DDDD",
        "DDDD-DDDD-DDDD-DDDD",
        "DDDD.DDDD.DDDD.DDDD",
        "DDDD DDDDDD DDDDD",
        "DDDD-DDDDDD-DDDDD",
        "W {DDDDDDDDDDDDDDDD}",
        "W. {DDDDDDDDDDDDDDDD} C",
        "C {DDDDDDDDDDDDDDDD} W",
        "W <filler> {DDDDDDDDDDDDDDDD}",
        "<card>~{DDDDDDDDDDDDDDDD}",
        "<card>~{DDDD DDDD DDDD DDDD}",
    ),
    "phone": (
        "+D (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DD DDD DDDDDDD",
        "+D-DDD-DDD-DDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
        "DDD.DDD.DDDD",
        "DD DD DD DD DD",
        "<phone>~{DDDDDDDDDD}",
        "<phone>~{DDD-DDDD}",
        "<phone>~{DDD DDD DDDD}",
    ),
    "secret": (
        "<secret>~{H}",
        "<secret>~{T}",
        '<secret> = "{H}"',
        '<secret> = "{T}"',
        "W_<secret>={T}",
        "U_<secret>={H}",
        '"<secret>": "{T}"',
        "<secret>: '{H}'",
        "<secret>: {M}",
        "<secret>={K}",
    ),
    "identity": (
        "DDD-DD-DDDD",
        "<identity>~{DDDDDDDDD}",
        "<identity>~{LDDDDDDDD}",
        "<identity>~{DDD-DD-DDDD}",
        "<identity>~{LLDDDDDDD}",
    ),
    "name": (
        "<title>. {C}",
        "<title>. {C C}",
        "<title> {C C}",
        "<title> {C}",
        "<title>. {C C-C}",
        "<name>: {C C}",
        "<name> is {C C}",
        "<name> is {C}",
    ),
    "address": ("N C <street>", "N C <street>", "N C C <street>"),
}
NON_PII_FORMATS = (
    "D",
    "DD",
    "DDD",
    "DDDD",
    "DDDDD",
    "DDDDDDD",
    "DDDDDDDDDD",
    "DDDDDDDDDDDDD",
    "D.D",
    "D.D.",
    "DDD.DD",
    "D.D.D",
    "<version> D.",
    "<version> D.DD.D",
    "DDDD-DD-DD",
    "DD.DD.DDDD",
    "DD/DD/DDDD",
    "DDDD-DDDD",
    "DDD-DDD",
    "DDDD DDDD",
    "DD DD",
    "DD:DD",
    "DD:DD:DD",
    "(DDDD)",
    "(DDD)",
    "[DD]",
    "+D",
    "+DD%",
    "D,DDD,DDD",
    "$DD.DD",
    "H",
    "T",
    "K",
    "M",
    "W.W",
    "W.W.W",
    "W://W.W.W/W",
    "@W",
    "W at W",
    "at",
    "dot",
    "U-U D.D",
    "W-W",
    "W's",
    "(W)",
    "[W]",
    "W_W",
    "DDDDDDDDDDDDDDDDDDDDDDDD",
)
# PII-shaped values without PII cue words, and cue words without PII values.
HARD_NEGATIVE_FORMATS = (
    "<thing>~DDDDDDDDDDDDDDDD",
    "<thing>~DDDDDDDDDDDDDDDD",
    "<thing>~DDDDDDDDDD",
    "<thing>~H",
    "<thing>~DDDDDDDDD",
    "<thing>~LDDDDDDDD",
    '<thing> = "H"',
    "<thing> DDD-D-DD-DDDDDD-D",
    'W = "H"',
    "W=T",
    "W: M",
    "DDDDDDDDD",
    "C C",
    "W. C C",
    "W is C",
    "W: C C",
    "N C C",
    "N C W",
    "W <street>",
    "C <street>",
    "<secret> W",
    "<secret> is W",
    "<name> W",
    "<name> is W",
    "<title> W",
    "<card> W",
    "<phone> W",
    "<identity> W",
)
CUE_SEPARATORS = (
    " ",
    " ",
    ": ",
    ": ",
    " = ",
    " is ",
    " number ",
    " no. ",
    " #",
    " number: ",
    " number is ",
)
PROSE_FORMATS = ("W",) * 8 + ("C", "C", "U", "<filler>")
TRAILING_PUNCTUATION = ("",) * 14 + (",", ",", ".", ".", ":", ";", "?", "!", "...")


def generate_examples(
    spark: SparkSession, n_rows: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of `text` and labelled `spans`, deterministic for a given seed."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(n_rows)]
    return literal_table(spark, rows, f"text string, spans {SPANS_TYPE}")


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    # Simulate noisy pages, where every word is followed by repeated symbols.
    is_noisy = rng.random() < 0.15
    for _ in range(rng.randint(1, 8)):
        random_value = rng.random()
        if random_value < 0.25:
            kind = rng.choice(list(PII_FORMATS))
            phrase = _fill_template(rng.choice(PII_FORMATS[kind]), rng)
            prefix, value, suffix = (
                re.split("[{}]", phrase) if "{" in phrase else ("", phrase, "")
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        else:
            [templates] = rng.choices(
                (NON_PII_FORMATS, HARD_NEGATIVE_FORMATS, PROSE_FORMATS), (4, 3, 8)
            )
            text += _fill_template(rng.choice(templates), rng)
        noise = rng.choice("!#$%&*?~") * rng.randint(2, 3)
        text += f"{noise if is_noisy else rng.choice(TRAILING_PUNCTUATION)} "
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def maybe_uppercase(text: str) -> str:
        return rng.choice((text, text, text.upper()))

    generators = {
        "D": lambda: random_string(string.digits, 1, 1),
        "N": lambda: random_string(string.digits, 1, 4),
        "O": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "W": lambda: random_string(string.ascii_lowercase, 3, 9),
        "C": lambda: random_string(string.ascii_lowercase, 3, 9).capitalize(),
        "U": lambda: random_string(string.ascii_uppercase, 3, 9),
        "L": lambda: random_string(string.ascii_uppercase, 1, 1),
        "M": lambda: random_string(string.ascii_lowercase, 2, 6)
        + random_string(string.digits, 1, 2),
        "H": lambda: maybe_uppercase(random_string(string.digits + "abcdef", 20, 64)),
        "T": lambda: maybe_uppercase(
            random_string(string.ascii_letters + string.digits * 2, 16, 48)
        ),
        "K": lambda: random_string(string.ascii_uppercase, 3, 12)
        + random_string(string.digits, 1, 4),
        "~": lambda: rng.choice(CUE_SEPARATORS),
    }

    def replace_placeholder(match: re.Match) -> str:
        return rng.choice(CUE_WORDS[match[1]]) if match[1] else generators[match[0]]()

    return re.sub(r"<(\w+)>|[A-Z~]", replace_placeholder, template)
