"""A small corpus of edge-case rows. All content is synthetic test data."""

import random

NAN, INFINITY = float("nan"), float("inf")


def make_random_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def make_edge_case_texts() -> list[str | None]:
    long_text = "\n".join(make_random_text(seed, 20) for seed in range(1500))
    footers = [
        "All rights reserved",
        " all RIGHTS reserved\r",
        "\x0ball rights reserved\t",
    ]
    return [
        *(
            None,
            None,
            "",
            "",
            " \t\n\r",
            "\n\n",
            "one",
            "ONE",
            "one two",
            "one\ttwo",
            "Él",
            "él",
        ),
        *(
            "a\x00b c d",
            "a\u00a0b c d",
            "😀 x y z",
            "<|endoftext|> x",
            long_text,
            long_text,
            f"{long_text} more",
        ),
        *(
            f"{make_random_text(100 + i, 12)}\n\n{footers[i % 3]}\nÉ{i % 2}\n"
            for i in range(12)
        ),
        *(f"{make_random_text(200 + i, 5)}\nnine of us\nnine of us" for i in range(9)),
        *[footers[0]] * 15,
        *(make_random_text(7, 40 + extra_words) for extra_words in (0, 4, 8, 12, 30)),
    ]


def odd_corpus() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    texts = make_edge_case_texts()
    ids = [-(2**62), 2**62, *range(len(texts) - 2)]
    vectors = [
        [rng.choice((-1.0, -0.001, 0.0, 0.3, 0.5)) for _ in range(40)]
        for _ in range(160)
    ]
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    vectors[49:54] = [
        [0.0] * 40,
        None,
        [NAN] * 40,
        [None, *[1.0] * 39],
        [*[1.0] * 39, INFINITY],
    ]
    return {
        "documents": [
            (
                doc_id,
                text,
                rng.choice(("en", "de", None)),
                rng.choice(("web", None)),
                None,
            )
            for doc_id, text in zip(ids, texts)
        ],
        "labels": [
            (doc_id, rng.choice((0, 1, None)), 0) for doc_id in [*ids[::2], 999]
        ],
        "embeddings": [
            (i - 50, vector, None if i % 17 == 16 else min(i % 7, 3))
            for i, vector in enumerate(vectors)
        ],
        "pages": [
            (1, None, None),
            (2, "", ""),
            (3, "nonsense", "<html lang=de><script><p"),
        ],
    }
