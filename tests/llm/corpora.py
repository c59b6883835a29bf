"""Small document tables for tests, with rows that real corpora should not have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("n", "ra", "list", "do", "vex", "")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts, extra=False):
    """A documents table; ``extra`` adds columns named like those operators make."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None)
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    if extra:
        docs = docs.selectExpr("*", "'x' AS digest", "1 AS keep_id", "2 AS fingerprint", "3 AS position",
                               "4 AS size", "'y' AS component", "5 AS start", "6 AS kept_id")
    return docs


def odd_texts():
    """Copies, near copies, nulls, empty and blank texts, one word, a very long text,
    control characters, and text beyond the Latin alphabet."""
    base = prose(1, 300)
    return [base, None, "", base, "   ", "word", base.replace("ba", "bo", 1), prose(2, 60_000), "a\x0bb\x0cc\td\r\n e",
            "naïve Ünïcode \U0001f600 текст 漢字", prose(3, 40) + " " + base, None, "<|endoftext|> x", prose(4, 13),
            prose(4, 13), "x" * 9000, prose(5, 500), prose(5, 500) + " end"]
