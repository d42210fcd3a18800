"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names the operators use internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "row key document size start length bucket draw shard slot score kept count copy digest "
    "n_words taken statistics sections tokens set cut factors text_hash toxic quality"
).split()


def split_words(text):
    """Split text on ASCII whitespace. Null text yields an empty list."""
    return _WORD_PATTERN.findall(text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "ba", "nid", "o"]
    parts = []
    for _ in range(num_words):
        word = "".join(
            syllables[int(digit)] for digit in str(rng.randrange(vocab_size))
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


def make_document_rows(texts):
    """Build a ``(doc_id, text, source)`` row for each text."""
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def make_edge_case_rows():
    """Build rows with nulls, empty and very long texts, duplicate texts and rows, and a reused ID."""
    rng = random.Random(7)
    shared_text = generate_text(rng, 80)
    duplicate_row_text = generate_text(rng, 70)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "web"),
        (4, "one", "books"),
        (5, generate_text(rng, 30_000), "books"),
        (6, shared_text, "web"),
        (7, shared_text, None),
        (8, duplicate_row_text, "web"),
        (8, duplicate_row_text, "web"),
        (None, generate_text(rng, 60), "web"),
        (9, generate_text(rng, 65), "news"),
        (9, generate_text(rng, 75), "news"),
        (-10, "Ünï códe 🙂 日本語\x00 <|endoftext|> " + "x" * 300, "Ω"),
    ]


def documents(spark, rows):
    """Build a documents table in up to three partitions, with extra columns operators must ignore."""
    ids, texts, sources = zip(*rows, strict=True) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = dict.fromkeys(
        CLASHING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def sort_rows(rows):
    """Return rows as tuples sorted with nulls last, for order-independent comparison."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_no_python_udfs(writes):
    """Assert that every written table was computed using only native DataFrame functions."""
    assert writes and not any(
        re.search("Python|Arrow|Pandas|RDD", plan) for _, plan in writes
    )
