"""Helpers for building small test corpora. All texts are synthetic."""

import random

from casecast.sources.tables import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "score",
    "content",
    "row",
    "n_words",
    "node",
    "shard",
    "rate",
    "copy",
    "kept",
    "label",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï cödé 😀 İ\x0bx\x0cy\x00z",
    "a b c",
    "A  b\nC",
]


def make_vocabulary(letters="abcdefghilmnoprstu", size=400):
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(size)]


WORDS = make_vocabulary()


def prose(seed, length=80, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=length))


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


def tokenize(text, lower=False):
    """Split the text on ASCII whitespace. ``lower`` lowercases A-Z only."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def make_documents_df(spark, texts, langs=None):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    langs = langs or ["en"] * len(texts)
    rows = [(n, text, langs[n], "web", len(text or "")) for n, text in enumerate(texts)]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA).repartition(3, "doc_id")


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)
