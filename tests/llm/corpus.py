"""Small synthetic text corpora for tests."""

import random
import re

SYLLABLES = "ba de ri mo lu ka ne so ti va pe gu an el or is".split()
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Inputs that tend to break operators: null, empty, whitespace-only, punctuation-only, non-BMP Unicode and very long.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "!!! ???",
    "𝒳 😀 İ ß 漢字",
    "a" * 200_000,
    "la de " * 40_000,
)


def random_word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def prose(seed, n_words=120):
    rng = random.Random(seed)
    words = [
        random_word(rng) + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(n_words)
    ]
    return re.sub(
        r"(^|\. |\n)\w",
        lambda match: match[0].upper(),
        " ".join(words).replace("\n ", "\n"),
    ).strip()


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark, texts, sources=("web",)):
    """Create a documents DataFrame, using each text's index in `texts` as its `doc_id`."""
    rows = [
        (i, text, "xx", sources[i % len(sources)], text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def collect_by_id(df, column, key="doc_id"):
    return dict(df.select(key, column).collect())
