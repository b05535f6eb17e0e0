"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql.functions import lit

from quayside.sources.tables import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "Été  ÉTÉ\u00a0été\u2003 \u3000x",
    "it's  they'RE 'sun ''s 3'000 \0 \x1c\x85 a\r\n\r\nb  ",
    "港口，风险。\U0001f6a2\U0001f6a2 e\u0301 ٣٤ ²½",
    "a<|endoftext|>b  <|endoftext|> <|endoftext",
]
# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row rest digit branch keep_id kept key total cluster label tile size point span along axis "
    "order epoch block target host path quality features anchors spans start chosen_id _salt _range"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ra ten sol é ü der an is po qui ve".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def generate_words(draw: random.Random, n):
    return ["".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(n)]


def prose(draw: random.Random, n_words):
    sentences = [
        generate_words(draw, min(9, n_words - start)) for start in range(0, n_words, 9)
    ]
    return " ".join(" ".join(words).capitalize() + "." for words in sentences)


def numbered(texts):
    """Return ``(doc_id, text)`` rows with shuffled ids, which can be negative."""
    ids = random.Random(0).sample(range(-len(texts), 9 * len(texts)), len(texts))
    return list(zip(ids, texts))


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows.

    Extra columns are added to expose column name collisions.
    """
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs_df = create_small_df(spark, padded_rows, SCHEMA).repartition(n_partitions)
    return docs_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], lit("extra"))
    )


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
