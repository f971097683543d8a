"""Helpers for building small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql.functions import create_map, lit

from cabledger.llm.corpus import DOCUMENT_SCHEMA
from tests.support import make_df, get_query_plan

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node root hash content digest bucket centre count weight rate draw copies first score kept keep_id "
    "group_size copy_no shuffle_key _slice owner bytes spans words blocks label guess ids fingerprint payload a.b"
).split()


def generate_unique_text(seed, num_words=60):
    """Generate a random word sequence that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_docs_df(spark, rows):
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text[, lang[, source]])`` tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, lang, source = (
            *(row if isinstance(row, tuple) else (index, row)),
            None,
            None,
        )[:4]
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return make_df(spark, records, DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows covering nulls in each column, blank and long texts, a duplicate row and an id with two texts."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n", "en", None),
        (4, generate_unique_text(4, 40_000), "en", "web"),
        (5, generate_unique_text(5, 100), "en", "web"),
        (5, generate_unique_text(5, 100), "en", "web"),
        (6, generate_unique_text(6), None, "books"),
        (6, generate_unique_text(7), "en", "books"),
        (None, generate_unique_text(8), "en", "web"),
        (None, None, None, None),
        (-(2**63), "Ünï\x00code 😀 İ\r\n" + generate_unique_text(9), "en", "web"),
    ]


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            create_map(lit(name), lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def assert_no_python_udfs(df):
    assert not any(
        keyword in get_query_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
